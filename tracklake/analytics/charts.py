"""Track and artist charts aggregated across all listeners' lists.

Reach counts distinct listeners, so duplicate loads do not inflate it. Counts are aggregated in stages
on keys that include the listener, which spreads hot keys across tasks and avoids skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.text import split_artists
from tracklake.functions.times import truncate_to_day, truncate_to_week
from tracklake.operators.lists import identified
from tracklake.operators.ranking import top_k
from tracklake.sources.catalog import read_source


def rank_daily_tracks(tracks: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each day's top tracks by distinct listeners, with their share of that day's listeners."""
    valid_df = identified(tracks).withColumn("day", truncate_to_day("loaded_at"))
    reach = valid_df.groupBy("day", "track_id").agg(
        F.count_distinct("listener_id").alias("listeners"),
        F.min("list_rank").alias("best_rank"),
    )
    daily_listeners = valid_df.groupBy("day").agg(
        F.count_distinct("listener_id").alias("audience")
    )
    share = (F.col("listeners") / F.col("audience")).alias("listener_share")
    chart = top_k(reach, ["day"], [F.desc("listeners"), "best_rank", "track_id"], top_n)
    return chart.join(daily_listeners, "day").select(
        "day", "position", "track_id", "listeners", "best_rank", share
    )


def rank_weekly_artists(tracks: DataFrame, top_n: int = 50) -> DataFrame:
    """Return each week's top artists by distinct listeners, counting every artist credited on a track."""
    reach = (
        tracks.dropna(subset=["loaded_at", "artists_name"])
        .groupBy(
            truncate_to_week("loaded_at").alias("week_start"),
            "listener_id",
            "track_id",
            "artists_name",
        )
        .count()
        .withColumn("artist_name", F.explode(split_artists(F.col("artists_name"))))
        .groupBy("week_start", "artist_name")
        .agg(
            F.count_distinct("listener_id").alias("listeners"),
            F.count_distinct("track_id").alias("tracks"),
            F.sum("count").alias("track_rows"),
        )
    )
    chart = top_k(
        reach,
        ["week_start"],
        [F.desc("listeners"), F.desc("track_rows"), "artist_name"],
        top_n,
    )
    return chart.select(
        "week_start", "position", "artist_name", "listeners", "tracks", "track_rows"
    )


def rank_trending_tracks(tracks: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top tracks by week-over-week listener gain, omitting weeks whose previous week has no data."""
    valid_df = identified(tracks).withColumn(
        "week_start", truncate_to_week("loaded_at")
    )
    window = Window.partitionBy("track_id").orderBy("week_start")
    has_previous_week = F.lag("week_start").over(window) == F.date_sub("week_start", 7)
    rising_tracks = (
        valid_df.groupBy("week_start", "track_id")
        .agg(F.count_distinct("listener_id").alias("listeners"))
        .withColumn(
            "previous_listeners",
            F.when(has_previous_week, F.lag("listeners").over(window)).otherwise(0),
        )
        .withColumn("gain", F.col("listeners") - F.col("previous_listeners"))
        .filter(F.col("gain") > 0)
    )
    comparable_weeks = valid_df.select(
        F.date_add("week_start", 7).alias("week_start")
    ).distinct()
    return (
        top_k(
            rising_tracks,
            ["week_start"],
            [F.desc("gain"), "previous_listeners", "track_id"],
            top_n,
        )
        .join(comparable_weeks, "week_start")
        .select(
            "week_start",
            "position",
            "track_id",
            "listeners",
            "previous_listeners",
            "gain",
        )
    )


def daily_track_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily top 100 tracks."""
    return rank_daily_tracks(read_source(spark, sf_dir, "top_tracks"))


def weekly_artist_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekly top 50 artists."""
    return rank_weekly_artists(read_source(spark, sf_dir, "top_tracks"))


def trending_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 fastest-rising tracks of each week."""
    return rank_trending_tracks(read_source(spark, sf_dir, "top_tracks"))
