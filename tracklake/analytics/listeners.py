"""Summaries of each listener's taste."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.operators.ranking import max_row_per_key
from tracklake.operators.responses import (
    DAILY_TIME_RANGE,
    LIST_LIMIT,
    LONGER_TIME_RANGES,
    decode_lists,
)
from tracklake.sources.catalog import read_source


def summarise_taste(tracks: DataFrame) -> DataFrame:
    """Return list and track counts, average popularity and act concentration for each listener.

    An act is a full, unsplit artist credit. Grouping sets count rows by list, track and act in one pass,
    so the table is scanned once and a skewed listener's rows are distributed across tasks.
    """
    dimensions = ["loaded_at", "track_id", "act"]
    counts = (
        tracks.withColumn("act", F.nullif("artists_name", F.lit("")))
        .groupingSets(
            [["listener_id", dim] for dim in dimensions], "listener_id", *dimensions
        )
        .agg(
            F.count("*").cast("double").alias("rows"),
            F.sum(F.col("popularity").cast("double")).alias("popularity"),
            F.count("popularity").alias("rated"),
            (F.grouping("loaded_at") == 0).alias("by_list"),
        )
    )
    act_rows = F.when(F.col("act").isNotNull(), F.col("rows"))
    sum_popularity, n_popularity = (
        F.sum(F.when(F.col("by_list"), F.col(name))) for name in ("popularity", "rated")
    )
    return counts.groupBy("listener_id").agg(
        F.count("loaded_at").alias("lists"),
        F.count("track_id").alias("tracks"),
        F.try_divide(sum_popularity, n_popularity).alias("avg_popularity"),
        F.count("act").alias("acts"),
        F.min(F.when(act_rows.isNotNull(), F.struct(-act_rows, "act")))["act"].alias(
            "top_act"
        ),
        (F.max(act_rows) / F.sum(act_rows)).alias("top_act_share"),
        (F.sum(act_rows**2) / F.sum(act_rows) ** 2).alias("concentration"),
    )


def compare_time_ranges(responses: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Compute the overlap of each listener's latest short-term list with their latest medium- and long-term lists."""
    top_ids = F.array_distinct(F.array_compact(F.slice("items.id", 1, limit)))
    filtered_responses = responses.filter(
        F.col("time_range").isin(DAILY_TIME_RANGE, *LONGER_TIME_RANGES)
    )
    lists = decode_lists(filtered_responses).dropna(subset="items")
    latest = max_row_per_key(
        lists,
        ["listener_id", "time_range"],
        ["fetched_at", "request_id", top_ids.alias("ids")],
    )
    is_short_term = F.col("time_range") == DAILY_TIME_RANGE
    short_term_ids = F.max(F.when(is_short_term, F.col("ids"))).over(
        Window.partitionBy("listener_id")
    )
    shared_count = F.array_size(F.array_intersect("short_ids", "ids"))
    return (
        latest.withColumn("short_ids", short_term_ids)
        .filter(~is_short_term & F.col("short_ids").isNotNull())
        .select(
            "listener_id",
            "time_range",
            F.array_size("short_ids").alias("short_tracks"),
            F.array_size("ids").alias("range_tracks"),
            shared_count.alias("shared_tracks"),
            F.try_divide(
                shared_count, F.array_size(F.array_union("short_ids", "ids"))
            ).alias("similarity"),
        )
    )


def listener_taste_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each listener's history in one row."""
    return summarise_taste(read_source(spark, sf_dir, "top_tracks"))


def time_range_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of each listener's short-term top tracks also appear in their longer-term lists."""
    return compare_time_ranges(read_source(spark, sf_dir, "list_responses"))
