"""Find the track loads that are pending enrichment.

Selection is by timestamp, not id: everything loaded after the high-water mark (the latest feature load) is pending.
As a result, known tracks are fetched again, while late-arriving or failed tracks at or before the mark never are.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.times import timestamp_literal
from tracklake.operators.days import prune_days_before
from tracklake.operators.features import exclude_matching_tracks
from tracklake.sources.catalog import read_source, read_tracks_and_features


def high_water_mark_df(features: DataFrame) -> DataFrame:
    """Return a single row with the high-water ``mark``, which is null if the table has no load timestamps."""
    return features.agg(F.max("loaded_at").alias("mark"))


def get_high_water_mark(features: DataFrame) -> datetime | None:
    """Collect the high-water mark. Unlike a joined value, a literal can be pushed down to the Parquet scan."""
    return high_water_mark_df(features).first()["mark"]


def filter_after_high_water_mark(tracks: DataFrame, mark: datetime | None) -> DataFrame:
    """Return the rows loaded strictly after ``mark``, or all rows (including null timestamps) if it is None."""
    return (
        tracks
        if mark is None
        else prune_days_before(tracks, mark).filter(
            F.col("loaded_at") > timestamp_literal(mark)
        )
    )


def track_loads(tracks: DataFrame) -> DataFrame:
    """Return the distinct ``(track_id, loaded_at)`` pairs."""
    return tracks.select("track_id", "loaded_at").distinct()


def find_pending_loads(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return the track loads after the high-water mark."""
    return track_loads(
        filter_after_high_water_mark(tracks, get_high_water_mark(features))
    )


def find_missed_tracks(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return row counts, listener counts and load time ranges for tracks that have no features and are not pending."""
    mark = get_high_water_mark(features)
    last_loaded_at = F.col("last_loaded_at")
    is_missed = (
        F.lit(False)
        if mark is None
        else last_loaded_at.isNull() | (last_loaded_at <= timestamp_literal(mark))
    )
    track_stats = (
        tracks.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(
            F.count("*").alias("track_rows"),
            F.count_distinct("listener_id").alias("listeners"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return exclude_matching_tracks(track_stats.filter(is_missed), features)


def high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the timestamp of the latest feature load."""
    return high_water_mark_df(read_source(spark, sf_dir, "audio_features"))


def newer_than_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the track rows loaded after the latest feature load."""
    tracks, features = read_tracks_and_features(spark, sf_dir)
    return filter_after_high_water_mark(tracks, get_high_water_mark(features))


def distinct_track_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct tracks in each snapshot."""
    return track_loads(read_source(spark, sf_dir, "top_tracks"))


def pending_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the track loads that are pending enrichment."""
    return find_pending_loads(*read_tracks_and_features(spark, sf_dir))


def tracks_missed_by_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tracks that incremental enrichment by high-water mark will never process."""
    return find_missed_tracks(*read_tracks_and_features(spark, sf_dir))
