"""Transformations of the raw features table, which has no primary key: a track may have zero or more rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.numbers import finite_or_null, in_range_or_null
from tracklake.operators.joins import fan_out_join
from tracklake.operators.ranking import max_row_per_key
from tracklake.schemas import FEATURES, NUMERIC_FEATURES, UNIT_FEATURES
from tracklake.sources.catalog import read_tracks_and_features


def attach_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Left join each track row to all feature rows with the same ``track_id``."""
    renamed = features.withColumnRenamed("loaded_at", "features_loaded_at")
    return fan_out_join(tracks, renamed, "track_id").select(
        *tracks.columns, *FEATURES, "features_loaded_at"
    )


def track_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null track ids."""
    return df.select("track_id").dropna().distinct()


def exclude_matching_tracks(per_track: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of ``per_track`` whose ``track_id`` does not occur in ``other``.

    ``per_track`` should be an aggregate with few rows per track. This uses an outer join because Spark would
    push an anti join down below the aggregation, onto the skewed input.
    """
    other_ids = track_ids(other).withColumn("present", F.lit(True))
    return (
        per_track.join(other_ids, "track_id", "left")
        .filter(F.col("present").isNull())
        .drop("present")
    )


def build_feature_history(features: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of track features, with each version valid from its first load to the next change.

    Rows with the same track and load time are deduplicated to the greatest one, so the window sees one row per load.
    """
    valid_features = features.dropna(subset=["track_id", "loaded_at"])
    loads = max_row_per_key(valid_features, ["track_id", "loaded_at"], FEATURES)
    track_window = Window.partitionBy("track_id").orderBy("loaded_at")
    values = F.struct(*FEATURES)
    return (
        loads.withColumn(
            "differs", ~values.eqNullSafe(F.lag(values).over(track_window))
        )
        .filter("differs")
        .select(
            "track_id",
            F.row_number().over(track_window).alias("version"),
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(track_window).alias("valid_to"),
            *FEATURES,
        )
    )


def mean_features(
    features: DataFrame, feature_names: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the mean of each feature's finite values per track."""
    means = [F.avg(finite_or_null(F.col(name))).alias(name) for name in feature_names]
    return features.dropna(subset="track_id").groupBy("track_id").agg(*means)


def mean_popularity(tracks: DataFrame) -> DataFrame:
    """Compute the mean popularity per track, excluding tracks with no popularity values."""
    with_popularity = tracks.dropna(subset=["track_id", "popularity"])
    return with_popularity.groupBy("track_id").agg(
        F.avg("popularity").alias("popularity")
    )


def build_feature_vectors(features: DataFrame) -> DataFrame:
    """Build a ``vector`` per track from the means of its seven unit features.

    Values outside [0, 1] are ignored, and tracks with no valid value for one of the features are dropped.
    """
    means = [
        F.avg(in_range_or_null(F.col(name), 0, 1)).alias(name) for name in UNIT_FEATURES
    ]
    complete_means = features.groupBy("track_id").agg(*means).dropna()
    return complete_means.select("track_id", F.array(*UNIT_FEATURES).alias("vector"))


def left_join_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a wide table of top tracks and their features for ad hoc analysis."""
    return attach_features(*read_tracks_and_features(spark, sf_dir))
