"""Categorical distributions and correlations of audio features."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.times import truncate_to_week
from tracklake.operators.features import mean_features, mean_popularity
from tracklake.schemas import NUMERIC_FEATURES
from tracklake.sources.catalog import read_tracks_and_features

CATEGORIES = ("key", "mode", "time_signature")
MEASURE_PAIRS = tuple(combinations(sorted(("popularity", *NUMERIC_FEATURES)), 2))

# Relative tolerance for treating a measure as constant, since means of equal values can differ by rounding error.
CONSTANT_TOLERANCE = 1e-12


def compute_category_shares(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the weekly share of listed tracks for each combination of key, mode and time signature."""
    week = truncate_to_week("loaded_at").alias("week_start")
    track_counts = (
        tracks.dropna(subset="loaded_at")
        .groupBy(week, "track_id")
        .agg(F.count("*").alias("track_rows"))
    )
    feature_counts = features.groupBy("track_id", *CATEGORIES).agg(
        F.count("*").alias("feature_rows")
    )
    return (
        track_counts.join(feature_counts, "track_id")
        .groupBy("week_start", *CATEGORIES)
        .agg(
            F.sum(F.col("track_rows") * F.col("feature_rows")).alias("paired_rows"),
            F.count("*").alias("tracks"),
        )
        .withColumn(
            "share",
            F.col("paired_rows")
            / F.sum("paired_rows").over(Window.partitionBy("week_start")),
        )
    )


def _stddev_or_null(column: str) -> Column:
    """Return the population standard deviation of a column, or null if the column is constant."""
    stddev = F.stddev_pop(column)
    return F.when(stddev > CONSTANT_TOLERANCE * F.abs(F.avg(column)), stddev)


def compute_correlations(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations over the tracks that have both measures, weighting tracks equally."""
    track_means = mean_features(features).join(
        mean_popularity(tracks), "track_id", "left"
    )
    pair_values = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in MEASURE_PAIRS)
    )
    correlation = F.try_divide(
        F.covar_pop("a", "b"), _stddev_or_null("a") * _stddev_or_null("b")
    )
    pair_stats = (
        track_means.select(F.posexplode(pair_values).alias("pair", "values"))
        .select("pair", "values.*")
        .dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("tracks"), correlation.alias("correlation"))
    )
    pair_names = F.array(
        *(
            F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"))
            for a, b in MEASURE_PAIRS
        )
    )
    all_pairs = tracks.sparkSession.range(1).select(
        F.posexplode(pair_names).alias("pair", "names")
    )
    return (
        all_pairs.join(pair_stats, "pair", "left")
        .select("names.*", "tracks", "correlation")
        .fillna(0, "tracks")
    )


def key_mode_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekly distribution of the categorical audio features."""
    return compute_category_shares(*read_tracks_and_features(spark, sf_dir))


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise correlations among the numeric audio features and popularity."""
    return compute_correlations(*read_tracks_and_features(spark, sf_dir))
