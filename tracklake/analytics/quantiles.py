"""Per-snapshot quantiles of the profile measures, over the same track-feature row pairs that the profile averages.

Quantile sketches do not accept weights, so using one would require the full join fan-out for popular tracks. Instead,
row counts are multiplied to get each value's frequency, and exact quantiles are derived from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.numbers import finite_or_null
from tracklake.operators.joins import lookup_join, repartition_by_keys
from tracklake.operators.profiles import PROFILE_FEATURES
from tracklake.operators.ranking import running_totals
from tracklake.sources.catalog import read_tracks_and_features
from tracklake.sources.scratch import materialize

PERCENTS = (5, 25, 50, 75, 95)


def _select_finite(columns: Sequence[str]) -> list[Column]:
    return [finite_or_null(F.col(name).cast("double")).alias(name) for name in columns]


def _count_values(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Count the track-feature ``pairs`` for each snapshot, ``measure`` and ``value``."""
    row_counts = materialize(
        tracks.groupBy("loaded_at", "track_id", *_select_finite(["popularity"])).count()
    )
    popularity = row_counts.join(
        features.groupBy("track_id").agg(F.count("*").alias("k")), "track_id", "left"
    )
    popularity = popularity.withColumns(
        {"measure": F.lit("popularity"), "value": F.col("popularity")}
    )
    values = features.unpivot("track_id", list(PROFILE_FEATURES), "measure", "value")
    values = repartition_by_keys(
        values.groupBy(values.columns).agg(F.count("*").alias("k")),
        ["measure", "value"],
    )
    track_counts = materialize(
        row_counts.groupBy("loaded_at", "track_id").agg(F.sum("count").alias("count"))
    )
    return (
        lookup_join(materialize(values), track_counts, "track_id")
        .unionByName(popularity.drop("popularity"))
        .dropna(subset="value")
        .groupBy("loaded_at", "measure", "value")
        .agg(F.sum(F.col("count") * F.coalesce("k", F.lit(1))).alias("pairs"))
    )


def estimate_quantiles(
    tracks: DataFrame, features: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """For each snapshot and measure, return the smallest finite value whose cumulative share reaches each percent."""
    features = features.dropna(subset="track_id").select(
        "track_id", *_select_finite(PROFILE_FEATURES)
    )
    keys = ["loaded_at", "measure"]
    ranked = running_totals(
        _count_values(tracks, features), keys, ["value"], {"rank": F.col("pairs")}
    )
    cumulative_percent = 100.0 * F.col("rank") / F.col("rank_total")
    estimates = F.array(
        *(
            F.min(F.when(cumulative_percent >= percent, F.col("value")))
            for percent in percents
        )
    )
    summaries = ranked.groupBy(keys).agg(
        estimates.alias("estimates"), F.max("rank_total").alias("value_count")
    )
    quantile_cols = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "estimates")
    ).alias("percent", "estimate")
    return summaries.select(*keys, quantile_cols, "value_count")


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quantiles of each profile measure per snapshot."""
    return estimate_quantiles(*read_tracks_and_features(spark, sf_dir))
