"""Absolute differences between two tables' feature values, over all pairs of rows with the same track id.

Duplicate rows are first collapsed into distinct variants with counts. A track with few variants on either side
is compared pairwise. A track with many on both sides would produce too many pairs, so its values are sorted
instead: for each value, running totals give the number of smaller values on the other side and the sum of the
differences from them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.numbers import finite_or_null
from tracklake.operators.joins import SkewedJoinSide
from tracklake.operators.ranking import running_totals
from tracklake.schemas import FEATURES
from tracklake.sources.scratch import materialize

EQUALITY_TOLERANCE = 1e-9
MAX_PAIRWISE_VARIANTS = 32


def _count_variants(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the ``rows`` per track, side and distinct feature ``values``, then null out non-finite values."""
    columns = ["track_id", *FEATURES]
    combined = left.select(*columns, F.lit(True).alias("is_left")).union(
        right.select(*columns, F.lit(False))
    )
    counts = (
        combined.dropna(subset="track_id")
        .groupBy(combined.columns)
        .agg(F.count("*").alias("rows"))
    )
    values = F.array(*(finite_or_null(F.col(name).cast("double")) for name in FEATURES))
    return counts.select("track_id", "is_left", "rows", values.alias("values"))


def _pairwise_diffs(variants: DataFrame) -> DataFrame:
    pairs = (
        variants.filter("is_left")
        .alias("a")
        .join(variants.filter(~F.col("is_left")).alias("b"), "track_id")
    )
    diffs = pairs.select(
        (F.col("a.rows") * F.col("b.rows")).alias("compared"),
        F.posexplode(
            F.zip_with("a.values", "b.values", lambda a, b: F.abs(a - b))
        ).alias("index", "gap"),
    )
    diff = F.col("gap")
    differing = F.when(diff > EQUALITY_TOLERANCE, F.col("compared")).otherwise(0)
    return diffs.dropna().select(
        "index",
        "compared",
        differing.alias("differing"),
        (differing * diff).alias("gap_sum"),
        diff.alias("max_gap"),
    )


def _sort_based_diffs(variants: DataFrame) -> DataFrame:
    value = F.col("value")
    row_count = F.col("rows")
    is_left = F.col("is_left")
    value_counts = (
        variants.select(
            "track_id",
            "is_left",
            "rows",
            F.posexplode("values").alias("index", "value"),
        )
        .dropna()
        .groupBy("track_id", "index", "is_left", "value")
        .agg(F.sum(row_count).alias("rows"))
    )
    # Each value emits two events: one adds to the running totals, and one reads them at the value minus the tolerance.
    add_event = F.struct(value.alias("place"), F.lit(True).alias("adds"))
    read_event = F.struct(
        (value - EQUALITY_TOLERANCE).alias("place"), F.lit(False).alias("adds")
    )
    increments = {
        f"{side}_{metric}": F.when(F.col("adds") & is_on_side, amount).otherwise(0)
        for side, is_on_side in (("left", is_left), ("right", ~is_left))
        for metric, amount in (("rows", row_count), ("sum", row_count * value))
    }
    events = value_counts.select("*", F.inline(F.array(add_event, read_event)))
    prefix_sums = running_totals(
        events, ["track_id", "index"], ["place", "adds"], increments
    ).filter(~F.col("adds"))

    def other_side_total(metric: str) -> Column:
        return F.when(is_left, F.col(f"right_{metric}")).otherwise(
            F.col(f"left_{metric}")
        )

    def max_signed_diff(is_upper: Column) -> Column:
        return F.max(F.when(is_upper, value)) - F.min(F.when(~is_upper, value))

    per_track = prefix_sums.groupBy("track_id", "index").agg(
        F.max(F.col("left_rows_total") * F.col("right_rows_total")).alias("compared"),
        F.sum(row_count * other_side_total("rows")).alias("differing"),
        F.sum(
            row_count * (value * other_side_total("rows") - other_side_total("sum"))
        ).alias("gap_sum"),
        F.greatest(max_signed_diff(is_left), max_signed_diff(~is_left)).alias(
            "max_gap"
        ),
    )
    return per_track.drop("track_id")


def summarise_feature_diffs(
    left: DataFrame, right: DataFrame, pairwise_limit: int = MAX_PAIRWISE_VARIANTS
) -> DataFrame:
    """Summarise the differences between the two tables per feature.

    Returns the number of finite value pairs ``compared``, the number ``differing``, and the mean and maximum
    absolute difference of the differing pairs.
    """
    variants = materialize(_count_variants(left, right))
    smaller_side_count = F.least(
        F.count_if("is_left"), F.count_if(~F.col("is_left"))
    ).alias("variants")
    high_cardinality = (
        variants.groupBy("track_id")
        .agg(smaller_side_count)
        .filter(F.col("variants") > pairwise_limit)
    )
    if high_cardinality.isEmpty():
        diffs = _pairwise_diffs(variants)
    else:
        skewed_variants = SkewedJoinSide(variants, "track_id")
        high_cardinality_diffs = _sort_based_diffs(
            skewed_variants.join(high_cardinality, "left_semi")
        )
        diffs = _pairwise_diffs(
            skewed_variants.join(high_cardinality, "left_anti")
        ).unionByName(high_cardinality_diffs)
    summary = diffs.groupBy("index").agg(
        F.sum("compared").alias("compared"),
        F.sum("differing").alias("differing"),
        F.try_divide(F.sum("gap_sum"), F.sum("differing")).alias("mean_abs_diff"),
        F.max(F.when(F.col("differing") > 0, F.col("max_gap"))).alias("max_abs_diff"),
    )
    feature_names = left.sparkSession.range(1).select(
        F.posexplode(F.lit(list(FEATURES))).alias("index", "feature")
    )
    return (
        feature_names.join(summary, "index", "left")
        .drop("index")
        .fillna(0, ["compared", "differing"])
    )
