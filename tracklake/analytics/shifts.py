"""Attribution of week-over-week changes in the sound profile to individual tracks.

Each measure's weekly mean is compared with a baseline, the previous calendar week's mean. In either week, a track's
contribution is its share of the values times the deviation of its own mean from the baseline. Its effect is the
current contribution minus the previous one, so a week's effects sum to the change in the mean.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.numbers import finite_or_null, seconds_from_ms
from tracklake.functions.times import truncate_to_week
from tracklake.operators.joins import lookup_join
from tracklake.operators.profiles import (
    PROFILE_FEATURES,
    PROFILE_MEASURES,
    TOTAL_TYPES,
    merge_totals_exprs,
    feature_totals,
    profile_totals,
)
from tracklake.sources.catalog import read_tracks_and_features
from tracklake.sources.scratch import materialize


def _join_previous_week(
    totals: DataFrame, keys: list[str], name: str, how: str
) -> DataFrame:
    """Join each week's totals to the previous week's on ``keys``, as structs ``<name>`` and ``<name>_before``."""
    week = F.col("week_start")
    values = F.struct(*TOTAL_TYPES)
    current = totals.select(week, *keys, values.alias(name))
    previous = totals.select(
        F.date_add(week, 7).alias("week_start"), *keys, values.alias(f"{name}_before")
    )
    return current.join(previous, ["week_start", *keys], how)


def _compute_contribution(measure: str) -> Column:
    """Compute a track's shares and effect for one measure. The effect is null unless both weeks have values."""
    n_field = f"n_{measure}"
    sum_field = f"sum_{measure}"
    baseline = F.try_divide(
        F.col("everyone_before")[sum_field], F.col("everyone_before")[n_field]
    )

    def compute_share_and_contribution(
        track_totals: Column, week_totals: Column
    ) -> tuple[Column, Column]:
        count = F.coalesce(track_totals[n_field], F.lit(0))
        total = F.coalesce(track_totals[sum_field], F.lit(0.0))
        return F.try_divide(count, week_totals[n_field]), F.try_divide(
            total - count * baseline, week_totals[n_field]
        )

    share, contribution = compute_share_and_contribution(
        F.col("own"), F.col("everyone")
    )
    prev_share, prev_contribution = compute_share_and_contribution(
        F.col("own_before"), F.col("everyone_before")
    )
    name = measure
    effect = contribution - prev_contribution
    if measure == "duration_ms":
        name = "duration_seconds"
        effect = seconds_from_ms(effect)
    fields = {
        "measure": F.lit(name),
        "share": share,
        "previous_share": prev_share,
        "effect": effect,
    }
    return F.struct(*(value.alias(field) for field, value in fields.items()))


def explain_weekly_shifts(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return each track's ``effect`` on the change in each weekly profile mean, with its shares of both weeks' values.

    Non-finite values are ignored, and null ids are grouped as one track. Rows are pre-aggregated by week and
    track, so popular tracks do not skew the joins.
    """
    per_track = feature_totals(
        features.withColumns(
            {name: finite_or_null(F.col(name)) for name in PROFILE_FEATURES}
        )
    )
    # Wrap the id in a struct to make the join null-safe.
    keys = {"week_start": truncate_to_week("loaded_at"), "track": F.struct("track_id")}
    totals = materialize(
        profile_totals(
            tracks.dropna(subset="loaded_at").withColumns(keys), per_track, list(keys)
        )
    )
    week_totals = _join_previous_week(
        totals.groupBy("week_start").agg(*merge_totals_exprs()), [], "everyone", "inner"
    )
    return (
        lookup_join(
            _join_previous_week(totals, ["track"], "own", "full"),
            materialize(week_totals),
            "week_start",
        )
        .select(
            "week_start",
            "track.track_id",
            F.inline(F.array(*map(_compute_contribution, PROFILE_MEASURES))),
        )
        .filter(F.col("share") + F.col("previous_share") > 0)
        .select(
            "week_start", "measure", "track_id", "share", "previous_share", "effect"
        )
    )


def profile_change_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute the week-over-week change in each sound profile mean to individual tracks."""
    return explain_weekly_shifts(*read_tracks_and_features(spark, sf_dir))
