"""Audio profiles: the mean popularity and audio features of groups of listed tracks.

A profile is defined over the left join of tracks and features on ``track_id`` alone, so a track with k
feature rows has weight k and a track with none contributes to popularity only. To avoid the join fan-out,
features are pre-aggregated to sums and counts per track, which yield the same means. Unlike means, those
totals can also be merged across days, listeners and micro-batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.numbers import finite_or_null, seconds_from_ms
from tracklake.functions.times import truncate_to_day, truncate_to_week
from tracklake.operators.features import build_feature_history
from tracklake.operators.joins import (
    SkewedJoinSide,
    broadcast_bytes,
    fits_broadcast,
    sample_frequent_keys,
    sort_for_shuffle,
)
from tracklake.schemas import DOUBLE, LONG
from tracklake.sources.catalog import read_tracks_and_features
from tracklake.sources.scratch import SORT_TASK_BYTES, materialize, small_scans

# The features averaged in a profile, in output column order.
PROFILE_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "tempo",
    "liveness",
    "duration_ms",
)
PROFILE_MEASURES = ("popularity", *PROFILE_FEATURES)
TOTAL_TYPES = {
    "track_rows": LONG,
    "paired_rows": LONG,
    **{f"sum_{name}": DOUBLE for name in PROFILE_MEASURES},
    **{f"n_{name}": LONG for name in PROFILE_MEASURES},
}
MEAN_TYPES = {
    f"avg_{name}": DOUBLE for name in (*PROFILE_MEASURES[:-1], "duration_seconds")
}

WATCHED_FEATURES = ("danceability", "energy", "tempo")

# Approximate Parquet size of one track's totals. Spark uses the file size to decide whether to broadcast.
TRACK_TOTALS_BYTES = 50


def feature_totals(
    features: DataFrame, names: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Return each track's feature row count and the sum and count of each feature's non-null values."""
    sums = [F.sum(F.col(name).cast("double")).alias(f"sum_{name}") for name in names]
    counts = [F.count(name).alias(f"n_{name}") for name in names]
    return (
        features.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(F.count("*").alias("k"), *sums, *counts)
    )


def _aggregate_listings(tracks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tracks.groupBy(*keys, "track_id").agg(
        F.count("*").alias("rows"),
        F.sum(F.col("popularity").cast("double")).alias("sum_popularity"),
        F.count("popularity").alias("n_popularity"),
    )


def _unaggregated_listings(tracks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tracks.select(
        *keys,
        "track_id",
        F.lit(1).alias("rows"),
        F.col("popularity").cast("double").alias("sum_popularity"),
        F.col("popularity").isNotNull().cast("int").alias("n_popularity"),
    )


def _listings_with_totals(
    tracks: DataFrame, per_track: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if not fits_broadcast(per_track):
        # The per-group aggregation of each track's rows and the join share a single shuffle.
        by_track = SkewedJoinSide(
            tracks.select(*keys, "track_id", "popularity"), "track_id"
        )
        listings = _aggregate_listings(by_track.gathered(), [*keys, "salt"])
        return listings.join(
            by_track.replicated(per_track), ["track_id", "salt"], "left"
        )
    return _unaggregated_listings(tracks, keys).join(per_track, "track_id", "left")


def _join_totals_by_listener(
    tracks: DataFrame, per_track: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join listings to track totals and repartition by listener, salting skewed listeners.

    A listener lists the same track many times. Those listings are packed into one row for the join and the
    following repartition, so the track's totals are shuffled only once per listener.
    """
    by_track = SkewedJoinSide(tracks, "track_id")
    by_listener = SkewedJoinSide(tracks, "listener_id")
    # Pre-aggregate hot listeners so that each array has one entry per group, regardless of duplicates.
    hot_listings = _aggregate_listings(tracks.filter(by_listener.is_hot), keys)
    listings = _unaggregated_listings(
        tracks.filter(~by_listener.is_hot), keys
    ).unionByName(hot_listings)
    pair_keys = ["track_id", "listener_id"]
    packed_cols = [name for name in listings.columns if name not in pair_keys]
    total_cols = per_track.drop("track_id").columns
    salted = listings.withColumn("salt", F.pmod(F.hash("listener_id"), by_track.salts))
    return (
        sort_for_shuffle(salted, pair_keys)
        .repartition("track_id", "salt")
        .groupBy(*pair_keys, "salt")
        .agg(F.sort_array(F.collect_list(F.struct(*packed_cols))).alias("bundle"))
        # One array per column is smaller than an array of structs and compresses better.
        .select(
            *pair_keys,
            "salt",
            *(F.col("bundle")[name].alias(name) for name in packed_cols),
        )
        .join(by_track.replicated(per_track), ["track_id", "salt"], "left")
        .select(
            "listener_id",
            F.pmod(F.hash("track_id"), by_listener.salts).alias("salt"),
            *total_cols,
            *packed_cols,
        )
        .repartition(
            *(["listener_id", "salt"] if by_listener.has_hot_keys else ["listener_id"])
        )
        .select(
            "listener_id",
            *total_cols,
            F.inline(F.arrays_zip(*packed_cols)).alias(*packed_cols),
        )
    )


def _join_large_catalog_totals(
    tracks: DataFrame, per_track: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join listings to totals too large to broadcast, partitioned to limit the partial aggregates per list.

    The most frequent tracks use a broadcast join, up to the broadcast threshold. Only the rows of the
    remaining tracks are shuffled.
    """
    max_broadcast_tracks = broadcast_bytes(tracks.sparkSession) // TRACK_TOTALS_BYTES
    if max_broadcast_tracks <= 0:
        return _join_totals_by_listener(tracks, per_track, keys)
    common_ids = F.broadcast(
        materialize(sample_frequent_keys(tracks, "track_id", max_broadcast_tracks))
    )
    common_tracks, common_totals = (
        df.join(common_ids, "track_id", "left_semi") for df in (tracks, per_track)
    )
    rare_tracks, rare_totals = (
        df.join(common_ids, "track_id", "left_anti") for df in (tracks, per_track)
    )
    broadcast_joined = _unaggregated_listings(common_tracks, keys).join(
        F.broadcast(common_totals), "track_id", "left"
    )
    return _join_totals_by_listener(rare_tracks, rare_totals, keys).unionByName(
        broadcast_joined.drop("track_id")
    )


def profile_totals(
    tracks: DataFrame, per_track: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each group's row counts before and after the join, and the sum and count of each measure.

    ``per_track`` comes from :func:`feature_totals`.
    """
    rows = F.col("rows")
    weight = F.coalesce("k", F.lit(1))
    feature_cols = [name for name in per_track.columns if name not in ("track_id", "k")]
    aggregates = [
        F.sum(rows).alias("track_rows"),
        F.sum(rows * weight).alias("paired_rows"),
        *(
            F.sum(F.col(name) * weight).alias(name)
            for name in ("sum_popularity", "n_popularity")
        ),
        *(F.sum(F.col(name) * rows).alias(name) for name in feature_cols),
    ]
    if "listener_id" not in keys or fits_broadcast(per_track):
        return (
            _listings_with_totals(tracks, per_track, keys)
            .groupBy(*keys)
            .agg(*aggregates)
        )
    # A plain join spreads each list across partitions, so partial aggregation would not reduce rows and would spill.
    with small_scans(tracks.sparkSession, SORT_TASK_BYTES):
        return materialize(
            _join_large_catalog_totals(tracks, per_track, keys)
            .groupBy(*keys)
            .agg(*aggregates)
        )


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [F.sum(name).alias(name) for name in TOTAL_TYPES]


def _mean(measure: str) -> Column:
    return F.try_divide(f"sum_{measure}", f"n_{measure}")


def profile_means() -> list[Column]:
    """Return the eight ``avg_`` columns derived from totals. Duration is converted to seconds after averaging."""
    means = [
        _mean(name).alias(f"avg_{name}")
        for name in PROFILE_MEASURES
        if name != "duration_ms"
    ]
    return [*means, seconds_from_ms(_mean("duration_ms")).alias("avg_duration_seconds")]


def profile_by_snapshot(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return one profile per distinct ``loaded_at`` across all listeners, treating null as its own snapshot."""
    return profile_totals(tracks, feature_totals(features), ["loaded_at"]).select(
        "loaded_at", *profile_means()
    )


def profile_by_list(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return one profile per listener and snapshot, with its row counts."""
    keys = ["listener_id", "loaded_at"]
    totals = profile_totals(tracks, feature_totals(features), keys)
    return totals.select(*keys, "track_rows", "paired_rows", *profile_means())


def _aggregate_by_week(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by week and listener, and by week alone. The ``group`` struct holds the grouping keys."""
    keys = ["week_start", "listener_id"]
    grouped = rows.groupingSets([keys, keys[:1]], *keys).agg(
        F.grouping("listener_id").alias("everyone"), *aggregates
    )
    return grouped.withColumn("group", F.struct(*keys, "everyone")).drop(
        *keys, "everyone"
    )


def profile_by_week(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return one profile per week and listener, plus a weekly rollup of all listeners with a null ``listener_id``."""
    dated_tracks = tracks.dropna(subset="loaded_at")
    per_track = feature_totals(features)
    week = truncate_to_week("loaded_at")
    snapshot_count = F.count_distinct("loaded_at").alias("snapshots")
    if fits_broadcast(per_track):
        list_totals = profile_totals(
            dated_tracks, per_track, ["listener_id", "loaded_at"]
        )
        weekly = _aggregate_by_week(
            list_totals.withColumn("week_start", week),
            snapshot_count,
            *merge_totals_exprs(),
        )
    else:
        # A large catalog spreads each list across partitions. Only the snapshot count needs list granularity, so
        # aggregate the wide totals directly by week to avoid shuffling or materializing them per list.
        dated_tracks = dated_tracks.withColumn("week_start", week)
        totals = profile_totals(dated_tracks, per_track, ["listener_id", "week_start"])
        weekly = _aggregate_by_week(totals, *merge_totals_exprs()).join(
            _aggregate_by_week(dated_tracks, snapshot_count), "group"
        )
    return weekly.select(
        "group.week_start", "group.listener_id", "snapshots", *profile_means()
    )


def _daily_totals(tracks: DataFrame, per_track: DataFrame) -> DataFrame:
    dated_tracks = tracks.dropna(subset="loaded_at").withColumn(
        "day", truncate_to_day("loaded_at")
    )
    return profile_totals(dated_tracks, per_track, ["listener_id", "day"])


def _listener_day_window(start_offset: int, end_offset: int) -> Window:
    """Return a per-listener range window with offsets in calendar days. Expects one row per listener and day."""
    return (
        Window.partitionBy("listener_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def rolling_profile(tracks: DataFrame, features: DataFrame, days: int = 7) -> DataFrame:
    """Return each listener's profile over the trailing ``days`` calendar days, for every day they have data."""
    trailing_window = _listener_day_window(1 - days, 0)
    return (
        _daily_totals(tracks, feature_totals(features))
        .select(
            "listener_id",
            "day",
            F.count("*").over(trailing_window).cast("int").alias("days_seen"),
            *(F.sum(name).over(trailing_window).alias(name) for name in TOTAL_TYPES),
        )
        .select("listener_id", "day", "days_seen", *profile_means())
    )


def find_anomalies(
    tracks: DataFrame,
    features: DataFrame,
    baseline_days: int = 14,
    min_baseline_days: int = 7,
    z_threshold: float = 3.0,
    min_relative_change: float = 0.1,
) -> DataFrame:
    """Find days on which a listener's mean for a measure deviates from the baseline of preceding daily means.

    The relative threshold avoids flagging tiny changes for listeners with a low-variance baseline.
    """
    finite_features = features.withColumns(
        {name: finite_or_null(F.col(name)) for name in WATCHED_FEATURES}
    )
    baseline_window = _listener_day_window(-baseline_days, -1)
    measures = [
        F.struct(
            F.lit(name).alias("measure"),
            _mean(name).alias("day_mean"),
            F.avg(_mean(name)).over(baseline_window).alias("baseline_mean"),
            F.count(_mean(name))
            .over(baseline_window)
            .cast("int")
            .alias("baseline_days"),
            F.stddev_samp(_mean(name)).over(baseline_window).alias("deviation"),
        )
        for name in ("popularity", *WATCHED_FEATURES)
    ]
    change = F.abs(F.col("day_mean") - F.col("baseline_mean"))
    return (
        _daily_totals(tracks, feature_totals(finite_features, WATCHED_FEATURES))
        .select("listener_id", "day", F.array(*measures).alias("measures"))
        .select("listener_id", "day", F.inline("measures"))
        .filter(F.col("baseline_days") >= min_baseline_days)
        .filter(
            (change > z_threshold * F.col("deviation"))
            & (change > min_relative_change * F.abs("baseline_mean"))
        )
        .drop("deviation")
    )


def profile_as_of(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Return one profile per snapshot using point-in-time features, so later loads never change it."""
    listings = _aggregate_listings(tracks.dropna(subset="loaded_at"), ["loaded_at"])
    version = F.struct("valid_from", *PROFILE_FEATURES).alias("version")
    versions = build_feature_history(features).select(
        "track_id", F.col("valid_from").alias("loaded_at"), version
    )
    # As-of lookup in one sorted pass per track. A join would compare every version with every snapshot.
    as_of_window = Window.partitionBy("track_id").orderBy("loaded_at")
    rows = F.col("rows")

    def count_non_null_rows(name: str) -> Column:
        return F.sum(F.when(F.col(name).isNotNull(), rows).otherwise(0))

    return (
        listings.unionByName(versions, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(as_of_window))
        .filter(rows.isNotNull())
        .select(*listings.columns, "version.*")
        .groupBy("loaded_at")
        .agg(
            F.sum(rows).alias("track_rows"),
            count_non_null_rows("valid_from").alias("matched_rows"),
            *(F.sum(name).alias(name) for name in ("sum_popularity", "n_popularity")),
            *(
                F.sum(F.col(name).cast("double") * rows).alias(f"sum_{name}")
                for name in PROFILE_FEATURES
            ),
            *(
                count_non_null_rows(name).alias(f"n_{name}")
                for name in PROFILE_FEATURES
            ),
        )
        .select("loaded_at", "track_rows", "matched_rows", *profile_means())
    )


def grouped_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each snapshot's means in the stored units, with the non-null count of each measure."""
    tracks, features = read_tracks_and_features(spark, sf_dir)
    means = [_mean(name).alias(f"avg_{name}") for name in PROFILE_MEASURES]
    counts = [
        F.coalesce(f"n_{name}", F.lit(0)).alias(f"{name}_values")
        for name in PROFILE_MEASURES
    ]
    return profile_totals(tracks, feature_totals(features), ["loaded_at"]).select(
        "loaded_at", *means, *counts
    )


def ms_to_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each snapshot's mean track duration in milliseconds and in seconds."""
    tracks, features = read_tracks_and_features(spark, sf_dir)
    mean_ms = _mean("duration_ms")
    totals = profile_totals(
        tracks, feature_totals(features, ["duration_ms"]), ["loaded_at"]
    )
    mean_seconds = seconds_from_ms(mean_ms).alias("avg_duration_seconds")
    return totals.select("loaded_at", mean_ms.alias("avg_duration_ms"), mean_seconds)


def listener_snapshot_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audio profile for each listener and snapshot."""
    return profile_by_list(*read_tracks_and_features(spark, sf_dir))


def weekly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audio profile for each calendar week, per listener and overall."""
    return profile_by_week(*read_tracks_and_features(spark, sf_dir))


def rolling_listener_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listener's seven-day rolling audio profile."""
    return rolling_profile(*read_tracks_and_features(spark, sf_dir))


def profile_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days on which a listener's profile deviates sharply from the previous two weeks."""
    return find_anomalies(*read_tracks_and_features(spark, sf_dir))


def snapshot_profile_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible point-in-time profile of each snapshot, counting every listing once."""
    return profile_as_of(*read_tracks_and_features(spark, sf_dir))
