"""Data quality checks on the raw tables and the load schedule. Review these before relying on the models."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.times import truncate_to_day
from tracklake.operators.features import exclude_matching_tracks, track_ids
from tracklake.operators.joins import lookup_join
from tracklake.schemas import FEATURES, UNIT_FEATURES
from tracklake.sources.catalog import (
    Sources,
    folder_sources,
    read_source,
    read_tracks_and_features,
)
from tracklake.sources.scratch import materialize

# Sources monitored for freshness, mapped to their arrival timestamp columns.
ARRIVAL_TIME_COLUMNS = {
    "list_responses": "fetched_at",
    "top_tracks": "loaded_at",
    "feature_responses": "fetched_at",
    "audio_features": "loaded_at",
}


def _build_check_report(
    table: str, groups: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per check. ``groups`` must have a ``rows`` count; each check counts a group's failing rows."""
    totals = groups.agg(
        F.sum("rows").alias("total_rows"),
        *(F.sum(expr).alias(name) for name, expr in checks.items())
    )
    unpivoted = totals.fillna(0).unpivot(
        "total_rows", list(checks), "check_name", "failing_rows"
    )
    return unpivoted.select(
        F.lit(table).alias("table_name"), "check_name", "failing_rows", "total_rows"
    )


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("rows"))


def check_tracks(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Count duplicate track rows and those with nulls, out-of-range popularity or no features."""
    per_track = (
        tracks.groupBy(tracks.columns)
        .agg(F.count("*").alias("rows"))
        .groupBy("track_id")
        .agg(
            F.sum(_row_count_if(F.col("loaded_at").isNull())).alias("undated"),
            F.sum(_row_count_if(F.col("popularity").isNull())).alias("unrated"),
            F.sum(_row_count_if(~F.col("popularity").between(0, 100))).alias(
                "misrated"
            ),
            F.sum(F.col("rows") - 1).alias("repeats"),
            F.sum("rows").alias("rows"),
        )
        .join(
            track_ids(features).withColumn("covered", F.lit(True)), "track_id", "left"
        )
    )
    checks = {
        "null_track_id": _row_count_if(F.col("track_id").isNull()),
        "null_loaded_at": F.col("undated"),
        "null_popularity": F.col("unrated"),
        "popularity_range": F.col("misrated"),
        "repeated_row": F.col("repeats"),
        "no_features": _row_count_if(
            F.col("track_id").isNotNull() & F.col("covered").isNull()
        ),
    }
    return _build_check_report("top_tracks", per_track, checks)


def check_features(features: DataFrame) -> DataFrame:
    """Count feature rows with nulls, out-of-range values or a duplicate track id (excluding its first row)."""
    per_track = features.groupBy("track_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("loaded_at").isNull()).alias("undated"),
        F.count_if(F.greatest(*(F.col(name).isNull() for name in FEATURES))).alias(
            "incomplete"
        ),
        F.count_if(
            F.greatest(*(~F.col(name).between(0, 1) for name in UNIT_FEATURES))
        ).alias("out_of_range"),
    )
    checks = {
        "null_track_id": _row_count_if(F.col("track_id").isNull()),
        "null_loaded_at": F.col("undated"),
        "null_feature": F.col("incomplete"),
        "repeated_track": F.when(F.col("track_id").isNotNull(), F.col("rows") - 1),
        "unit_range": F.col("out_of_range"),
    }
    return _build_check_report("audio_features", per_track, checks)


def measure_coverage(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Measure each snapshot's feature coverage and the join fan-out from tracks with multiple feature rows."""
    track_counts = tracks.groupBy("loaded_at", "track_id").agg(
        F.count("*").alias("rows")
    )
    feature_counts = features.groupBy("track_id").agg(F.count("*").alias("k"))
    match_count = F.col("k")
    has_id = F.col("track_id").isNotNull()
    return (
        track_counts.join(feature_counts, "track_id", "left")
        .fillna(0, "k")
        .groupBy("loaded_at")
        .agg(
            F.sum("rows").alias("track_rows"),
            F.sum(_row_count_if(match_count >= 1)).alias("covered_rows"),
            F.sum(_row_count_if(match_count >= 2)).alias("multiplied_rows"),
            F.sum(_row_count_if(~has_id)).alias("null_id_rows"),
            F.sum(F.col("rows") * F.greatest(match_count, F.lit(1))).alias(
                "paired_rows"
            ),
            F.count_if(has_id & (match_count == 0)).alias("missing_tracks"),
        )
        .fillna(0)
        .withColumn("coverage", F.col("covered_rows") / F.col("track_rows"))
    )


def find_gaps(tracks: DataFrame) -> DataFrame:
    """Find each listener's date ranges without a list, and count the days in each with no load for any listener."""
    dated_tracks = tracks.dropna(subset="loaded_at")
    listener_days = dated_tracks.select(
        "listener_id", truncate_to_day("loaded_at").alias("day")
    ).distinct()
    # Collect all days with a load into one sorted array; a day's index is the number of loaded days before it.
    loaded_days = listener_days.agg(F.array_sort(F.collect_set("day")).alias("days"))
    indexed = listener_days.join(
        F.broadcast(loaded_days.select(F.posexplode("days").alias("day_no", "day"))),
        "day",
    )
    listener_window = Window.partitionBy("listener_id").orderBy("day")
    missed_days = F.datediff(F.lead("day").over(listener_window), "day") - 1
    days_with_other_loads = F.lead("day_no").over(listener_window) - F.col("day_no") - 1
    return indexed.select(
        "listener_id",
        F.date_add("day", 1).alias("gap_start"),
        F.date_add("day", missed_days).alias("gap_end"),
        missed_days.alias("missed_days"),
        (missed_days - days_with_other_loads).alias("days_without_any_load"),
    ).filter(F.col("missed_days") > 0)


def measure_freshness(
    sources: Sources,
    warn_after: timedelta = timedelta(hours=36),
    fail_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return each source's latest timestamp, its lag behind the freshest source and a freshness status.

    The status is ``pass``, ``warn`` or ``fail``; a source with no timestamped rows fails. Each source feeds
    the next, so a lagging source shows which pipeline stage has stalled.
    """
    source_stats = [
        sources(name).agg(
            F.lit(name).alias("source"),
            F.count("*").alias("row_count"),
            F.max(col).alias("latest_at"),
        )
        for name, col in ARRIVAL_TIME_COLUMNS.items()
    ]
    rows = F.collect_list(F.struct("source", "row_count", "latest_at")).alias("rows")
    combined_stats = reduce(DataFrame.unionByName, source_stats).agg(
        rows, F.max("latest_at").alias("newest")
    )
    lag = F.col("newest") - F.col("latest_at")
    status = (
        F.when(lag <= F.lit(warn_after), "pass")
        .when(lag <= F.lit(fail_after), "warn")
        .otherwise("fail")
    )
    freshness_cols = {
        "hours_behind": lag.cast("decimal(24,6)").cast("double") / 3600,
        "status": status,
    }
    return (
        combined_stats.select(F.inline("rows"), "newest")
        .withColumns(freshness_cols)
        .drop("newest")
    )


def find_id_mismatches(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Find listed tracks without features whose id matches an orphaned feature id after trimming and lowercasing.

    ``candidates`` counts the matching feature ids and ``feature_track_id`` is their minimum. Ids are
    case-sensitive, so these matches need verifying at the source; no job uses them as join keys.
    """
    join_key = F.lower(F.trim("track_id")).alias("loose_id")
    counts = (
        tracks.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(F.count("*").alias("track_rows"))
    )
    counts = materialize(counts)
    orphan_groups = exclude_matching_tracks(track_ids(features), counts).groupBy(
        join_key
    )
    candidates = orphan_groups.agg(
        F.count("*").alias("candidates"), F.min("track_id").alias("feature_track_id")
    )
    return lookup_join(
        exclude_matching_tracks(counts, features).select("*", join_key),
        candidates,
        "loose_id",
    ).drop("loose_id")


def source_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report failing row counts for the eleven data quality checks on the two raw tables."""
    tracks, features = read_tracks_and_features(spark, sf_dir)
    return check_tracks(tracks, features).unionByName(check_features(features))


def feature_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each snapshot's feature coverage, which indicates how reliable its profile is."""
    return measure_coverage(*read_tracks_and_features(spark, sf_dir))


def missed_snapshot_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missed snapshot days, distinguishing schedule outages from per-listener failures."""
    return find_gaps(read_source(spark, sf_dir, "top_tracks"))


def source_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which source tables are stale relative to the others."""
    return measure_freshness(folder_sources(spark, sf_dir))


def feature_id_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report coverage gaps that may be caused by malformed ids in the features table."""
    return find_id_mismatches(*read_tracks_and_features(spark, sf_dir))
