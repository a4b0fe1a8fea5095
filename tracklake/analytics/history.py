"""Reports on how lists and tracks change between snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.times import truncate_to_day, truncate_to_week
from tracklake.operators.lists import LIST_KEY, track_appearances, identified
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize


def compute_rank_movements(tracks: DataFrame) -> DataFrame:
    """Classify each track's rank change since the listener's previous list.

    A track that leaves the list gets a ``dropped`` row in the next snapshot.
    """
    rank = F.col("list_rank")
    previous_rank = F.col("previous_rank")
    movement = (
        F.when(F.col("times_listed") == 1, "new")
        .when(previous_rank.isNull(), "returned")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    listed_event = F.struct(
        "loaded_at", "list_rank", "previous_rank", movement.alias("movement")
    )
    dropped_event = F.struct(
        F.col("next_loaded_at").alias("loaded_at"),
        F.lit(None).cast("int").alias("list_rank"),
        rank.alias("previous_rank"),
        F.lit("dropped").alias("movement"),
    )
    is_dropped_next = F.col("next_loaded_at").isNotNull() & ~F.col("stays")
    events = F.when(is_dropped_next, F.array(listed_event, dropped_event)).otherwise(
        F.array(listed_event)
    )
    return (
        track_appearances(tracks)
        .select("listener_id", "track_id", F.inline(events))
        .select(*LIST_KEY, "track_id", "list_rank", "previous_rank", "movement")
    )


def compute_turnover(tracks: DataFrame) -> DataFrame:
    """Count the tracks kept, added, removed and moved between consecutive lists, with their Jaccard similarity.

    Each listener's first list has no predecessor and is omitted.
    """
    kept, added, removed, moved = (
        F.col(name) for name in ("kept", "added", "removed", "moved")
    )
    window = Window.partitionBy("listener_id").orderBy("loaded_at")
    return (
        track_appearances(tracks)
        .groupBy(*LIST_KEY)
        .agg(
            F.count("*").alias("size"),
            F.count("previous_rank").alias("kept"),
            F.count_if(F.col("previous_rank") != F.col("list_rank")).alias("moved"),
        )
        .select(
            *LIST_KEY,
            F.lag("loaded_at").over(window).alias("previous_loaded_at"),
            kept,
            (F.col("size") - kept).alias("added"),
            (F.lag("size").over(window) - kept).alias("removed"),
            moved,
        )
        .dropna(subset="previous_loaded_at")
        .withColumns(
            {
                "similarity": kept / (kept + added + removed),
                "unchanged": added + removed + moved == 0,
            }
        )
    )


def find_streaks(tracks: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive appearances of a track in a listener's lists."""
    # Gaps and islands: the running count of lists missing the track is constant within a streak.
    lists_missed = (F.col("list_no") - F.col("times_listed")).alias("lists_missed")
    return (
        track_appearances(tracks)
        .groupBy("listener_id", "track_id", lists_missed)
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count("*").alias("lists"),
            F.min("list_rank").alias("best_rank"),
            F.bool_or(F.col("next_loaded_at").isNull()).alias("ongoing"),
        )
        .drop("lists_missed")
    )


def retention(tracks: DataFrame) -> DataFrame:
    """Compute weekly retention of (listener, track) pairs, grouped into cohorts by the week first listed.

    Each week's denominator includes only listeners with a list that week, so listener churn does not lower retention.
    """
    weekly = (
        identified(tracks)
        .select("listener_id", "track_id", truncate_to_week("loaded_at").alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("listener_id", "track_id"))
    with_cohort = weekly.withColumn("cohort_week", cohort_week)
    track_counts = materialize(
        with_cohort.groupBy("listener_id", "cohort_week", "week").count()
    )

    # From here on, there is at most one row per (listener_id, cohort_week, week).
    cohorts = track_counts.filter(F.col("week") == F.col("cohort_week")).drop("week")
    active_weeks = track_counts.select("listener_id", "week").distinct()
    observed = cohorts.join(active_weeks, "listener_id").filter(
        F.col("week") >= F.col("cohort_week")
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        observed.withColumnRenamed("count", "observed")
        .unionByName(
            track_counts.withColumnRenamed("count", "retained"),
            allowMissingColumns=True,
        )
        .groupBy("cohort_week", weeks_later)
        .agg(
            F.sum("observed").alias("observed_pairs"),
            F.coalesce(F.sum("retained"), F.lit(0)).alias("retained_pairs"),
        )
        .select(
            "cohort_week",
            "weeks_later",
            F.max("observed_pairs")
            .over(Window.partitionBy("cohort_week"))
            .alias("cohort_pairs"),
            "observed_pairs",
            "retained_pairs",
            (F.col("retained_pairs") / F.col("observed_pairs")).alias("retention"),
        )
    )


def build_popularity_periods(tracks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's maximum daily popularity over the days it was observed."""
    window = Window.partitionBy("track_id").orderBy("valid_from")
    days_left = (
        F.count("*").over(Window.partitionBy("track_id"))
        - F.row_number().over(window)
        + 1
    )
    return (
        identified(tracks)
        .dropna(subset="popularity")
        .groupBy("track_id", truncate_to_day("loaded_at").alias("valid_from"))
        .agg(F.max("popularity").alias("popularity"))
        .withColumns(
            {
                "step": F.col("popularity") - F.lag("popularity").over(window),
                "days_left": days_left,
            }
        )
        .filter(~F.col("step").eqNullSafe(0))
        .select(
            "track_id",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            "popularity",
            "step",
            (F.col("days_left") - F.lead("days_left", default=0).over(window)).alias(
                "days_seen"
            ),
        )
    )


def rank_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new entries, re-entries, rank changes and drops between each listener's consecutive lists."""
    return compute_rank_movements(read_source(spark, sf_dir, "top_tracks"))


def list_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the turnover between consecutive lists, to help assess whether a daily fetch is worthwhile."""
    return compute_turnover(read_source(spark, sf_dir, "top_tracks"))


def track_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every streak of a track in a listener's lists, with its length and peak rank."""
    return find_streaks(read_source(spark, sf_dir, "top_tracks"))


def track_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly cohort retention curves for newly listed tracks."""
    return retention(read_source(spark, sf_dir, "top_tracks"))


def popularity_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's popularity history, with one row per period of constant popularity."""
    return build_popularity_periods(read_source(spark, sf_dir, "top_tracks"))
