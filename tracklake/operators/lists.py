"""Operations on top-track lists. A list is the set of rows with the same ``listener_id`` and ``loaded_at``.

No window covers all of a listener's rows. One covers their list timestamps and another the lists containing a
track, so window partitions are bounded by the number of snapshots regardless of a listener's row count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.times import timestamp_literal
from tracklake.operators.ranking import top_k
from tracklake.operators.responses import LIST_LIMIT
from tracklake.sources.catalog import read_source

LIST_KEY = ["listener_id", "loaded_at"]


def identified(tracks: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``track_id`` and ``loaded_at``."""
    return tracks.filter(F.col("track_id").isNotNull() & F.col("loaded_at").isNotNull())


def distinct_list_entries(tracks: DataFrame) -> DataFrame:
    """Deduplicate tracks within each list, keeping the minimum ``list_rank``."""
    return tracks.groupBy(*LIST_KEY, "track_id").agg(
        F.min("list_rank").alias("list_rank")
    )


def listener_tracks(tracks: DataFrame) -> DataFrame:
    """Return the distinct ``(listener_id, track_id)`` pairs across all lists, excluding null track ids."""
    return (
        tracks.filter(F.col("track_id").isNotNull())
        .select("listener_id", "track_id")
        .distinct()
    )


def lookback_cutoff(tracks: DataFrame, days: int) -> Column:
    """Return a timestamp literal ``days`` days before the latest snapshot, or null if no row has a timestamp."""
    latest = tracks.agg(F.max("loaded_at")).first()[0]
    return (
        F.lit(None).cast("timestamp_ntz")
        if latest is None
        else timestamp_literal(latest - timedelta(days=days))
    )


def track_history_window() -> Window:
    """Return a window over :func:`track_appearances`, partitioned by listener and track, oldest list first."""
    return Window.partitionBy("listener_id", "track_id").orderBy("list_no")


def track_appearances(tracks: DataFrame) -> DataFrame:
    """Annotate each distinct list entry with its position in the listener's list history.

    ``list_no`` numbers the lists from 1, ``last_rank`` is the list's maximum rank and ``next_loaded_at`` is the
    next list's timestamp. ``previous_rank`` is the track's rank in the previous list, ``times_listed`` is its
    running count of appearances, and ``stays`` indicates whether it appears in the next list.
    """
    valid_tracks = identified(tracks)
    list_window = Window.partitionBy("listener_id").orderBy("loaded_at")
    list_cols = {
        "list_no": F.row_number().over(list_window),
        "next_loaded_at": F.lead("loaded_at").over(list_window),
    }
    lists = (
        valid_tracks.groupBy(LIST_KEY)
        .agg(F.max("list_rank").alias("last_rank"))
        .withColumns(list_cols)
    )
    history_window = track_history_window()
    list_no = F.col("list_no")
    in_previous_list = F.lag(list_no).over(history_window) == list_no - 1
    return (
        distinct_list_entries(valid_tracks)
        .join(lists, LIST_KEY)
        .withColumns(
            {
                "previous_rank": F.when(
                    in_previous_list, F.lag("list_rank").over(history_window)
                ),
                "times_listed": F.row_number().over(history_window),
                "stays": F.lead(list_no).over(history_window).eqNullSafe(list_no + 1),
            }
        )
    )


def top_list_entries(tracks: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Return the top ``limit`` distinct tracks of each list by rank, numbered consecutively in ``position``."""
    order = ["list_rank", F.col("track_id").asc_nulls_last()]
    return top_k(distinct_list_entries(tracks), LIST_KEY, order, limit).select(
        *LIST_KEY, "position", "track_id", "list_rank"
    )


def top_n_per_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 25 tracks of each stored list, even where loads were duplicated or merged."""
    return top_list_entries(read_source(spark, sf_dir, "top_tracks"))
