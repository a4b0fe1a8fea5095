"""Erase listeners from every table and staged file in a lake.

Spark scans the ``listener_id`` column of all files, including earlier table versions, and joins it to the requested
listeners. Only matching files are rewritten, in place, so nothing is reloaded. Like any other writer, an erasure
requires exclusive access to the lake; unlike other writers, it also breaks in-flight reads.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.plans.maintenance import rebuild_profile
from tracklake.plans.models import refresh
from tracklake.plans.steps import run_concurrently
from tracklake.schemas import LONG, STRING, build_schema
from tracklake.sources import files, stage
from tracklake.sources.lake import Lake
from tracklake.sources.rewrites import drop_keys_from_files
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import Table, create_empty_df

log = logging.getLogger(__name__)

_LISTENER = build_schema(listener_id=LONG)
_LOCATED = build_schema(file_path=STRING, listener_id=LONG)


@dataclass(frozen=True)
class ErasureReport:
    """The result of an erasure.

    ``rows`` holds current row counts per table and listener, measured before and after the erasure. ``rewritten``
    lists the modified files; those with no ``rows_left`` are left for the storage lifecycle policy to delete.
    ``unreadable`` maps each staged file that could not be scanned to its error.
    """

    rows: DataFrame
    rewritten: DataFrame
    unreadable: dict[str, str]

    @property
    def status(self) -> str:
        """``partial`` if an unreadable file may still contain the listeners, otherwise ``ok``."""
        return "partial" if self.unreadable else "ok"


def open_erasures(lake: Lake) -> Table:
    """Return the table of pending erasure requests. Completed requests remain in its earlier versions."""
    return Table(
        lake.spark, lake.path("logs/open_erasures"), build_schema(erased_id=LONG)
    )


def _scan_stage_listeners(lake: Lake) -> tuple[DataFrame, dict[str, str]]:
    """Return each staged row's file path and listener ID, regardless of file extension, and the unreadable files."""
    if not (listing := stage.list_all_part_files(lake.spark, lake.stage)).num_rows:
        return create_empty_df(lake.spark, _LOCATED), {}
    manifest = stage.inspect_files(lake.spark, listing).toArrow()
    readable_files = manifest.filter(manifest["error"].is_null())
    df = (
        stage.read_files(lake.spark, readable_files)
        if readable_files.num_rows
        else create_empty_df(lake.spark, _LOCATED)
    )
    return df.select(_LOCATED.names), stage.failed_files(manifest)


def _scan_table_listeners(lake: Lake) -> DataFrame:
    """Return distinct (file path, listener ID) pairs for all table versions. Tables without listeners yield nulls."""
    paths = map(files.literal, lake.table_paths())
    df = lake.spark.read.schema(_LISTENER).parquet(*paths, recursiveFileLookup=True)
    listener_files = df.select("_metadata.file_path", "listener_id").distinct()
    # Escape "+" first: it is a literal character in a URI, but form decoding would turn it into a space.
    return listener_files.withColumn(
        "file_path", F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    )


def _count_rows(lake: Lake, staged_rows: DataFrame, name: str) -> DataFrame:
    """Eagerly count the current rows per table and listener into the column ``name``."""
    tables = [
        (path.rpartition("/")[2], Table(lake.spark, path, _LISTENER).read())
        for path in lake.table_paths()
    ]
    tables.append(("staged_rows", staged_rows))
    labelled_dfs = [
        df.select(F.lit(table).alias("table_name"), "listener_id").dropna()
        for table, df in tables
    ]
    counts = (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("table_name", "listener_id")
        .agg(F.count("*").alias(name))
    )
    return materialize(counts)


def _erase_from_files(located: DataFrame, erased: DataFrame, root: str) -> DataFrame:
    # Deduplicate to one row per file and listener to limit join skew. Materialize before any file is rewritten.
    matches = materialize(located.distinct().join(erased, "listener_id", "left_semi"))
    return drop_keys_from_files(matches, "listener_id", root)


def erase_listeners(lake: Lake, listeners: DataFrame | None = None) -> ErasureReport:
    """Delete all rows for the given ``listener_id``s from the lake and its stage, then rebuild the models.

    The IDs are persisted first, so they can safely be derived from the rows being deleted. Pending IDs from an
    interrupted or partial erasure are always included: to resume one, call this again, with or without listeners.
    """
    requests = open_erasures(lake)
    requested_ids = (
        create_empty_df(lake.spark, _LISTENER) if listeners is None else listeners
    )
    requests.append(
        requested_ids.select(F.col("listener_id").cast("long").alias("erased_id"))
        .dropna()
        .distinct()
    )
    ids_to_erase = (
        requests.read().select(F.col("erased_id").alias("listener_id")).distinct()
    )

    staged_rows, unreadable_files = _scan_stage_listeners(lake)
    counts_before = _count_rows(lake, staged_rows, "rows_before")
    table_rewrites, stage_rewrites = run_concurrently(
        lake.spark,
        partial(
            _erase_from_files, _scan_table_listeners(lake), ids_to_erase, lake.root
        ),
        partial(_erase_from_files, staged_rows, ids_to_erase, lake.stage),
    )
    counts_after = _count_rows(lake, _scan_stage_listeners(lake)[0], "rows_after")
    refresh(lake)
    rebuild_profile(lake)
    for path, error in unreadable_files.items():
        log.warning(
            "%s could not be searched, so the erasure stays open: %s.", path, error
        )
    if not unreadable_files:
        requests.replace(create_empty_df(lake.spark, requests.schema))

    row_counts = (
        counts_before.join(counts_after, ["table_name", "listener_id"], "left")
        .join(ids_to_erase.withColumn("erased", F.lit(True)), "listener_id", "left")
        .fillna({"erased": False, "rows_after": 0})
        .select("table_name", "listener_id", "erased", "rows_before", "rows_after")
    )
    return ErasureReport(
        row_counts, table_rewrites.union(stage_rewrites), unreadable_files
    )
