"""Load files into the raw tables exactly once.

Files are tracked by path, so age and arrival order do not matter, and identical content at a different path is
loaded again. A load writes its history entries first and its data rows last; see ``get_committed_entries``.
"""

import logging
import uuid
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.functions.times import timestamp_literal, utc_now
from tracklake.operators.feature_csv import parse_records
from tracklake.operators.features import track_ids
from tracklake.operators.instalments import collect_batches
from tracklake.operators.joins import lookup_join
from tracklake.operators.stage_state import loaded_paths
from tracklake.plans.steps import run_concurrently
from tracklake.schemas import FAILED, LANDING_FILE, LOADED, TOP_TRACKS
from tracklake.sources import files, stage
from tracklake.sources.catalog import read_source
from tracklake.sources.csv_files import add_line_numbers, scan_lines
from tracklake.sources.lake import Lake, get_committed_entries, compact_log
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import Table

log = logging.getLogger(__name__)

# Load time for runs over a source folder, fixed to make them reproducible.
REPLAY_LOAD_TIME = datetime(2025, 3, 17)

# Spark error conditions that indicate a bad input file rather than a cluster or target failure.
_READ_FAILURES = ("FAILED_READ_FILE", "PARQUET_TYPE_")


@dataclass(frozen=True)
class LoadReport:
    """The result of a load: file and row counts, errors by failed file, and the number of quarantined CSV lines."""

    files: int = 0
    rows: int = 0
    failed_files: dict[str, str] = field(default_factory=dict)
    rejected_lines: int = 0

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(
            self.files + other.files,
            self.rows + other.rows,
            self.failed_files | other.failed_files,
            self.rejected_lines + other.rejected_lines,
        )


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Set ``loaded_at`` to ``load_time`` on every row."""
    return df.withColumn("loaded_at", timestamp_literal(load_time))


def _history_entries(attempts: DataFrame) -> DataFrame:
    status = F.when(F.col("error").isNull(), LOADED).otherwise(FAILED)
    return attempts.withColumns(
        {"attempted_at": timestamp_literal(utc_now()), "status": status}
    ).hint("rebalance")


def _append_and_count(table: Table, df: DataFrame, label: str) -> int:
    """Append rows and return the number written, read from the new files' Parquet footers."""
    return table.rows_of(table.append(df, label)).count()


def waiting_files(lake: Lake) -> DataFrame:
    """Return the staged track files that are not loaded yet, excluding those from uncommitted landings."""
    loaded_files = loaded_paths(lake.source("load_history"))
    listing = lake.spark.createDataFrame(
        stage.list_track_files(lake.spark, lake.stage, lake.load_prefix)
    )
    return lake.landed(listing).join(loaded_files, "file_path", "left_anti")


@dataclass(frozen=True)
class StageLoad:
    """Loads staged files with the schema ``content`` into ``target`` and records each attempt in ``history``.

    ``loaded_at`` comes from the file path unless ``load_time`` is set. ``derived`` defines the other target columns.
    """

    content: StructType
    target: Table
    history: Table
    load_time: datetime | None = None
    derived: dict[str, Column] = field(default_factory=dict)

    def run(
        self,
        pending_files: DataFrame,
        files_per_instalment: int = stage.FILES_PER_INSTALMENT,
    ) -> LoadReport:
        """Append the files in batches. A file that cannot be read or timestamped fails without blocking the rest."""
        compact_log(self.history, self.target)
        return sum(
            map(
                self._load,
                collect_batches(pending_files, "file_path", files_per_instalment),
            ),
            LoadReport(),
        )

    def _load(self, listing: pa.Table) -> LoadReport:
        manifest = stage.inspect_files(self.target.spark, listing, content=self.content)
        if self.load_time is None:
            timestamp_error = F.when(
                stage.has_invalid_snapshot_time(), "the path names no real time"
            )
            manifest = manifest.withColumn(
                "error", F.coalesce("error", timestamp_error)
            )
        report = self._append_sound_files(manifest.toArrow())
        for path, error in report.failed_files.items():
            log.warning("%s was not loaded: %s.", path, error)
        return report

    def _append_sound_files(self, manifest: pa.Table) -> LoadReport:
        """Append the batch, bisecting it on read errors to isolate corrupt files that passed the footer check."""
        try:
            return self._append(manifest)
        except (Py4JJavaError, PySparkException) as exc:
            if not any(condition in str(exc) for condition in _READ_FAILURES):
                raise
        if manifest.num_rows == 1:
            return self._append(
                manifest.drop_columns("error").append_column(
                    "error", [["its rows cannot be read"]]
                )
            )
        midpoint = manifest.num_rows // 2
        return self._append_sound_files(manifest[:midpoint]) + self._append_sound_files(
            manifest[midpoint:]
        )

    def _append(self, manifest: pa.Table) -> LoadReport:
        spark = self.target.spark
        failed_files = stage.failed_files(manifest)
        readable_files = manifest.filter(manifest["error"].is_null())
        entries = _history_entries(
            spark.createDataFrame(manifest.select(["file_path", "error"]))
        )
        if not readable_files.num_rows:
            self.history.append(entries)
            return LoadReport(failed_files=failed_files)

        loaded_at = (
            F.col("snapshot_at")
            if self.load_time is None
            else timestamp_literal(self.load_time)
        )
        df = stage.read_files(spark, readable_files, self.content).withColumns(
            {"loaded_at": loaded_at, **self.derived}
        )
        label = uuid.uuid4().hex
        self.history.append(entries, label)
        return LoadReport(
            readable_files.num_rows,
            _append_and_count(self.target, df, label),
            failed_files,
        )


def load_stage(
    lake: Lake,
    load_time: datetime | None = None,
    files_per_instalment: int = stage.FILES_PER_INSTALMENT,
) -> LoadReport:
    """Append all pending staged track files to the tracks table.

    ``loaded_at`` comes from the file path unless ``load_time`` is given. Failed files are retried
    by the next load.
    """
    loader = StageLoad(LANDING_FILE, lake.top_tracks, lake.load_history, load_time)
    return loader.run(waiting_files(lake), files_per_instalment)


def load_feature_csv(
    lake: Lake, folder: str, load_time: datetime, only_missing: bool = False
) -> LoadReport:
    """Append the valid lines from each pending CSV file in a folder and quarantine the invalid ones.

    With ``only_missing``, the files act as a fallback: only tracks that had no feature row before the load
    are added. All files are appended in one atomic commit so an interruption cannot change which tracks qualify.
    """
    compact_log(lake.csv_history, lake.audio_features)
    loaded_files = loaded_paths(
        get_committed_entries(lake.csv_history, lake.audio_features)
    )
    pending_files = (
        files.list_files(lake.spark, folder)
        .join(loaded_files, "file_path", "left_anti")
        .toArrow()
    )
    if not pending_files.num_rows:
        return LoadReport()

    parsed = parse_records(
        *scan_lines(lake.spark, folder, pending_files["file_path"].to_pylist())
    )
    is_invalid = F.col("fault").isNotNull()
    materialized = materialize(
        parsed.withColumn("line", F.when(is_invalid, F.col("line"))).drop(
            "track_name", "artists"
        )
    )
    records = add_line_numbers(materialized).filter(F.col("line_no") > 1)
    valid_records = records.filter(~is_invalid)
    if only_missing:
        existing_ids = track_ids(lake.audio_features.read())
        valid_records = lookup_join(
            valid_records.dropna(subset="track_id"),
            existing_ids,
            "track_id",
            "left_anti",
        )

    label = uuid.uuid4().hex
    attempts = lake.spark.createDataFrame(pending_files).withColumn(
        "error", F.lit(None).cast("string")
    )
    _, rejected_count = run_concurrently(
        lake.spark,
        lambda: lake.csv_history.append(_history_entries(attempts), label),
        lambda: _append_and_count(
            lake.rejected_lines, records.filter(is_invalid), label
        ),
    )
    appended_count = _append_and_count(
        lake.audio_features, with_load_time(valid_records, load_time), label
    )
    if rejected_count:
        log.warning(
            "%d CSV lines were set aside in %s.",
            rejected_count,
            lake.rejected_lines.path,
        )
    return LoadReport(
        pending_files.num_rows, appended_count, rejected_lines=rejected_count
    )


def quarantined_lines(lake: Lake) -> DataFrame:
    """Return the CSV lines quarantined by committed loads, with their file, line number and rejection reason."""
    return get_committed_entries(lake.rejected_lines, lake.audio_features)


def stamp_run_time(
    spark: SparkSession, sf_dir: str, load_time: datetime = REPLAY_LOAD_TIME
) -> DataFrame:
    """Return all staged rows as a single snapshot, matching a load with a fixed ``load_time``."""
    return with_load_time(
        stage.parse_staged_rows(read_source(spark, sf_dir, "staged_rows")), load_time
    ).select(TOP_TRACKS.names)
