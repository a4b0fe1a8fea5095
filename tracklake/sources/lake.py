"""Data lake tables shared by the jobs, stored under a single root directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake import schemas
from tracklake.functions.times import LANDING_PREFIX, TIMESTAMP_TOKEN_PATTERN
from tracklake.schemas import INT, STRING, build_schema, get_source_schema
from tracklake.sources import files
from tracklake.sources.csv_files import read_all_lines
from tracklake.sources.scratch import scratch_folder
from tracklake.sources.stage import list_feature_prefixes, scan_stage
from tracklake.sources.tables import FOLD_AFTER, MARKERS, Table

FETCHED_LISTS = build_schema(
    request_id=schemas.LONG,
    listener_id=schemas.LONG,
    time_range=STRING,
    list_limit=INT,
    run_at=schemas.TIME,
    **schemas.RESPONSE_TYPES,
)
INGEST_LOG = StructType(
    [*schemas.LIST_RESPONSES, *build_schema(reason=STRING, records=INT)]
)
REJECTED_LINES = StructType([*schemas.FEATURE_CSV_LINES, *build_schema(fault=STRING)])


def validate_prefix(prefix: str) -> str:
    """Return the prefix if it is a valid top-level stage directory name, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[^\W_][\w.-]*", prefix) or re.search(
        TIMESTAMP_TOKEN_PATTERN, prefix
    ):
        raise ValueError(
            f"The landing prefix {prefix!r} must be one plain folder name without a time in it."
        )
    if re.search(r"[0-9]{8}\Z", prefix):
        raise ValueError(
            f"The end of the landing prefix {prefix!r} would be read as part of a file's time."
        )
    return prefix


class Lake:
    """A data lake containing the raw tables, their load logs, the stage and the fallback CSV files.

    With ``by_day``, tracks, list responses and the ingest log are partitioned by date, so daily jobs and backfills
    read only the partitions they need. With a ``prefix``, tracks are landed in and loaded from that stage directory
    only. Otherwise they are landed under the default prefix and loaded from the entire stage.
    """

    is_scratch = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stage: str | None = None,
        by_day: bool = True,
        prefix: str | None = None,
    ):
        self.spark = spark
        self.prefix = LANDING_PREFIX if prefix is None else validate_prefix(prefix)
        self.load_prefix = prefix
        self.root = str(root)
        self.stage = str(stage or self.path("stage"))
        self.csv_folder = self.path("csv")
        self.top_tracks = Table(
            spark,
            self.path("raw/top_tracks"),
            schemas.TOP_TRACKS,
            "loaded_at" if by_day else None,
            ["track_id"],
        )
        self.audio_features = Table(
            spark, self.path("raw/audio_features"), schemas.AUDIO_FEATURES
        )
        self.list_responses = Table(
            spark,
            self.path("raw/list_responses"),
            FETCHED_LISTS,
            "run_at" if by_day else None,
        )
        self.feature_responses = Table(
            spark, self.path("raw/feature_responses"), schemas.FEATURE_RESPONSES
        )
        self.ingest_log = Table(
            spark,
            self.path("logs/ingested_responses"),
            INGEST_LOG,
            "run_at" if by_day else None,
        )
        self.load_history = Table(
            spark, self.path("logs/load_history"), schemas.LOAD_HISTORY
        )
        self.feature_history = Table(
            spark, self.path("logs/feature_history"), schemas.LOAD_HISTORY
        )
        self.csv_history = Table(
            spark, self.path("logs/csv_history"), schemas.LOAD_HISTORY
        )
        self.rejected_lines = Table(
            spark, self.path("quarantine/csv_lines"), REJECTED_LINES
        )

    @classmethod
    def scratch(cls, spark: SparkSession, by_day: bool = False) -> "Lake":
        """Create an empty lake in the shared scratch directory, for runs that must not modify their sources.

        Date partitioning is off by default because its shuffle does not benefit a table that is scanned once in full.
        """
        lake = cls(spark, scratch_folder(spark, "lake"), by_day=by_day)
        lake.is_scratch = True
        return lake

    @staticmethod
    def lies_at(spark: SparkSession, folder: str) -> bool:
        """Return whether a directory is a lake root that has been written to, based on its tables' commit markers."""
        return bool(files.glob_paths(spark, folder, f"{{raw,logs}}/*/{MARKERS}"))

    def database(self, name: str) -> str:
        """Return a database's name in the catalog. Scratch lakes add a unique suffix to avoid collisions."""
        return f"{name}_{self.root.rpartition('-')[2]}" if self.is_scratch else name

    def path(self, *segments: str) -> str:
        """Join path segments onto the lake root."""
        return files.join_path(self.root, *segments)

    def delivery_folder(self, delivery_id: str) -> str:
        """Return the stage directory for a delivery. The delivery is committed once the ingest log has its label."""
        if self.prefix in list_feature_prefixes(self.spark, self.stage):
            raise ValueError(
                f"The landing prefix {self.prefix!r} holds audio features."
            )
        return files.join_path(self.stage, self.prefix, f"delivery={delivery_id}")

    def landed(self, staged_df: DataFrame) -> DataFrame:
        """Filter out staged files or rows whose ``file_path`` belongs to an uncommitted delivery."""
        delivery_ids = {
            name.removeprefix("delivery=")
            for name in files.names(self.spark, self.stage, "*/delivery=?*")
        }
        uncommitted_ids = sorted(delivery_ids - self.ingest_log.labels())
        return staged_df.filter(
            ~F.regexp_extract("file_path", "^[^/]+/delivery=([0-9a-f]{32})/", 1).isin(
                uncommitted_ids
            )
        )

    def staged_rows(self) -> DataFrame:
        """Read typed rows from all landed track files, regardless of load status."""
        return self.landed(scan_stage(self.spark, self.stage, self.load_prefix))

    def source(self, name: str) -> DataFrame:
        """Read a source table by its logical name. Columns that the lake does not store are null."""
        schema = get_source_schema(name)
        readers = {
            "top_tracks": self.top_tracks.read,
            "audio_features": self.audio_features.read,
            "list_requests": self.list_responses.read,
            "list_responses": self.list_responses.read,
            "feature_responses": self.feature_responses.read,
            "feature_csv_lines": lambda: read_all_lines(self.spark, self.csv_folder),
            "staged_rows": self.staged_rows,
            "load_history": lambda: get_committed_entries(
                self.load_history, self.top_tracks
            ),
        }
        return readers[name]().to(schema)

    def table_paths(self) -> list[str]:
        """List the directories of all tables that have been written to, whether or not the write was committed."""
        return sorted(
            {
                path.rpartition("/")[0]
                for path in files.glob_paths(self.spark, self.root, "*/*/change=*")
            }
        )

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by later changes, across all tables. Jobs never delete them."""
        tables = [Table(self.spark, path, StructType()) for path in self.table_paths()]
        return [folder for table in tables for folder in table.superseded_folders()]


def get_committed_entries(log_table: Table, target_table: Table) -> DataFrame:
    """Return the log entries whose load was committed to the target table.

    A load writes its log entries first and its data last, under the same label. If it fails in between, the
    entries are ignored. Unlabelled entries, such as imported history, are always included.
    """
    committed_labels = target_table.labels()
    return log_table.rows_of(
        *(
            change
            for change in log_table.live_changes()
            if not change.label or change.label in committed_labels
        )
    )


def compact_log(
    log_table: Table, target_table: Table, max_folders: int = FOLD_AFTER
) -> None:
    """Compact a log exceeding ``max_folders`` into one directory of committed entries. Must not run during a load."""
    if len(log_table.live_changes()) > max_folders:
        log_table.replace(
            get_committed_entries(log_table, target_table).hint("rebalance")
        )
