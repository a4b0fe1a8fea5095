"""Parquet tables with atomic commits, so that an interrupted job never exposes a partial write.

Each change is a regular Spark write to a new folder, followed by an empty commit marker. Readers see only
committed folders, so changes are atomic even on object stores. Nothing is renamed or deleted, so running
readers keep a consistent snapshot. A table supports one writer at a time. Files are immutable once written,
except for listener erasure.

    top_tracks/_changes/00000002.append.<attempt>.<label>
    top_tracks/change=00000002.append.<attempt>.<label>/load_date=2025-03-02/part-....parquet

Later markers are paginated into subfolders of ``_changes``. Reads and commits list only the pages they need.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tracklake.functions.times import truncate_to_day
from tracklake.operators.joins import sort_for_shuffle
from tracklake.schemas import DAY_COLUMN, STRING
from tracklake.sources import files
from tracklake.sources.scratch import SORT_TASK_BYTES, cached, small_scans

# FOLD is a compaction. For example, "fold-17" supersedes all changes from number 17 up to itself.
APPEND = "append"
REPLACE = "replace"
REPLACE_DAYS = "days"
FOLD = "fold-"
MARKERS = "_changes"
MARKERS_PER_PAGE = 256
FOLD_AFTER = 16

# Up to this many keys are pushed down to the scan, which then skips files and pages that contain none of them.
MAX_PUSHED_KEYS = 1000

# IDs, titles and credits repeat, but a large catalog overflows Parquet's default 1 MB dictionary and falls back to
# plain encoding. Dictionary-encoded rows are so compact that row groups need a row limit, as a scan cannot split them.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 16 << 20,
    "parquet.block.row.count.limit": 1_000_000,
}

_CHANGE_COLUMN = "change"
_PAGE = "page-"

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Change:
    """A single write to a table. The label lets a restarted job check whether it already committed this change."""

    path: str
    number: int
    kind: str
    label: str

    @property
    def first_covered(self) -> int:
        """The number of the oldest change that this one supersedes, or its own number if there is none."""
        if self.kind == REPLACE:
            return 1
        return (
            int(self.kind.removeprefix(FOLD))
            if self.kind.startswith(FOLD)
            else self.number
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Table:
    """A Parquet table, optionally partitioned by the date of the ``dated_by`` timestamp column.

    Each file is sorted by the ``sorted_by`` columns, which improves compression of the file and of derived data.
    In unpartitioned tables, overwrites and compactions also cluster rows by those columns, so each value is stored
    roughly once. Appends skip the clustering: the shuffle would be several times the size of the files, and could
    not colocate the new rows with those of earlier changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
        sorted_by: Sequence = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.dated_by = dated_by
        self.sorted_by = list(sorted_by)

    def changes(self, label: str = "*") -> list[Change]:
        """Return the committed changes, oldest first, optionally filtered by a glob pattern on the label."""
        return [
            change
            for change in self._newest_first()
            if fnmatchcase(change.label, label)
        ][::-1]

    def last_number(self) -> int:
        """Return the number of the latest change, or 0 if there is none."""
        return next((change.number for change in self._newest_first()), 0)

    def last_label(self) -> str | None:
        """Return the label of the latest labeled change."""
        return next(
            (change.label for change in self._newest_first() if change.label), None
        )

    def labels(self) -> set[str]:
        """Return the labels of all committed changes."""
        return {change.label for change in self.changes() if change.label}

    def live_changes(self) -> list[Change]:
        """Return the changes that have not been superseded, oldest first."""
        return list(self._newest_first(live=True))[::-1]

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        changes = self.live_changes()
        if all(change.kind != REPLACE_DAYS for change in changes):
            return [change.path for change in changes]
        folders_by_partition: dict[str, list[str]] = {}
        for change in changes:
            for partition in files.names(self.spark, change.path, f"{DAY_COLUMN}=*"):
                existing_folders = (
                    []
                    if change.kind == REPLACE_DAYS
                    else folders_by_partition.get(partition, [])
                )
                folders_by_partition[partition] = [
                    *existing_folders,
                    files.join_path(change.path, partition),
                ]
        return [
            folder for folders in folders_by_partition.values() for folder in folders
        ]

    def superseded_folders(self) -> list[str]:
        """Return the committed folders with no current rows. They can be deleted once no reader uses them."""
        live_paths = {
            folder.partition(f"/{DAY_COLUMN}=")[0] for folder in self.live_folders()
        }
        superseded_paths = [
            change.path for change in self.changes() if change.path not in live_paths
        ]
        return [path for path in superseded_paths if files.exists(self.spark, path)]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._scan(self.live_folders()).select(self.schema.names)

    def read_dated(self) -> DataFrame:
        """Read the current snapshot, with ``load_date`` for partition pruning if the table is partitioned."""
        return self._scan(self.live_folders()).drop(_CHANGE_COLUMN)

    def read_after(self, number: int) -> DataFrame:
        """Read the current rows that were written after the given change number."""
        newer_paths = tuple(
            change.path for change in self.live_changes() if change.number > number
        )
        return self._scan(
            [path for path in self.live_folders() if path.startswith(newer_paths)]
        ).select(self.schema.names)

    def rows_of(self, *changes: Change) -> DataFrame:
        """Read the rows written by the given changes, as stored."""
        return self._scan([change.path for change in changes]).select(self.schema.names)

    def append(self, rows: DataFrame, label: str = "") -> Change:
        """Append rows, resolving columns by name."""
        return self._commit(rows, APPEND, label)

    def replace(
        self, rows: DataFrame, label: str = "", check: Check | None = None
    ) -> Change:
        """Overwrite the table. ``check`` receives the written rows and may raise to abort the commit."""
        return self._commit(rows, REPLACE, label, check)

    def replace_days(self, rows: DataFrame, check: Check | None = None) -> Change:
        """Atomically overwrite the date partitions present in ``rows``, leaving the others untouched."""
        if not self.dated_by:
            raise ValueError(f"{self.path} is not laid out by day.")
        return self._commit(rows, REPLACE_DAYS, "", check)

    def fold(self, max_folders: int = FOLD_AFTER) -> None:
        """Compact the latest changes into one if the table has more than ``max_folders`` live folders.

        An older folder is included only when the newer ones total at least half its size. Each row is therefore
        rewritten a logarithmic number of times, and small changes do not trigger a rewrite of a large table.
        """
        if self.dated_by:
            raise ValueError(
                f"{self.path} is laid out by day; replace its days instead."
            )
        live_changes = self.live_changes()
        if len(live_changes) <= max_folders:
            return
        to_compact, total_size = [], 0
        for change in reversed(live_changes):
            size = files.size(self.spark, change.path)
            if len(to_compact) > 1 and size > 2 * total_size:
                break
            to_compact, total_size = [*to_compact, change], total_size + size
        self._commit(
            self._folded([change.path for change in to_compact]),
            f"{FOLD}{to_compact[-1].first_covered}",
            "",
        )

    def _folded(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders).hint("rebalance")

    def _newest_first(self, live: bool = False) -> Iterator[Change]:
        """Yield the committed changes, newest first, skipping superseded ones if ``live`` is set."""
        names = files.names(self.spark, self._marker(), "*")[::-1]
        upper_bound = float("inf")
        for page in [*(name for name in names if name.startswith(_PAGE)), None]:
            if page and int(page.removeprefix(_PAGE)) >= upper_bound:
                continue
            for name in (
                files.names(self.spark, self._marker(page), "*")[::-1]
                if page
                else names
            ):
                if (
                    name[0].isdigit()
                    and (change := self._change(name)).number < upper_bound
                ):
                    upper_bound = change.first_covered if live else change.number
                    yield change

    def _marker(self, *name: str) -> str:
        return files.join_path(self.path, MARKERS, *name)

    def _change(self, name: str) -> Change:
        number, kind, _, label = name.split(".", 3)
        return Change(
            files.join_path(self.path, f"{_CHANGE_COLUMN}={name}"),
            int(number),
            kind,
            label,
        )

    def _by_day(self, rows: DataFrame) -> DataFrame:
        return self._rebalanced(rows, [DAY_COLUMN])

    def _rebalanced(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        if self.sorted_by:
            rows = sort_for_shuffle(rows, self.sorted_by)
        # Rebalancing keeps a rare value in one file and splits a skewed one across many tasks.
        return rows.hint("rebalance", *columns)

    def _commit(
        self, rows: DataFrame, kind: str, label: str, check: Check | None = None
    ) -> Change:
        name = f"{self.last_number() + 1:08d}.{kind}.{uuid.uuid4().hex[:8]}.{label}"
        change = self._change(name)
        rows = rows.select(self.schema.names).to(self.schema.toNullable())
        if self.dated_by:
            rows = self._by_day(
                rows.withColumn(DAY_COLUMN, truncate_to_day(self.dated_by))
            )
        elif self.sorted_by and kind != APPEND:
            rows = self._rebalanced(rows, self.sorted_by)
        if self.sorted_by:
            rows = rows.sortWithinPartitions(
                [DAY_COLUMN, *self.sorted_by] if self.dated_by else self.sorted_by
            )
        with small_scans(
            rows.sparkSession,
            SORT_TASK_BYTES if self.sorted_by and not self.dated_by else None,
        ):
            writer = rows.write.options(**COMPACT_PARQUET)
            writer.parquet(
                change.path, partitionBy=DAY_COLUMN if self.dated_by else None
            )
        if check:
            check(self.rows_of(change))
        page = change.number - change.number % MARKERS_PER_PAGE
        files.touch(
            self.spark,
            self._marker(f"{_PAGE}{page:08d}", name) if page else self._marker(name),
        )
        return change

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        partition_fields = (
            [StructField(DAY_COLUMN, DateType())] if self.dated_by else []
        )
        schema = StructType(
            [*self.schema, StructField(_CHANGE_COLUMN, STRING), *partition_fields]
        )
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(files.literal, folders))
        )


class KeyedTable(Table):
    """A merge-on-read table in which new rows supersede all earlier rows with the same key. Null is a valid key.

    An upsert writes only the changed keys. Above ``fold_after`` folders, the latest are compacted into one that
    is sorted by key, which bounds read amplification and enables data skipping for lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = FOLD_AFTER,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.fold_after = fold_after

    def read(self) -> DataFrame:
        """Read the latest rows for each key."""
        folders = self.live_folders()
        rows = self._scan(folders)
        return (
            self._newest(rows) if len(folders) > 1 else rows.select(self.schema.names)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows for the keys in ``keys_df``."""
        return self._newest(self._versions(keys_df))

    def upsert(self, rows: DataFrame, label: str = "") -> Change:
        """Insert the new keys in ``rows`` and replace all rows of the existing ones."""
        change = self.append(rows.sortWithinPartitions(self.key), label)
        self.fold(self.fold_after)
        return change

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> Change:
        """Apply ``combine`` to ``rows`` and the existing rows with the same keys, then upsert the result.

        ``combine`` aggregates rows of the table's schema by key and must accept its own output. The batch is
        pre-aggregated to shrink the join against the table, which is read only once.
        """
        batch_df = combine(rows.select(self.schema.names))
        if not self.last_number():
            return self.upsert(batch_df, label)
        with cached(batch_df), cached(self._versions(batch_df)) as versions_df:
            return self.upsert(
                combine(batch_df.unionByName(self._newest(versions_df))), label
            )

    def _versions(self, keys_df: DataFrame) -> DataFrame:
        return filter_by_keys(
            self._scan(self.live_folders()), keys_df.select(self.key).distinct()
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_changes_df = rows.groupBy(self.key).agg(
            F.max(_CHANGE_COLUMN).alias(_CHANGE_COLUMN)
        )
        return _null_safe_semi_join(rows, latest_changes_df).select(self.schema.names)

    def _folded(self, folders: Sequence[str]) -> DataFrame:
        return self._newest(self._scan(folders)).orderBy(self.key)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        # max() on a number uses a hash aggregate; on the string name it would need a sort aggregate.
        number = F.substring_index(_CHANGE_COLUMN, ".", 1).cast("long")
        return super()._scan(folders).withColumn(_CHANGE_COLUMN, number)


def _null_safe_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality."""
    conditions = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"wanted.{name}"))
        for name in keys_df.columns
    ]
    return rows.alias("stored").join(
        keys_df.alias("wanted"), reduce(and_, conditions), "left_semi"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the given distinct keys. Small key sets are pushed down to skip data in key-sorted files."""
    first_key = F.col(keys_df.columns[0])
    values = [
        value
        for (value,) in keys_df.select(first_key.cast("string")).take(
            MAX_PUSHED_KEYS + 1
        )
    ]
    if len(values) <= MAX_PUSHED_KEYS:
        predicate = first_key.isin(
            [
                F.lit(value).cast(keys_df.schema[0].dataType)
                for value in values
                if value is not None
            ]
        )
        df = df.filter(predicate | first_key.isNull() if None in values else predicate)
    return _null_safe_semi_join(df, keys_df)
