"""Skew-aware joins for data where a few keys account for a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle.
A lookup table that was just aggregated by the join key does not, so hot keys are salted here.
"""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, IntegralType

HOT_KEY_ROWS = 50_000
HOT_KEY_SAMPLE = 0.001

# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Number of rows to sample per requested key when estimating the most frequent keys.
SAMPLE_ROWS_PER_KEY = 5

TILE_ROWS = 1000

# With up to this many lookup rows per key, join fan-out is too small to overload a task.
FEW_MATCHES = 8


def task_count(spark: SparkSession) -> int:
    """Return the task count for a wide transformation: the shuffle partition count, but at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if automatic broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_bytes(df.sparkSession)
    )


def sample_frequent_keys(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Return up to ``count`` of the most frequent non-null keys in a sample whose size does not grow with the input."""
    fraction = min(1.0, SAMPLE_ROWS_PER_KEY * count / max(rows.count(), 1))
    sample = rows.select(key).sample(fraction=fraction, seed=0).dropna()
    return (
        sample.groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(count)
        .select(key)
    )


def sort_for_shuffle(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort within partitions so that repeated values are adjacent and compress better in the next shuffle."""
    # The optimizer eliminates a sort directly before a shuffle; observe() prevents that.
    return rows.sortWithinPartitions(*columns).observe(
        f"sorted-{uuid.uuid4().hex}", F.count("*")
    )


class SkewedJoinSide:
    """The large, possibly skewed side of a join. Hot keys are detected once and reused across joins.

    Detection scans the key columns, so the input should be cheap to read.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str]):
        self.rows = rows
        self.keys = [on] if isinstance(on, str) else list(on)

    @cached_property
    def _key_hash(self) -> Column:
        # Equal keys of different types hash differently, so cast lookup keys to this side's types before hashing.
        return F.xxhash64(
            *(F.col(key).try_cast(self.rows.schema[key].dataType) for key in self.keys)
        )

    @cached_property
    def _hot_hashes(self) -> list[int]:
        sample = self.rows.select(self._key_hash.alias("hash")).sample(
            fraction=HOT_KEY_SAMPLE, seed=0
        )
        hot_key_counts = (
            sample.groupBy("hash")
            .count()
            .filter(F.col("count") > HOT_KEY_ROWS * HOT_KEY_SAMPLE)
        )
        return [
            row["hash"]
            for row in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
        ]

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key has enough rows to require salting."""
        return bool(self._hot_hashes)

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys; never null."""
        return (
            self._key_hash.isin(self._hot_hashes) if self._hot_hashes else F.lit(False)
        )

    @property
    def salts(self) -> Column:
        """The number of salt buckets for a row's key."""
        return F.when(self.is_hot, task_count(self.rows.sparkSession)).otherwise(1)

    def _salted(self) -> DataFrame:
        # The partition id distributes exact duplicates; integral and datetime columns distribute the rows within a
        # partition. Both are cheap to read and, unlike floating-point sums, deterministic across task retries.
        salt_cols = [
            field.name
            for field in self.rows.schema
            if isinstance(field.dataType, IntegralType | DatetimeType)
        ]
        return self.rows.withColumn(
            "salt", F.pmod(F.hash(F.spark_partition_id(), *salt_cols), self.salts)
        )

    def gathered(self) -> DataFrame:
        """Repartition by the join keys and ``salt``, so that grouping or joining on them needs no further shuffle."""
        return sort_for_shuffle(self._salted(), self.keys).repartition(
            *self.keys, "salt"
        )

    def replicated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per ``salt`` value of its key."""
        return lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), self.salts - 1))
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join with a lookup table that has few rows per key.

        Spark broadcasts the lookup table if it is small enough. Otherwise each hot key, including null, is
        salted across all shuffle partitions, and only the lookup rows for hot keys are replicated.
        """
        if fits_broadcast(lookup) or fits_broadcast(self.rows) or not self._hot_hashes:
            return self.rows.join(lookup, self.keys, how)
        return (
            self._salted()
            .join(self.replicated(lookup), [*self.keys, "salt"], how)
            .drop("salt")
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``rows.join(lookup, on, how)`` with a possibly skewed left side; see :class:`SkewedJoinSide`."""
    return SkewedJoinSide(rows, on).join(lookup, how)


def tile_count(size: Column, tile_rows: int = TILE_ROWS) -> Column:
    """Return the number of tiles (buckets of about ``tile_rows`` rows) for a group of ``size`` rows."""
    return F.ceil(size / tile_rows).cast("int")


def assign_tile(row_id: Column, size: Column, tile_rows: int = TILE_ROWS) -> Column:
    """Assign a row to one of its group's tiles by hashing ``row_id``."""
    return F.pmod(F.xxhash64(row_id), tile_count(size, tile_rows)).cast("int")


def explode_tiles(size: Column, tile_rows: int = TILE_ROWS) -> Column:
    """Generate one row for each tile of a group."""
    return F.explode(F.sequence(F.lit(0), tile_count(size, tile_rows) - 1))


def repeat_rows(rows: DataFrame, times: Column, number: str) -> DataFrame:
    """Repeat each row ``times`` times, with a zero-based index in the column ``number``.

    Explodes in two stages to avoid building an array of length ``times``.
    """
    chunk_starts = F.explode(F.sequence(F.lit(0), times - 1, F.lit(TILE_ROWS)))
    copy_indices = F.explode(
        F.sequence(F.col(number), F.least(F.col(number) + TILE_ROWS, times) - 1)
    )
    return (
        rows.filter(times > 0)
        .withColumn(number, chunk_starts)
        .withColumn(number, copy_indices)
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions before a step with a high per-row cost.

    AQE sizes partitions by input bytes and would otherwise coalesce such a step into a few tasks.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_col: str,
    size: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join, distributing large keys across tasks.

    Both sides must have the ``size`` column, the right-side row count for the key, and ``id_col`` distinguishes
    those rows. Each key's right rows are split into tiles, and each tile is joined to the left rows in its own task.
    """
    join_keys = [*keys, "tile"]
    left = left.withColumn("tile", explode_tiles(F.col(size), tile_rows))
    right = right.withColumn("tile", assign_tile(F.col(id_col), F.col(size), tile_rows))
    return (
        repartition_by_keys(left.drop(size), join_keys)
        .join(right.drop(size), join_keys)
        .drop("tile")
    )


def _group_and_salt_rows(
    rows: DataFrame, count_col: str, tile_col: str, num_tiles: Column
) -> DataFrame:
    """Collapse duplicates into bounded chunks, with their size in ``count_col``, and assign each chunk to a tile."""
    counts = rows.groupBy(rows.columns).agg(F.count("*").alias(count_col))
    size = TILE_ROWS // 10
    chunks = repeat_rows(counts, tile_count(F.col(count_col), size), tile_col)
    chunk_rows = F.least(
        F.col(count_col) - F.col(tile_col).cast("long") * size, F.lit(size)
    )
    return chunks.withColumns(
        {
            count_col: chunk_rows,
            tile_col: F.pmod(F.xxhash64(*rows.columns, tile_col), num_tiles).cast(
                "int"
            ),
        }
    )


def fan_out_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many left join that handles output skew, even when the inputs are small in bytes.

    Hot keys are detected by the product of their left and right row counts. Both sides are split into tiles, and
    each pair of tiles is joined in its own task. Hashing cannot distribute exact duplicates, so they are collapsed
    into counts before the join and expanded afterwards.
    """
    fan_out_keys = (
        lookup.groupBy(key)
        .agg(F.count("*").alias("right"))
        .filter(F.col("right") > FEW_MATCHES)
    )
    if fan_out_keys.dropna().isEmpty():
        return lookup_join(rows, lookup, key, "left")
    num_pairs = F.col("left").cast("double") * F.col("right")
    counts = (
        rows.groupBy(key)
        .agg(F.count("*").alias("left"))
        .join(fan_out_keys, key)
        .filter(num_pairs > HOT_KEY_ROWS)
    )
    hot_keys = (
        counts.orderBy(num_pairs.desc())
        .select(F.xxhash64(key), "left", "right")
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return lookup_join(rows, lookup, key, "left")

    hashes, *side_counts = (
        F.lit(list(values)).cast("array<long>") for values in zip(*hot_keys)
    )
    key_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType))
    left_tiles, right_tiles = (
        tile_count(F.map_from_arrays(hashes, side)[key_hash], TILE_ROWS // 4)
        for side in side_counts
    )
    is_hot = left_tiles.isNotNull() & F.col(key).isNotNull()
    left = repeat_rows(
        _group_and_salt_rows(rows.filter(is_hot), "left_copies", "across", left_tiles),
        right_tiles,
        "down",
    )
    right = repeat_rows(
        _group_and_salt_rows(
            lookup.filter(is_hot), "right_copies", "down", right_tiles
        ),
        left_tiles,
        "across",
    )
    join_keys = [key, "across", "down"]
    hot = repartition_by_keys(left, join_keys).join(
        repartition_by_keys(right, join_keys), join_keys
    )
    cold = lookup_join(rows.filter(~is_hot), lookup.filter(~is_hot), key, "left")
    return cold.union(
        repeat_rows(hot, F.col("left_copies") * F.col("right_copies"), "copy").select(
            cold.columns
        )
    )
