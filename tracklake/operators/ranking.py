"""Ranking, row numbering and running totals that avoid shuffling a whole group into one partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.sources.scratch import materialize


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position`` column.

    Spark also applies limits of up to 1000 before the shuffle, so each task writes at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Return each group's keys and the lexicographic maximum of ``columns``. Null sorts lowest and NaN highest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*columns)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a global 0-based row index in the given order. The rows are materialized, so rereading them is cheap.

    A global window would use a single partition. Instead, each partition of a distributed sort numbers its own
    rows, and only per-partition statistics are collected to compute the index offsets.
    """
    id_cols = {
        "task": F.spark_partition_id(),
        index_col: F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(id_cols))
    stats = sorted(
        indexed.groupBy("task")
        .agg(F.min(index_col).alias("first"), F.count("*").alias("rows"))
        .collect()
    )
    offsets = np.zeros(stats[-1].task + 1 if stats else 1, np.int64)
    for partition, start in zip(
        stats, accumulate((partition.rows for partition in stats), initial=0)
    ):
        offsets[partition.task] = start - partition.first
    return indexed.withColumn(
        index_col, F.col(index_col) + F.lit(offsets)[F.col("task")]
    ).drop("task")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total per group for each of ``sums``, and the group total as ``NAME_total``.

    A plain window would process each group in one task. Instead, groups are range-partitioned, and each group
    gets an offset row in each of its partitions that holds the sums of the preceding partitions.
    """
    range_partitioned = df.withColumns(dict(sums)).repartitionByRange(*keys, *order_by)
    with_partition_id = materialize(
        range_partitioned.withColumn("stretch", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        with_partition_id.groupBy(*keys, "stretch")
        .agg(*(F.sum(name).alias(name) for name in sums), F.lit(True).alias("opens"))
        .withColumns({f"{name}_total": F.sum(name).over(group_window) for name in sums})
        .withColumns({name: F.sum(name).over(preceding_window) for name in sums})
    )
    partition_window = Window.partitionBy(*keys, "stretch").orderBy(
        F.asc_nulls_last("opens"), *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        column: F.sum(column).over(running_window)
        for name in sums
        for column in (name, f"{name}_total")
    }
    with_offsets = with_partition_id.unionByName(offsets, allowMissingColumns=True)
    return (
        with_offsets.withColumns(running_sums)
        .filter(F.col("opens").isNull())
        .drop("stretch", "opens")
    )
