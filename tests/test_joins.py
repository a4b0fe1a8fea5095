"""Tests that skew-aware joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import settings
from tests.comparing import assert_rows, rows_of
from tracklake.operators.joins import fan_out_join, lookup_join, repeat_rows, tiled_join
from tracklake.operators.ranking import add_row_index, running_totals

pytestmark = pytest.mark.usefixtures("without_broadcast")
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 7).when(bucket == 1, F.col("id"))
    return spark.range(300_000, numPartitions=32).select(key.alias("key"))


def get_max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_lookup_join_matches_plain_join(spark, skewed, how, key_type):
    rows = [(7, "a"), (7, "b"), (4, "c"), (5, "d"), (None, "e")]
    lookup = spark.createDataFrame(rows, f"key {key_type}, value string")
    actual = lookup_join(skewed, lookup, "key", how)
    expected = skewed.join(lookup, "key", how)
    assert actual.columns == expected.columns
    assert actual.exceptAll(expected).isEmpty() and actual.count() == expected.count()


def test_lookup_join_distributes_hot_keys_across_partitions(spark, skewed):
    lookup = spark.range(100).groupBy(F.col("id").alias("key")).count()
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        assert (
            get_max_partition_share(
                lookup_join(skewed, lookup, "key", "left").filter(
                    "coalesce(count, 1) > 0"
                )
            )
            < 0.15
        )


def test_tiled_join_matches_plain_join_and_splits_large_group(spark):
    left = spark.range(210).select("id", (F.col("id") < 200).alias("key"))
    left = left.withColumn("size", F.when(F.col("key"), 200).otherwise(10))
    right = left.withColumnRenamed("id", "other")
    joined = tiled_join(left, right, ["key"], "other", "size", tile_rows=5)
    assert_rows(joined, rows_of(left.join(right, "key").select("key", "id", "other")))
    assert get_max_partition_share(joined) < 0.35


def test_row_index_follows_sort_order_across_partitions(spark):
    df = spark.range(1000, numPartitions=9).filter(
        "id % 7 = 0 AND id NOT BETWEEN 200 AND 600"
    )
    with settings(spark, NO_COALESCE_CONF):
        indexed = add_row_index(df, [F.desc("id")], "number")
    assert len(indexed.inputFiles()) > 1
    assert_rows(
        indexed.select("number", "id"),
        enumerate(sorted((row.id for row in df.collect()), reverse=True)),
    )


def test_running_totals_match_window_sums(spark):
    df = spark.range(3000).select(
        "id",
        F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 50),
    )
    df, amount = df.toDF("id", "key"), F.col("id") % 7
    window = Window.partitionBy("key")
    expected = df.select(
        "*", F.sum(amount).over(window.orderBy("id")), F.sum(amount).over(window)
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_rows(
            running_totals(df, ["key"], ["id"], {"amount": amount}), rows_of(expected)
        )


def test_lookup_join_splits_hot_key_from_single_input_partition(spark):
    df = spark.range(300_000, numPartitions=1).withColumn("key", F.col("id") % 1)
    lookup = spark.range(100).groupBy(F.col("id").alias("key")).count()
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        assert get_max_partition_share(lookup_join(df, lookup, "key")) < 0.15


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10MB"])
@pytest.mark.parametrize("distinct_rows", [1, 100_000])
def test_fan_out_join_distributes_single_partition_across_tasks(
    spark, broadcast_threshold, distinct_rows
):
    key = (F.col("id") % 1).alias("key")
    left = spark.range(100_000, numPartitions=1).select(
        key, (F.col("id") % distinct_rows).alias("a")
    )
    right = spark.range(100).select(key, "id")
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
    }
    with settings(spark, conf):
        assert get_max_partition_share(fan_out_join(left, right, "key")) < 0.15


def test_fan_out_join_matches_plain_join(spark):
    key = (
        F.when(F.col("id") % 3 == 0, 7)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .alias("key")
    )
    left = spark.range(2400).select((F.col("id") % 5).alias("a"), key)
    right = spark.range(900).select(key, F.least("id", F.lit(400)).alias("b"))
    actual = fan_out_join(left, right, "key")
    expected = left.join(right, "key", "left")
    assert_rows(
        actual.groupBy(actual.columns).count(),
        rows_of(expected.groupBy(expected.columns).count()),
    )


def test_rows_are_repeated_and_numbered(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (2001,)], "times long")
    assert_rows(
        repeat_rows(df, F.col("times"), "copy"),
        [(1, 0), *((2001, i) for i in range(2001))],
    )
