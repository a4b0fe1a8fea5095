"""Helpers for comparing Spark query results with DuckDB reference queries."""

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(sf_dir: str):
    """Open a DuckDB connection with a view for each table in a source directory."""
    connection = duckdb.connect()
    for path in Path(sf_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(sf_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a source directory and return its rows."""
    return connect(sf_dir).sql(sql).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order and within floating-point tolerance."""
    actual_rows = sorted(rows_of(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_values_equal, left, right))
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, sf_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    sql_schema = run_sql(sf_dir, f"DESCRIBE {sql}")
    expected_dtypes = [
        (name, SPARK_TYPES.get(sql_type, sql_type)) for name, sql_type, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} are not {expected_dtypes}"
    assert_rows(df, run_sql(sf_dir, sql))


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames written inside the context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def shuffle_keys(plans: Iterable[str]) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle in the given plans."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning(.*)", "\n".join(plans))
    ]


@contextmanager
def shuffle_sizes(spark: SparkSession) -> Iterator[list[tuple[int, int]]]:
    """Capture the records and bytes written by each shuffle inside the context. The list is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sizes = []
    sc.addJobTag(tag)
    try:
        yield sizes
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = filter(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    stages = map(sc.statusStore().lastStageAttempt, stage_ids)
    sizes += [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in stages
        if stage.shuffleWriteBytes()
    ]
