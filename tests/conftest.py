"""Shared fixtures for the Spark session and source data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import tracklake
from tests import odd_tables
from tests.building import settings, write_source
from tracklake.schemas import SOURCE_SCHEMAS
from tracklake.session import build_session
from tracklake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST to verify that results are independent of the time zone."""
    project_root = str(Path(tracklake.__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [project_root, os.environ.get("PYTHONPATH")])
    )
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        # The tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tracklake tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset with about 10 listeners."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with about 100 listeners."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset with about 1,000 listeners, enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small edge-case dataset with many nulls, ties, duplicates and malformed values."""
    source_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_tables.build().items():
        write_source(source_dir, table_name, rows)
    return str(source_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset of empty source tables."""
    source_dir = tmp_path_factory.mktemp("empty")
    for table_name in SOURCE_SCHEMAS:
        write_source(source_dir, table_name, [])
    return str(source_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Create an empty lake. Its root path contains a space and a timestamp, which must not affect results."""
    return Lake(spark, str(tmp_path / "the lake_20200101_000000"))


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
