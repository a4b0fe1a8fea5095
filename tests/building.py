"""Builders for small test inputs. All names, ids and values in the tests are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tracklake.schemas import SOURCE_SCHEMAS
from tracklake.sources import files

T1 = datetime(2025, 5, 5, 0, 0, 1)
T2 = datetime(2025, 5, 6, 0, 0, 2)
T3 = datetime(2025, 5, 7, 0, 0, 3)

# A wall-clock time that does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def track(
    track_id: str | None,
    loaded_at: datetime | None = T1,
    listener_id: int = 1,
    list_rank: int = 1,
    **more,
):
    """Build a ``top_tracks`` row."""
    return {
        "track_id": track_id,
        "loaded_at": loaded_at,
        "listener_id": listener_id,
        "list_rank": list_rank,
        **more,
    }


def item(track_id: str | None, *artists: str | None, **more) -> dict:
    """Build a track item for a list response body."""
    artist_records = [{"name": name} for name in artists]
    return {
        "id": track_id,
        "name": f"Song {track_id}",
        "popularity": 50,
        "artists": artist_records,
    } | more


def make_list_response(
    request_id: int, items: object = (), run_at: datetime = T1, **more
) -> dict:
    """Build a ``list_responses`` row for a successful request."""
    request = {
        "request_id": request_id,
        "listener_id": request_id,
        "time_range": "short_term",
        "run_at": run_at,
    }
    return (
        request
        | {"fetched_at": run_at, "status": 200, "body": json.dumps({"items": items})}
        | more
    )


def make_feature_response(
    response_id: int, track_id: str, values: object, **more
) -> dict:
    """Build a ``feature_responses`` row for a successful request."""
    request = {"response_id": response_id, "track_id": track_id}
    return (
        request | {"fetched_at": T1, "status": 200, "body": json.dumps(values)} | more
    )


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with a source table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write source table rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_source(source_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write one table to a source directory."""
    write_rows(source_dir / f"{table_name}.parquet", table_name, rows)


def stage_file(stage_dir: str, path: str, **columns: list) -> Path:
    """Write a Parquet file to a staging directory, inferring the schema from the values."""
    file_path = Path(stage_dir, path)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), file_path)
    return file_path


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before_commit(table_path: str, times: int = 1) -> Iterator[None]:
    """Fail the next ``times`` writes under ``table_path`` after the data is written but before it is committed."""
    original_touch = files.touch
    failures = iter(range(times))

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        if path.startswith(table_path) and next(failures, None) is not None:
            raise Stopped(path)
        original_touch(spark, path)

    with mock.patch.object(files, "touch", touch_or_fail):
        yield
