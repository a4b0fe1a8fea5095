"""Tests that erasure deletes the listeners' rows from every file and preserves all other rows."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.building import DST_GAP_TIMESTAMP, T1, Stopped, frame, stage_file, track
from tests.comparing import assert_rows, rows_of
from tracklake.plans import erasure, models
from tracklake.plans.erasure import erase_listeners, open_erasures
from tracklake.sources import files
from tracklake.sources.rewrites import drop_keys_from_files


def read_listener_ids(directory: str) -> set[int]:
    tables = [
        pq.ParquetFile(path).read()
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    ]
    return {
        row["listener_id"]
        for table in tables
        for row in table.to_pylist()
        if "listener_id" in row
    }


def test_interrupted_erasure_resumes_and_purges_all_versions_and_staged_files(
    spark, lake
):
    tracks = [
        track("a", listener_id=1),
        track("b", DST_GAP_TIMESTAMP, 2),
        *[track(None, None, 2)] * 2,
    ]
    for _ in range(2):
        lake.top_tracks.replace(
            frame(spark, "top_tracks", [*tracks, track("c", T1, 3)])
        )
    shared_file = stage_file(
        lake.stage,
        "a b+%/_shared.tmp",
        listener_id=[2, 1, None, 2],
        note=["w", "x", "y", "w"],
    )
    emptied_file = stage_file(lake.stage, "own.parquet", listener_id=[1])
    other_file = stage_file(lake.stage, "other.parquet", listener_id=[3])
    stat_before = other_file.stat()

    with mock.patch.object(erasure, "refresh", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        erase_listeners(lake, lake.top_tracks.read().filter("track_id = 'a'"))
    assert rows_of(open_erasures(lake).read()) == [(1,)]
    late_file = stage_file(lake.stage, "late.parquet", listener_id=[1, 1])
    report = erase_listeners(lake)

    assert report.status == "ok" and open_erasures(lake).read().isEmpty()
    assert_rows(report.rewritten, [(f"file:{late_file}", 0)])
    retained = [
        ("top_tracks", 2, 3),
        ("top_tracks", 3, 1),
        ("staged_rows", 2, 2),
        ("staged_rows", 3, 1),
    ]
    assert_rows(
        report.rows,
        [
            ("staged_rows", 1, True, 2, 0),
            *((table, listener, False, n, n) for table, listener, n in retained),
        ],
    )
    assert read_listener_ids(lake.root) == {2, 3}
    assert_rows(
        lake.top_tracks.read().filter("listener_id = 2"),
        rows_of(frame(spark, "top_tracks", tracks[1:])),
    )
    assert_rows(
        models.read_model(lake, models.STAGED_TRACKS).select("track_id"),
        [("b",), ("c",), (None,), (None,)],
    )
    assert pq.ParquetFile(shared_file).read().to_pydict() == {
        "listener_id": [2, None, 2],
        "note": ["w", "y", "w"],
    }
    assert pq.read_metadata(emptied_file).num_rows == 0
    assert (other_file.stat().st_ino, other_file.stat().st_mtime_ns) == (
        stat_before.st_ino,
        stat_before.st_mtime_ns,
    )


def test_unreadable_file_is_reported_and_leaves_erasure_pending(spark, lake):
    valid_file = stage_file(lake.stage, "sound.parquet", listener_id=[1, 2])
    # Synthetic test file that is not valid Parquet.
    (corrupt_file := Path(lake.stage, "broken.parquet")).write_text("listener 1")
    report = erase_listeners(lake, spark.sql("SELECT 1 AS listener_id"))
    assert report.status == "partial" and list(report.unreadable) == [
        f"file:{corrupt_file}"
    ]
    assert rows_of(open_erasures(lake).read()) == [(1,)]
    assert pq.read_table(valid_file).to_pydict() == {"listener_id": [2]}


def test_file_rewrite_is_idempotent_and_keeps_checksums_valid(spark, tmp_path):
    spark.range(5000, numPartitions=1).write.parquet(
        directory := str(tmp_path / "numbers")
    )
    (path,) = files.glob_paths(spark, directory, "*.parquet")
    keys_to_drop = spark.range(0, 5000, 2, 1).selectExpr(f"'{path}' AS file_path", "id")
    for _ in range(2):
        assert_rows(drop_keys_from_files(keys_to_drop, "id", directory), [(path, 2500)])
    assert rows_of(spark.read.parquet(directory)) == [(i,) for i in range(1, 5000, 2)]
    assert next(Path(directory).glob(".part-*.crc")).stat().st_size > 8
