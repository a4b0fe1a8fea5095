"""Tests for writing, reading and loading staged files."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    DST_GAP_TIMESTAMP,
    T1,
    T2,
    T3,
    Stopped,
    frame,
    stage_file,
    stop_before_commit,
    track,
)
from tests.comparing import assert_rows, rows_of
from tracklake.plans.load import (
    LoadReport,
    load_feature_csv,
    load_stage,
    quarantined_lines,
)
from tracklake.schemas import LANDING_FILE
from tracklake.sources import files
from tracklake.sources.lake import get_committed_entries, compact_log
from tracklake.sources.landing import export_snapshots, read_manifest
from tracklake.sources.stage import inspect_files, list_staged_files, scan_stage

FIRST_PATH = "top-tracks/2025/05/05/top-tracks_20250505_000001.parquet"
SECOND_PATH = (
    "top-tracks/year=2025/month=05/day=06/snapshot=20250506_000002/part-0.parquet"
)
INVALID_DATE_PATH = "top-tracks_20251345_000000.parquet"


def loaded(lake):
    return lake.top_tracks.read().select("track_id", "loaded_at")


def test_scan_unifies_column_types_and_order_across_files(spark, lake):
    stage_file(lake.stage, FIRST_PATH, track_id=["a"], popularity=[2**62 + 1])
    stage_file(
        lake.stage,
        SECOND_PATH,
        popularity=[72.5, None],
        track_id=["b", "c"],
        other=[1, 2],
    )
    stage_file(
        lake.stage,
        "é [b]+%20{c}*#?.parquet",
        track_id=[7],
        popularity=["41"],
        listener_id=[3],
    )
    stage_file(lake.stage, "all null.parquet", track_id=["d"], popularity=[None])
    stage_file(lake.stage, "other.PARQUET", track_id=["skipped"])
    stage_file(lake.stage, FIRST_PATH + ".tmp", track_id=["skipped"])
    assert_rows(
        scan_stage(spark, lake.stage).select(
            "file_path", "snapshot_at", "track_id", "popularity", "listener_id"
        ),
        [
            (FIRST_PATH, T1, "a", 2**62 + 1, None),
            (SECOND_PATH, T2, "b", 73, None),
            (SECOND_PATH, T2, "c", None, None),
            ("é [b]+%20{c}*#?.parquet", None, "7", 41, 3),
            ("all null.parquet", None, "d", None, None),
        ],
    )


def test_distributed_footer_read_matches_direct_read(spark, lake):
    stage_file(lake.stage, FIRST_PATH, track_id=["a"], popularity=[1])
    stage_file(lake.stage, "é.parquet", track_id=["b"], popularity=[1.5])
    # Simulate an invalid Parquet file.
    Path(lake.stage, "broken.parquet").write_text("cut off")
    staged_files = list_staged_files(spark, lake.stage)
    distributed_df = inspect_files(spark, staged_files, max_direct=2)
    assert_rows(distributed_df, rows_of(inspect_files(spark, staged_files)))
    assert distributed_df.select("layouts").distinct().count() == 3


def test_export_round_trips_with_timestamp_only_in_path(spark, lake):
    timestamps = [T1, T1 + timedelta(milliseconds=900), DST_GAP_TIMESTAMP, None]
    assert (
        export_snapshots(
            frame(spark, "top_tracks", [track("a", ts) for ts in timestamps]),
            lake.stage,
        )
        == 1
    )
    assert_rows(
        scan_stage(spark, lake.stage).select("snapshot_at"),
        [(T1,), (T1,), (DST_GAP_TIMESTAMP,)],
    )
    (file,) = Path(lake.stage).glob(
        "top-tracks/year=2025/month=03/day=09/snapshot=20250309_023015/*.parquet"
    )
    assert pq.read_schema(file).names == LANDING_FILE.names


def test_reexport_overwrites_only_matching_snapshot(spark, lake):
    export_snapshots(
        frame(spark, "top_tracks", [track("a", T1), track("a", T2)]), lake.stage
    )
    export_snapshots(
        frame(spark, "top_tracks", [track("b", T2, 1), track("b", T2, 2)]), lake.stage
    )
    assert_rows(
        read_manifest(spark, lake.stage).drop("landing_key"), [(T1, 1, 1), (T2, 2, 2)]
    )


def test_missing_stage_loads_nothing(lake):
    assert load_stage(lake) == LoadReport()


def test_loads_each_path_once_including_late_arriving_files(lake):
    stage_file(lake.stage, SECOND_PATH, track_id=["b"])
    stage_file(lake.stage, "manual.parquet", track_id=["b"])
    assert load_stage(lake) == LoadReport(files=2, rows=2)
    assert load_stage(lake) == LoadReport()
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(
        stage_file(lake.stage, FIRST_PATH, track_id=["a", "a"]), (old_mtime, old_mtime)
    )
    assert load_stage(lake) == LoadReport(files=1, rows=2)
    assert_rows(loaded(lake), [("a", T1), ("a", T1), ("b", T2), ("b", None)])


def test_skips_only_files_marked_loaded_in_imported_history(spark, lake):
    history = [(FIRST_PATH, "loaded"), (FIRST_PATH, "failed"), (SECOND_PATH, "failed")]
    lake.load_history.replace(
        frame(
            spark, "load_history", [{"file_path": p, "status": s} for p, s in history]
        )
    )
    stage_file(lake.stage, FIRST_PATH, track_id=["a"])
    stage_file(lake.stage, SECOND_PATH, track_id=["b"])
    load_stage(lake)
    assert_rows(loaded(lake), [("b", T2)])


def test_invalid_file_fails_in_isolation_and_loads_after_fix(spark, lake):
    stage_file(lake.stage, FIRST_PATH, track_id=["a"])
    stage_file(lake.stage, INVALID_DATE_PATH, track_id=["x"])
    stage_file(lake.stage, "foreign.parquet", other=[1])
    stage_file(lake.stage, SECOND_PATH, track_id=["b"]).write_text(
        "made-up text in place of Parquet"
    )
    assert set(load_stage(lake).failed_files) == {
        INVALID_DATE_PATH,
        "foreign.parquet",
        SECOND_PATH,
    }
    assert (
        get_committed_entries(lake.load_history, lake.top_tracks)
        .filter("status = 'failed'")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="2 staged files cannot be read"):
        scan_stage(spark, lake.stage)
    assert load_stage(lake).files == 0

    stage_file(lake.stage, SECOND_PATH, track_id=["b"])
    load_stage(lake)
    assert_rows(loaded(lake), [("a", T1), ("b", T2)])


def test_explicit_load_time_applies_to_all_files_and_is_not_overwritten(lake):
    stage_file(lake.stage, FIRST_PATH, track_id=["a"])
    stage_file(lake.stage, INVALID_DATE_PATH, track_id=["b"])
    load_stage(lake, DST_GAP_TIMESTAMP)
    load_stage(lake, T3)
    assert_rows(loaded(lake), [("a", DST_GAP_TIMESTAMP), ("b", DST_GAP_TIMESTAMP)])


@pytest.mark.parametrize("table", ["load_history", "top_tracks"])
def test_files_load_exactly_once_after_interrupted_load(lake, table):
    stage_file(lake.stage, FIRST_PATH, track_id=["a"])
    with stop_before_commit(getattr(lake, table).path), pytest.raises(Stopped):
        load_stage(lake)
    stage_file(lake.stage, SECOND_PATH, track_id=["b"])
    load_stage(lake)
    load_stage(lake)
    assert_rows(loaded(lake), [("a", T1), ("b", T2)])


def test_large_stage_is_fully_scanned_and_loaded_in_batches(spark, lake, monkeypatch):
    monkeypatch.setattr("tracklake.sources.stage.FILES_PER_INSTALMENT", 4)
    names = [f"t{i}" for i in range(8)]
    for name in names:
        stage_file(lake.stage, f"{name}.parquet", track_id=[name])
    assert_rows(scan_stage(spark, lake.stage).select("track_id"), zip(names))
    stage_file(lake.stage, INVALID_DATE_PATH, track_id=["unreal"])
    report = load_stage(lake, files_per_instalment=4)
    assert (report.files, report.rows, list(report.failed_files)) == (
        8,
        8,
        [INVALID_DATE_PATH],
    )
    assert len(lake.top_tracks.changes()) > 1
    assert_rows(lake.top_tracks.read().select("track_id"), zip(names))


def test_loads_hidden_files_once_and_skips_uncommitted_writes(spark, lake):
    staged = ["a/x.parquet", "_manual/x.parquet", "a/_x.parquet", "a/.x.parquet"]
    for path in [*staged, "a/_temporary/0/x.parquet", ".spark-staging-1/x.parquet"]:
        stage_file(lake.stage, path, track_id=[path])
    assert_rows(
        scan_stage(spark, lake.stage).select("file_path", "track_id"),
        zip(staged, staged),
    )
    assert [load_stage(lake), load_stage(lake)] == [
        LoadReport(files=4, rows=4),
        LoadReport(),
    ]


def test_hadoop_filesystem_listing_matches_local_listing(spark, tmp_path):
    for path in ("_a/.b", "c", "_temporary/d"):
        files.touch(spark, str(tmp_path / path))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listed.link./in", tmp_path.as_uri()
    )
    assert (
        files.list_relative_paths(spark, "viewfs://listed/in")
        == files.list_relative_paths(spark, str(tmp_path))
        == ["_a/.b", "c"]
    )


def test_part_file_directory_counts_as_one_staged_file(spark, lake):
    for path in (
        "a.parquet/part-0.snappy.parquet",
        "a.parquet/part-00001",
        "done.parquet/part-00000",
    ):
        stage_file(lake.stage, path, track_id=[path[0]])
    Path(lake.stage, "a.parquet/_SUCCESS").touch()
    lake.load_history.replace(
        frame(
            spark, "load_history", [{"file_path": "done.parquet", "status": "loaded"}]
        )
    )
    assert load_stage(lake) == LoadReport(files=1, rows=2)
    assert_rows(
        lake.source("load_history").select("file_path"),
        [("a.parquet",), ("done.parquet",)],
    )


def test_corrupt_and_empty_files_fail_in_isolation(lake):
    stage_file(lake.stage, FIRST_PATH, track_id=["a"])
    # Simulate corruption by overwriting the first page and leaving the footer intact.
    with stage_file(
        lake.stage, "damaged.parquet", track_id=list(map(str, range(1000)))
    ).open("r+b") as file:
        file.write(b"PAR1" + b"\xff" * 200)
    Path(lake.stage, "empty.parquet").touch()
    for expected_count in (1, 0):
        report = load_stage(lake)
        assert (report.files, set(report.failed_files)) == (
            expected_count,
            {"damaged.parquet", "empty.parquet"},
        )
    assert_rows(loaded(lake), [("a", T1)])
    history_df = lake.source("load_history").select("file_path", "status").distinct()
    assert_rows(
        history_df,
        [
            (FIRST_PATH, "loaded"),
            ("damaged.parquet", "failed"),
            ("empty.parquet", "failed"),
        ],
    )


def test_csv_files_load_once_regardless_of_name(lake, tmp_path):
    names = ["a.csv", "b.CSV", "c.txt", "_d.csv", ".e"]
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "empty").touch()
    for name in names:
        (csv_dir / name).write_text(f"track_id,energy\n{name},0.5\nshort\n")
    assert [load_feature_csv(lake, str(csv_dir), T1).rows for _ in range(2)] == [5, 0]
    assert_rows(lake.audio_features.read().select("track_id"), zip(names))
    assert_rows(
        quarantined_lines(lake).select("file_name", "line_no"),
        [(name, 3) for name in names],
    )


def test_compacted_history_distinguishes_committed_from_interrupted_loads(lake):
    stage_file(lake.stage, FIRST_PATH, track_id=["a"])
    load_stage(lake)
    stage_file(lake.stage, SECOND_PATH, track_id=["b"])
    with stop_before_commit(lake.top_tracks.path), pytest.raises(Stopped):
        load_stage(lake)
    compact_log(lake.load_history, lake.top_tracks, max_folders=1)
    assert len(lake.load_history.live_folders()) == 1 and load_stage(lake).files == 1
    assert_rows(loaded(lake), [("a", T1), ("b", T2)])


def test_scan_of_empty_stage_returns_no_rows(spark, lake):
    assert scan_stage(spark, lake.stage).collect() == []
