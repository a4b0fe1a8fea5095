"""End-to-end CLI tests covering an operator's daily workflow."""

import json
from pathlib import Path

import pytest

from tests.building import (
    T1,
    make_feature_response,
    frame,
    item,
    make_list_response,
    stage_file,
    track,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tracklake import cli
from tracklake.analytics import charts_sql
from tracklake.plans import ingest_sql, models


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv):
        cli.main([str(argument) for argument in argv])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_daily_workflow_from_import_to_maintenance(run, small_dir, tmp_path):
    lake = ("--lake", tmp_path / "lake")
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "features.csv").write_text("track_id,energy\nnew,0.5\n")
    imported = run("import", *lake, "--sources", small_dir)
    assert run("import", *lake, "--sources", small_dir) == {}
    assert (
        run(
            "fetch",
            *lake,
            "--requests",
            Path(small_dir, "list_requests.parquet"),
            "--replay",
            small_dir,
        )["ok"]
        > 0
    )
    assert run("enrich", *lake, "--replay", small_dir)["records"] > 0

    daily = run("daily", *lake, "--csv", csv_dir)
    assert daily["tracks"]["status"] == "ok" and daily["features"]["rows"] == 1
    assert (
        daily["models"][models.STAGED_TRACKS]
        == imported["top_tracks"] + daily["tracks"]["load"]["rows"]
    )
    assert run("ingest", *lake)["status"] == "no_tracks"
    assert run("load-csv", *lake, "--csv", csv_dir)["files"] == 0
    # The CSV load advanced the high-water mark past every snapshot.
    assert run("enrich", *lake, "--replay", small_dir)["status"] == "nothing_pending"
    assert run("dimensions", *lake)["merged_changes"] > 0
    assert run("repair", *lake)["days"] > 0
    assert run("update-profile", *lake).keys() == {"inserted"}
    assert run("backfill", *lake, "--replay", small_dir)["ok"] > 0
    row_count = run("compact", *lake)["rows"]
    assert any(
        "raw/top_tracks" in folder for folder in run("superseded", *lake)["folders"]
    )
    assert run("refresh", *lake, "--select", models.STAGED_TRACKS) == {
        models.STAGED_TRACKS: row_count
    }


def test_orchestrated_run_uses_given_load_time(run, spark, small_dir, tmp_path):
    responses_path = Path(small_dir, "list_responses.parquet")
    result = run(
        "orchestrated",
        "--lake",
        tmp_path,
        "--responses",
        responses_path,
        "--load-time",
        T1.isoformat(),
    )
    assert result == {
        models.STAGED_TRACKS: len(run_sql(small_dir, ingest_sql.INGEST_TOP_TRACKS))
    }
    assert spark.table(f"staging.{models.STAGED_TRACKS}").select(
        "loaded_at"
    ).distinct().collect() == [(T1,)]


def test_load_derives_timestamps_from_file_paths(run, tmp_path):
    options = ("--lake", tmp_path / "lake", "--stage", tmp_path / "stage")
    stage_file(str(tmp_path / "stage"), "a_20250505_000001.parquet", track_id=["a"])
    stage_file(str(tmp_path / "stage"), "manual.parquet", track_id=["b"])
    assert run("load", *options)["rows"] == 2
    assert run("export", *options, "--to", tmp_path / "copy") == {
        "rows_without_time": 1
    }


def test_report_accepts_lake_as_source(run, spark, small_dir, tmp_path):
    run("import", "--lake", tmp_path / "lake", "--sources", small_dir)
    run(
        "report",
        "daily_track_chart",
        "--sources",
        tmp_path / "lake",
        "--out",
        tmp_path / "chart",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "chart")),
        charts_sql.DAILY_TRACK_CHART,
        small_dir,
    )


def test_stream_processes_available_data_and_terminates(run, tmp_path):
    write_rows(
        tmp_path / "top_tracks.parquet" / "first.parquet", "top_tracks", [track("a")]
    )
    result = run(
        "stream", "current-lists", "--lake", tmp_path / "lake", "--sources", tmp_path
    )
    assert list(Path(result["table"]).glob("_changes/*.batch-0"))


def test_rejects_unknown_report(run, small_dir):
    with pytest.raises(SystemExit):
        run("report", "no_such_report", "--sources", small_dir)


def test_refreshes_models_from_named_tables_and_reads_them_back(run, spark, tmp_path):
    frame(spark, "top_tracks", [track("a", popularity=7)]).createOrReplaceTempView(
        "named_tracks"
    )
    lake = ("--lake", tmp_path / "lake")
    for _ in range(2):
        assert (
            run("refresh", *lake, "--source-table", "top_tracks=named_tracks")[
                models.PROFILE_MODEL
            ]
            == 1
        )
    run("read-model", models.PROFILE_MODEL, *lake, "--out", tmp_path / "out")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("loaded_at", "avg_popularity"),
        [(T1, 7.0)],
    )


def test_writes_landing_files_under_given_prefix(run, tmp_path):
    write_rows(
        tmp_path / "responses.parquet",
        "list_responses",
        [make_list_response(1, [item("a")])],
    )
    options = ("--lake", tmp_path / "lake", "--prefix", "charts")
    assert (
        run("ingest", *options, "--responses", tmp_path / "responses.parquet")["load"][
            "rows"
        ]
        == 1
    )
    run("export", *options, "--to", tmp_path / "copy")
    for stage in ("lake/stage", "copy"):
        assert [folder.name for folder in (tmp_path / stage).iterdir()] == ["charts"]


def test_audit_refresh_compares_versions_and_new_session_reads_latest(
    spark, run, tmp_path
):
    lake = ("--lake", tmp_path / "lake")
    write_rows(
        tmp_path / "old.parquet",
        "top_tracks",
        [*[track("a", popularity=10)] * 3, track("b", None)],
    )
    write_rows(tmp_path / "new.parquet", "top_tracks", [track("a", popularity=20)])
    run(
        "refresh",
        *lake,
        "--source-table",
        f"top_tracks=parquet.`{tmp_path}/old.parquet`",
    )
    new_source = ("--source-table", f"top_tracks=parquet.`{tmp_path}/new.parquet`")
    run("audit-refresh", *lake, *new_source, "--out", tmp_path / "audit")
    audit = (
        spark.read.parquet(str(tmp_path / "audit"))
        .filter(f"model = '{models.STAGED_TRACKS}'")
        .drop("model")
    )
    assert_rows(audit, [(T1, 3, 1, 10.0, 20.0), (None, 1, 0, None, None)])
    snapshot_stats = models.read_snapshot_stats(
        spark.newSession(), str(tmp_path / "lake")
    )
    assert_rows(
        snapshot_stats,
        [(models.STAGED_TRACKS, T1, 1, 20.0), (models.PROFILE_MODEL, T1, 1, 20.0)],
    )


def test_ingest_features_uses_given_prefix_and_run_time(run, tmp_path):
    write_rows(
        tmp_path / "lookups.parquet",
        "feature_responses",
        [make_feature_response(1, "a", {"energy": 0.5})],
    )
    options = (
        "--responses",
        tmp_path / "lookups.parquet",
        "--prefix",
        "sound",
        "--run-at",
        T1.isoformat(),
    )
    assert (
        run("ingest-features", "--lake", tmp_path / "lake", *options)["load"]["rows"]
        == 1
    )
    assert (
        tmp_path / "lake/stage/sound/2025/05/05/sound_20250505_000001.parquet"
    ).exists()
