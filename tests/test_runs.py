"""Tests for ingestion and scheduled runs, including recovery from a failure at each step."""

from pathlib import Path

import pytest

from tests.building import (
    T1,
    T2,
    T3,
    Stopped,
    frame,
    item,
    make_list_response,
    stage_file,
    stop_before_commit,
    track,
    write_source,
)
from tests.comparing import assert_rows
from tracklake.plans import models
from tracklake.plans.daily import run_daily, run_orchestrated
from tracklake.plans.ingest import (
    LandingReport,
    ingest,
    quarantine_responses,
    land_responses,
)
from tracklake.sources.catalog import catalog_sources, read_source
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import working_space

VALID_RESPONSES = [
    make_list_response(1, [item("a"), item("b")]),
    make_list_response(2, [item("c")], T2),
]
OTHER_RESPONSES = [
    VALID_RESPONSES[0],
    make_list_response(3, [], T3, status=429),
    make_list_response(4, [item("x")], time_range="long_term"),
]


@pytest.fixture
def responses(spark):
    return frame(spark, "list_responses", VALID_RESPONSES + OTHER_RESPONSES)


def loaded(lake):
    return lake.top_tracks.read().select("track_id", "loaded_at")


def test_ingest_reports_records_and_rejects_and_is_idempotent(lake, responses):
    report = ingest(lake, responses)
    assert (report.status, report.landing, report.load.rows) == (
        "ok",
        LandingReport(3, 1, 3),
        3,
    )
    assert_rows(
        lake.ingest_log.read().dropna(subset="reason").select("request_id", "reason"),
        [(3, "http_error")],
    )
    assert {
        partition_dir.name for partition_dir in Path(lake.stage).rglob("snapshot=*")
    } == {
        "snapshot=20250505_000001",
        "snapshot=20250506_000002",
    }
    assert ingest(lake, responses).status == "no_tracks"
    assert_rows(loaded(lake), [("a", T1), ("b", T1), ("c", T2)])


def test_empty_run_stages_and_loads_nothing(spark, lake):
    report = ingest(lake, frame(spark, "list_responses", [make_list_response(1, [])]))
    assert (
        report.status == "no_tracks"
        and not Path(lake.stage).exists()
        and not lake.top_tracks.changes()
    )


def test_late_arriving_response_is_added_to_its_original_run(spark, lake, responses):
    ingest(lake, responses)
    ingest(
        lake,
        responses.union(
            frame(spark, "list_responses", [make_list_response(9, [item("late")])])
        ),
    )
    assert_rows(loaded(lake), [("a", T1), ("b", T1), ("late", T1), ("c", T2)])


def test_quarantine_stores_each_raw_body_once(spark, lake, responses):
    for _ in range(2):
        rejected_df = quarantine_responses(
            lake, responses, frame(spark, "feature_responses", [])
        )
    assert_rows(
        rejected_df.select("endpoint", "call_id", "reason", "body"),
        [("list", 3, "http_error", '{"items": []}')],
    )


def test_uncommitted_landing_files_are_excluded_from_staged_rows(lake, responses):
    with stop_before_commit(lake.ingest_log.path), pytest.raises(Stopped):
        land_responses(lake, responses)
    assert list(Path(lake.stage).rglob("*.parquet")) and lake.staged_rows().isEmpty()
    land_responses(lake, responses)
    assert_rows(lake.staged_rows().select("track_id"), [("a",), ("b",), ("c",)])


@pytest.mark.parametrize(
    "step",
    [
        "logs/ingested_responses",
        "logs/load_history",
        "raw/top_tracks",
        "raw/audio_features",
        "staging",
        "inter",
    ],
)
def test_daily_run_recovers_from_failure_at_any_step(
    spark, lake, responses, tmp_path, step
):
    (tmp_path / "features.csv").write_text("track_id,energy\na,0.5\nc,0.25\n")
    same_snapshot_path = (
        "top-tracks/year=2025/month=05/day=05/snapshot=20250505_000001/part-0.parquet"
    )
    stage_file(lake.stage, same_snapshot_path, track_id=["waiting"], popularity=[20])
    with stop_before_commit(lake.path(step)), pytest.raises(Stopped):
        run_daily(lake, responses, str(tmp_path), T3)
    run_daily(lake, responses, str(tmp_path), T3)

    assert_rows(loaded(lake), [("a", T1), ("b", T1), ("waiting", T1), ("c", T2)])
    assert spark.table(f"staging.{models.STAGED_FEATURES}").count() == 2
    profile = spark.table(f"inter.{models.PROFILE_MODEL}").select(
        "loaded_at", "avg_popularity", "avg_energy"
    )
    assert_rows(profile, [(T1, 40.0, 0.5), (T2, 50.0, 0.25)])


@pytest.mark.parametrize(
    "step", ["logs/ingested_responses", "raw/top_tracks", "staging"]
)
def test_orchestrated_task_is_retried_once(lake, responses, step):
    with stop_before_commit(lake.path(step)):
        staged_df = run_orchestrated(lake, responses, T3)
    assert_rows(
        staged_df.select("track_id", "loaded_at"), [("a", T3), ("b", T3), ("c", T3)]
    )
    assert [model_dir.name for model_dir in Path(lake.path("staging")).iterdir()] == [
        models.STAGED_TRACKS
    ]


def test_second_failure_skips_downstream_tasks(lake, responses):
    with stop_before_commit(lake.top_tracks.path, times=2), pytest.raises(Stopped):
        run_orchestrated(lake, responses, T3)
    assert not Path(lake.path("staging")).exists()


def test_refresh_replaces_only_selected_models(spark, lake):
    lake.top_tracks.append(frame(spark, "top_tracks", [track("a", T1)]))
    models.refresh(lake)
    lake.top_tracks.append(frame(spark, "top_tracks", [track("b", T2)]))
    with stop_before_commit(lake.path("staging")), pytest.raises(Stopped):
        models.refresh(lake, [models.STAGED_TRACKS])
    models.refresh(lake, [models.PROFILE_MODEL])
    assert spark.table(f"staging.{models.STAGED_TRACKS}").count() == 1
    assert spark.table(f"inter.{models.PROFILE_MODEL}").count() == 2


def test_models_can_be_built_from_catalog_tables(spark, lake):
    frame(spark, "top_tracks", [track("a", popularity=7)]).createOrReplaceTempView(
        "raw_tracks"
    )
    refreshed_models = models.refresh(
        lake,
        [models.STAGED_TRACKS],
        catalog_sources(spark, {"top_tracks": "raw_tracks"}),
    )
    assert_rows(refreshed_models[models.STAGED_TRACKS], [("a", None, None, 7, T1)])


def test_unknown_model_raises_before_any_rebuild(lake):
    with pytest.raises(ValueError, match="weekly"):
        models.refresh(lake, [models.STAGED_TRACKS, "weekly"])
    assert not Path(lake.root).exists()


def test_reports_do_not_modify_published_models(spark, lake, small_dir):
    lake.top_tracks.append(frame(spark, "top_tracks", [track("a", T1)]))
    models.refresh(lake)
    for report in (
        models.snapshot_profile,
        models.materialize_table,
        models.refresh_models,
    ):
        with working_space(spark):
            assert report(spark, small_dir).count() > 1
    assert (
        spark.table(f"inter.{models.PROFILE_MODEL}").count()
        == spark.table(f"staging.{models.STAGED_TRACKS}").count()
        == 1
    )


def test_current_model_version_is_resolved_without_catalog(spark, lake):
    for loaded_at in (T1, T2):
        lake.top_tracks.append(frame(spark, "top_tracks", [track("a", loaded_at)]))
        models.refresh(lake, [models.PROFILE_MODEL])
    spark.sql(f"DROP TABLE inter.{models.PROFILE_MODEL}")
    reopened_lake = Lake(spark.newSession(), lake.root)
    assert_rows(
        models.read_model(reopened_lake, models.PROFILE_MODEL).select("loaded_at"),
        [(T1,), (T2,)],
    )
    assert (
        reopened_lake.spark.table(
            models.register_models(reopened_lake)[models.PROFILE_MODEL]
        ).count()
        == 2
    )
    with pytest.raises(FileNotFoundError, match=models.STAGED_TRACKS):
        models.read_model(reopened_lake, models.STAGED_TRACKS)


def test_source_directory_with_raw_subdirectory_is_not_treated_as_lake(spark, tmp_path):
    write_source(tmp_path, "top_tracks", [track("a")])
    (tmp_path / "raw" / "top_tracks").mkdir(parents=True)
    assert read_source(spark, str(tmp_path), "top_tracks").count() == 1
    with pytest.raises(FileNotFoundError, match="audio_features"):
        read_source(spark, str(tmp_path), "audio_features")
