"""Tests for landing and loading fetched audio features in a stage shared with tracks."""

from pathlib import Path

import pytest

from tests.building import (
    DST_GAP_TIMESTAMP,
    T1,
    T2,
    Stopped,
    make_feature_response,
    frame,
    stage_file,
    stop_before_commit,
)
from tests.comparing import assert_rows
from tracklake.plans.feature_ingest import (
    ingest_features,
    load_features,
    features_with_lineage,
)
from tracklake.plans.ingest import REJECTED_RESPONSES_SCHEMA
from tracklake.plans.load import waiting_files
from tracklake.sources.lake import Lake
from tracklake.sources.tables import Table

LANDED_PATH = "sound/2025/03/09/sound_20250309_023015.parquet"


def test_interruption_between_landing_and_loading_causes_no_loss_or_duplicates(
    spark, lake
):
    lake.audio_features.append(
        frame(
            spark,
            "audio_features",
            [{"track_id": "known", "energy": 0.1, "loaded_at": T1}],
        )
    )
    responses = [
        make_feature_response(1, "known", {"energy": 0.2}),
        make_feature_response(2, "a", {"energy": 0.3}),
        make_feature_response(3, "a", {"energy": 0.4}),
        make_feature_response(4, "a", {}, fetched_at=T2),
    ]
    with stop_before_commit(lake.audio_features.path), pytest.raises(Stopped):
        ingest_features(
            lake,
            frame(spark, "feature_responses", responses),
            DST_GAP_TIMESTAMP,
            "sound",
        )

    all_responses = frame(
        spark,
        "feature_responses",
        [*responses, make_feature_response(5, "b", {"tempo": 90})],
    )
    report = ingest_features(lake, all_responses, DST_GAP_TIMESTAMP, "sound")
    assert (report.landed, report.unusable, report.load.files, report.load.rows) == (
        1,
        1,
        2,
        2,
    )

    staged_paths = sorted(Path(lake.stage).rglob("*"))
    rerun = ingest_features(lake, all_responses, T2, "sound")
    assert (rerun.landed, rerun.load.files) == (0, 0) and sorted(
        Path(lake.stage).rglob("*")
    ) == staged_paths
    assert Path(lake.stage, LANDED_PATH) in staged_paths
    assert_rows(
        features_with_lineage(lake)
        .read()
        .select("track_id", "energy", "loaded_at", "landing_key"),
        [
            ("known", 0.1, T1, None),
            ("a", 0.4, DST_GAP_TIMESTAMP, LANDED_PATH),
            ("b", None, DST_GAP_TIMESTAMP, LANDED_PATH),
        ],
    )
    quarantined = Table(
        spark, lake.path("quarantine/responses"), REJECTED_RESPONSES_SCHEMA
    ).read()
    assert_rows(
        quarantined.select("call_id", "track_id", "reason"), [(4, "a", "empty")]
    )


def test_loads_are_isolated_by_prefix(spark, lake):
    stage_file(lake.stage, LANDED_PATH, track_id=["a"], tempo=[120])
    for prefix in ("charts", "sounds"):
        stage_file(
            lake.stage, f"{prefix}/list.parquet", track_id=["b"], listener_id=[1]
        )

    assert load_features(lake, "sound").rows == 1
    assert_rows(
        waiting_files(lake).select("file_path"),
        [("charts/list.parquet",), ("sounds/list.parquet",)],
    )
    assert_rows(
        waiting_files(Lake(spark, lake.root, prefix="charts")).select("file_path"),
        [("charts/list.parquet",)],
    )
    with pytest.raises(ValueError, match="used for tracks"):
        load_features(lake, "charts")
    with pytest.raises(ValueError, match="holds audio features"):
        Lake(spark, lake.root, prefix="sound").delivery_folder("any")


@pytest.mark.parametrize(
    "prefix", ["", "a/b", "_hidden", "a_20250101_000000", "a20250101"]
)
def test_load_rejects_invalid_prefix(lake, prefix):
    with pytest.raises(ValueError, match="prefix"):
        load_features(lake, prefix)
