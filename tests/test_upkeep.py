"""Tests that dimension merges are incremental, idempotent and safe to retry after an interruption."""

import pytest

from tests.building import (
    T1,
    T2,
    Stopped,
    make_feature_response,
    frame,
    stop_before_commit,
    track,
)
from tests.comparing import assert_matches_sql, assert_rows
from tracklake.plans import dimensions, dimensions_sql
from tracklake.sources.catalog import read_source
from tracklake.sources.stage import parse_staged_rows


def test_track_merge_is_independent_of_batching(spark, lake, odd_dir):
    table = dimensions.track_dimension(lake)
    tracks = read_source(spark, odd_dir, "top_tracks")
    first_batch = tracks.filter("list_rank > 3")
    second_batch = tracks.filter("list_rank <= 3")
    dimensions.merge_tracks(table, first_batch)
    with stop_before_commit(table.path), pytest.raises(Stopped):
        dimensions.merge_tracks(table, second_batch)
    for batch in (second_batch, first_batch):
        dimensions.merge_tracks(table, batch)
    assert_matches_sql(table.read(), dimensions_sql.TRACK_DIMENSION_UPSERT, odd_dir)


def test_feature_merge_is_independent_of_order(spark, lake, odd_dir):
    table = dimensions.current_features(lake)
    for _ in range(2):
        dimensions.merge_feature_responses(
            table, read_source(spark, odd_dir, "feature_responses")
        )
        dimensions.merge_feature_rows(
            table, read_source(spark, odd_dir, "audio_features")
        )
    assert_matches_sql(
        table.read().drop("response_id"), dimensions_sql.FEATURES_UPSERT, odd_dir
    )


def test_dimension_update_merges_only_new_data(spark, lake):
    lake.top_tracks.append(
        frame(spark, "top_tracks", [track("a", T2, track_name="new")])
    )
    lake.audio_features.append(
        frame(
            spark, "audio_features", [{"track_id": "a", "energy": 0.1, "loaded_at": T1}]
        )
    )
    assert dimensions.update_dimensions(lake) == 2
    lake.top_tracks.append(
        frame(spark, "top_tracks", [track("a", T1, track_name="old")])
    )
    lake.feature_responses.append(
        frame(
            spark, "feature_responses", [make_feature_response(1, "a", {"energy": 0.9})]
        )
    )
    assert [dimensions.update_dimensions(lake) for _ in range(2)] == [2, 0]
    assert_rows(
        dimensions.track_dimension(lake).read(), [("a", "new", None, None, T1, T2)]
    )
    assert_rows(
        dimensions.current_features(lake).read().select("energy", "source"),
        [(0.9, "api")],
    )
