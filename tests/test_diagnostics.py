"""Tests for the operational diagnostic reports, using hand-computed expected results."""

from datetime import timedelta

from tests.building import T1, T2, T3, frame, item, make_list_response, track
from tests.comparing import assert_rows
from tracklake.analytics import monitoring, networks, quality
from tracklake.sources.stage import parse_staged_rows


def test_freshness_status_reflects_lag_behind_latest_source(spark):
    tables = {
        "list_responses": [{"fetched_at": T3}],
        "top_tracks": [track("a", T3 - timedelta(hours=36)), track("a", None)],
        "feature_responses": [{"fetched_at": T3 - timedelta(hours=36.5)}],
        "audio_features": [],
    }
    freshness = quality.measure_freshness(lambda name: frame(spark, name, tables[name]))
    assert_rows(
        freshness.drop("latest_at"),
        [
            ("list_responses", 1, 0.0, "pass"),
            ("top_tracks", 2, 36.0, "pass"),
            ("feature_responses", 1, 36.5, "warn"),
            ("audio_features", 0, None, "fail"),
        ],
    )


def test_id_mismatches_consider_only_unmatched_feature_ids(spark):
    tracks = frame(
        spark, "top_tracks", map(track, ["Ab", "Ab", "cd", "CD", "ef", None])
    )
    features = frame(
        spark,
        "audio_features",
        [{"track_id": name} for name in ("aB", "Ab ", "CD", "ef", "EF", None)],
    )
    assert_rows(quality.find_id_mismatches(tracks, features), [("Ab", 2, 2, "Ab ")])


def test_list_needs_refetch_until_later_run_succeeds(spark):
    success = {"items": [item("a")]}
    calls = [
        (1, T1, success),
        (1, T2, {"status": 500}),
        (1, T3, {"status": 401}),
        (2, T1, {"status": 401}),
        (2, T2, success),
        (2, T2, {"status": 429}),
        (3, T1, {"items": []}),
        (3, T1, None),
    ]
    defaults = {"time_range": "short_term", "list_limit": 25, "sent_at": T1}
    requests = [
        {"request_id": i, "listener_id": listener, "run_at": ts, **defaults}
        for i, (listener, ts, _) in enumerate(calls)
    ]
    responses = [
        make_list_response(i, **response)
        for i, (*_, response) in enumerate(calls)
        if response
    ] * 2
    to_refetch = monitoring.find_lists_to_refetch(
        frame(spark, "list_requests", requests),
        frame(spark, "list_responses", responses),
    )
    expected = [
        (1, 2, T1, "http_error", "renew_access"),
        (3, 1, None, "no_response", "retry"),
    ]
    assert_rows(to_refetch.drop("time_range", "list_limit"), expected)


def test_fills_missing_features_with_latest_from_same_recording(spark):
    titles = {"a": "Song", "b": "song ", "c": "SONG", "d": "Other"}
    tracks = [
        track(track_id, track_name=title, artists_name="Al")
        for track_id, title in titles.items()
    ]
    loads = [("b", 0.25, T2), ("c", 0.5, T1), ("c", 0.75, None)]
    features = [
        {"track_id": track_id, "energy": energy, "loaded_at": ts}
        for track_id, energy, ts in loads
    ]
    filled = networks.fill_features_from_recordings(
        frame(spark, "top_tracks", tracks), frame(spark, "audio_features", features)
    )
    assert_rows(
        filled.select("track_id", "recording_id", "donor_id", "energy"),
        [("a", "a", "b", 0.25)],
    )
