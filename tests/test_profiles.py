"""Tests for profiles and pending tracks, using a small history with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.building import T1, T2, T3, frame, track
from tests.comparing import assert_rows, rows_of
from tracklake.operators import pending, profiles
from tracklake.operators.features import attach_features, build_feature_history


def make_feature_row(track_id, loaded_at, *values):
    return {
        "track_id": track_id,
        "loaded_at": loaded_at,
        **dict(zip(profiles.PROFILE_FEATURES, values)),
    }


@pytest.fixture(scope="module")
def tracks(spark):
    rows = [("a", 80, T1), ("b", 60, T1), ("c", 25, T1), ("a", 90, T2), ("d", 30, T2)]
    rows += [("c", 20, T3), ("c", 20, T3), ("e", None, T3), ("b", 40, None)]
    return frame(
        spark,
        "top_tracks",
        [
            track(track_id, loaded_at, popularity=popularity)
            for track_id, popularity, loaded_at in rows
        ],
    )


@pytest.fixture(scope="module")
def features(spark):
    """Return audio features with no rows for ``c`` or ``e``, two for ``d``, and one for the unlisted track ``z``."""
    rows = [
        make_feature_row("a", T1, 0.5, 0.75, -6.0, 0.125, 120.0, 0.25, 200_000),
        make_feature_row("b", T1, 0.25, 0.25, -10.0, 0.0625, 100.0, 0.125, 180_500),
        make_feature_row("d", T1, 1.0, 0.5, -3.0, 0.25, 150.0, 0.5, 230_000),
        make_feature_row("d", T2, 0.75, None, -3.0, 0.375, 150.0, 0.75, 230_000),
        make_feature_row("z", T1, 0.125, 0.125, -20.0, 0.5, 60.0, 1.0, 90_000),
    ]
    return frame(spark, "audio_features", rows)


def test_profile_weights_tracks_by_feature_row_count_and_keeps_unmatched_tracks(
    tracks, features
):
    expected = [
        (T1, 55.0, 0.375, 0.5, -8.0, 0.09375, 110.0, 0.1875, 190.25),
        (T2, 50.0, 0.75, 0.625, -4.0, 0.25, 140.0, 0.5, 220.0),
        (T3, 20.0, None, None, None, None, None, None, None),
        (None, 40.0, 0.25, 0.25, -10.0, 0.0625, 100.0, 0.125, 180.5),
    ]
    assert_rows(profiles.profile_by_snapshot(tracks, features), expected)
    assert attach_features(tracks, features).count() == 10


def test_nan_propagates_only_to_its_own_column_mean(spark, tracks):
    features = frame(
        spark, "audio_features", [make_feature_row("d", T1, math.nan, 0.5)]
    )
    profile = profiles.profile_by_snapshot(tracks, features).dropna(subset="avg_energy")
    assert_rows(
        profile.select("loaded_at", "avg_danceability", "avg_energy"),
        [(T2, math.nan, 0.5)],
    )


def test_weekly_profile_averages_rows_not_snapshots(tracks, features):
    columns = ["week_start", "listener_id", "snapshots", "avg_popularity"]
    weekly_df = profiles.profile_by_week(tracks, features).select(columns)
    assert_rows(
        weekly_df, [(date(2025, 5, 5), listener, 3, 355 / 8) for listener in (1, None)]
    )


def test_as_of_profile_ignores_future_and_duplicate_features(spark, tracks, features):
    baseline_df = profiles.profile_as_of(tracks, features)
    future_features = frame(
        spark, "audio_features", [make_feature_row("c", T3 + timedelta(seconds=1), 0.9)]
    )
    assert_rows(
        profiles.profile_as_of(tracks, features.union(features).union(future_features)),
        rows_of(baseline_df),
    )
    selected_df = baseline_df.select(
        "loaded_at", "track_rows", "matched_rows", "avg_danceability"
    )
    assert_rows(selected_df, [(T1, 3, 2, 0.375), (T2, 2, 2, 0.625), (T3, 3, 0, None)])


def test_reverted_feature_values_start_a_new_version(spark):
    days = [T1 + timedelta(days=day) for day in range(4)]
    rows = [
        make_feature_row("a", day, value)
        for day, value in zip(days, [math.nan, math.nan, 0.5, math.nan])
    ]
    versions = build_feature_history(frame(spark, "audio_features", rows)).select(
        "version", "valid_from", "valid_to"
    )
    assert_rows(
        versions, [(1, days[0], days[2]), (2, days[2], days[3]), (3, days[3], None)]
    )


def test_anomaly_requires_seven_day_baseline_and_minimum_deviation(spark, features):
    histories = {1: [50] * 7 + [60], 2: [50] * 6 + [60], 3: [50] * 7 + [54]}
    rows = [
        track("c", datetime(2025, 1, day), listener, popularity=popularity)
        for listener, history in histories.items()
        for day, popularity in enumerate(history, 1)
    ]
    anomalies = profiles.find_anomalies(frame(spark, "top_tracks", rows), features)
    assert_rows(anomalies, [(1, date(2025, 1, 8), "popularity", 60.0, 50.0, 7)])


def test_only_loads_strictly_after_watermark_are_pending(tracks, features):
    assert_rows(pending.find_pending_loads(tracks, features), [("c", T3), ("e", T3)])


def test_all_loads_are_pending_and_none_missed_without_watermark(tracks, features):
    pending_rows = rows_of(pending.find_pending_loads(tracks, features.limit(0)))
    assert len(pending_rows) == 8 and ("b", None) in pending_rows
    assert pending.find_missed_tracks(tracks, features.limit(0)).isEmpty()


def test_track_loaded_at_watermark_is_permanently_missed(spark, features):
    late_tracks = frame(
        spark,
        "top_tracks",
        [track("late", T2), track("late", None, 2), track("new", T3)],
    )
    assert_rows(
        pending.find_missed_tracks(late_tracks, features), [("late", 2, 2, T2, T2)]
    )
