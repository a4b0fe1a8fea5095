"""Tests for per-track contributions to weekly profile changes, using values that can be verified by hand."""

import math
from datetime import timedelta

from tests.building import T1, frame, track
from tests.comparing import assert_rows
from tracklake.analytics.shifts import explain_weekly_shifts


def test_effects_sum_to_weekly_change_and_require_values_in_both_weeks(spark):
    next_week = T1 + timedelta(weeks=1)
    week_after_gap = T1 + timedelta(weeks=3)
    tracks = [
        track("leaves", T1, popularity=10),
        track(None, T1, popularity=30),
        track(None, next_week, popularity=40),
        *[track("enters", next_week, popularity=60)] * 3,
        track("enters", week_after_gap, popularity=5),
        track("enters", None, popularity=5),
    ]
    features = [
        {"track_id": "leaves", "energy": math.nan},
        {"track_id": "enters", "energy": 0.5},
    ]
    shifts = explain_weekly_shifts(
        frame(spark, "top_tracks", tracks), frame(spark, "audio_features", features)
    )
    # Mean popularity rises from 20 to 55.
    expected_effects = [
        ("leaves", 0.0, 0.5, 5.0),
        (None, 0.25, 0.5, 0.0),
        ("enters", 0.75, 0.0, 30.0),
    ]
    assert_rows(
        shifts,
        [(next_week.date(), "popularity", *effect) for effect in expected_effects],
    )
