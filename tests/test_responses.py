"""Tests for validating API responses and parsing them into rows."""

from tests.building import (
    T1,
    T2,
    make_feature_response,
    frame,
    item,
    make_list_response,
)
from tests.comparing import assert_rows
from tracklake.operators import responses


def test_list_parsing_preserves_order_nulls_and_artists(spark):
    items = [
        item("a", "Zed", "Bo", "Zed", extra=1),
        item("b", "Salt, Sand", name="Bêta"),
        item(None, popularity=None),
    ]
    parsed_df = responses.parse_lists(
        frame(spark, "list_responses", [make_list_response(1, items)])
    )
    assert_rows(
        responses.track_rows(parsed_df).select(
            "list_rank", "track_id", "track_name", "artists_name", "popularity"
        ),
        [
            (1, "a", "Song a", "Zed, Bo, Zed", 50),
            (2, "b", "Bêta", "Salt, Sand", 50),
            (3, None, "Song None", "", None),
        ],
    )


def test_list_response_gets_first_matching_rejection_reason(spark):
    # Synthetic responses, most of them deliberately invalid.
    cases = [
        ({"items": [item("a")], "error": "reset"}, "transport_error"),
        ({"status": None}, "transport_error"),
        ({"status": 429, "body": "<html>"}, "http_error"),
        ({"body": '{"items":[{"id":"a"'}, "bad_body"),
        ({"body": "null"}, "bad_body"),
        ({"body": "{}"}, "empty"),
        ({"items": []}, "empty"),
        ({"items": None}, "bad_items"),
        ({"items": "[]"}, "bad_items"),
        ({"items": [item("a"), 7]}, "bad_items"),
        ({"items": [{"id": "a", "name": "A", "artists": []}]}, "bad_items"),
        ({"items": [item("a", artists=None)]}, "bad_items"),
        ({"items": [item("a", "Al", None)]}, "bad_items"),
        ({"items": [item("a")] * 24 + [None]}, "bad_items"),
        ({"items": [item("a")] * 25 + [None]}, None),
        ({"items": [item(None, name=None, popularity=None)], "status": 399}, None),
    ]
    rows = [
        make_list_response(index, **fields) for index, (fields, _) in enumerate(cases)
    ]
    parsed_df = responses.parse_lists(frame(spark, "list_responses", rows))
    assert_rows(
        parsed_df.select("request_id", "reason"),
        enumerate(reason for _, reason in cases),
    )


def test_feature_body_only_needs_to_be_a_non_empty_json_object(spark):
    bodies = [{"energy": 1, "key": 3}, {"other": 1}, {}, None, [1]]
    rows = [
        make_feature_response(index, "a", body) for index, body in enumerate(bodies)
    ]
    parsed_df = responses.parse_features(frame(spark, "feature_responses", rows))
    assert_rows(
        responses.accepted(parsed_df).select("response_id", "energy", "key"),
        [(0, 1.0, 3), (1, None, None)],
    )
    assert_rows(
        responses.rejected(parsed_df).select("reason"),
        [("empty",), ("bad_body",), ("bad_body",)],
    )


def test_artist_credits_use_latest_item_and_preserve_positions(spark):
    newer_items = [
        item("a", "Salt, Sand", None, "Bo"),
        item("a", "Lower"),
        item("b"),
        item("c", artists=None),
    ]
    older_items = [item("a", "Old"), item("b", "Old"), item("c", "Kept")]
    responses_df = frame(
        spark,
        "list_responses",
        [
            make_list_response(1, newer_items, T2),
            make_list_response(2, older_items, T1),
        ],
    )
    assert_rows(
        responses.extract_artist_credits(responses_df),
        [("a", 1, "Salt, Sand", 2), ("a", 3, "Bo", 2), ("c", 1, "Kept", 1)],
    )


def test_run_summary_flags_runs_without_tracks(spark):
    full_response = make_list_response(1, [item("a")] * 30)
    rows = [
        full_response,
        full_response,
        make_list_response(2, [None]),
        make_list_response(3, [], T2),
        make_list_response(4, [], T2, status=500),
    ]
    report = responses.summarise_runs(frame(spark, "list_responses", rows))
    assert_rows(
        report, [(T1, "ok", 25, 2, 1, 0, 0, 1), (T2, "no_tracks", 0, 2, 0, 1, 1, 0)]
    )
