"""Tests for physical plan properties that determine performance at scale but are not visible in small results."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from tracklake.analytics import charts, monitoring
from tracklake.operators import feature_csv, lists, pending, profiles, responses
from tracklake.sources.catalog import read_tracks_and_features


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    ]


def test_watermark_filter_is_pushed_down(spark, small_dir):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(loaded_at",
        get_physical_plan(pending.pending_tracks(spark, small_dir)),
    )


def test_profile_prunes_columns_and_broadcasts_small_feature_table(spark, small_dir):
    profile = profiles.profile_by_snapshot(*read_tracks_and_features(spark, small_dir))
    assert get_scanned_columns(profile) == [
        {"track_id", "popularity", "loaded_at"},
        {"track_id", *profiles.PROFILE_FEATURES},
    ]
    assert "BroadcastHashJoin" in get_physical_plan(profile)


@pytest.mark.usefixtures("without_broadcast")
def test_large_feature_table_joins_preaggregated_tracks_without_broadcast(
    spark, small_dir
):
    plan = get_physical_plan(
        profiles.profile_by_snapshot(*read_tracks_and_features(spark, small_dir))
    )
    assert "Broadcast" not in plan
    assert re.findall(r"hashpartitioning\((.*?)\)", plan)[0].count("#") == 2


@pytest.mark.parametrize(
    "query",
    [lists.top_n_per_snapshot, charts.daily_track_chart, charts.weekly_artist_chart],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial", get_physical_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        responses.project_track_fields,
        responses.artist_credits,
        responses.parse_json_responses,
    ],
)
def test_response_body_is_parsed_once_and_never_shuffled(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        len(re.findall(r"from_json\([^ ]*StructField\((?:popularity|energy),", plan))
        == 1
    )
    assert not re.search(r"Exchange\nInput.*\b(body|document)#", plan)


def test_api_monitoring_does_not_scan_body_column(spark, small_dir):
    assert not any(
        "body" in columns
        for columns in get_scanned_columns(
            monitoring.api_health_daily(spark, small_dir)
        )
    )


@pytest.mark.parametrize(
    "query", [responses.flatten_list_items, feature_csv.features_with_csv_fallback]
)
def test_parsing_stays_in_the_jvm(spark, small_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(query(spark, small_dir))
    )
