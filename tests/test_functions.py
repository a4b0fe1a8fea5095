"""Edge-case tests for the column expressions."""

import csv
import io
import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import DST_GAP_TIMESTAMP
from tracklake.functions import csv_cells, json_bodies, numbers, text, times
from tracklake.schemas import DOUBLE, INT


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, data_type, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_landing_key_is_zero_padded_and_ignores_time_zone(spark):
    cases = {
        datetime(
            2025, 5, 5, 0, 0, 1, 999_999
        ): "top-tracks/2025/05/05/top-tracks_20250505_000001.parquet",
        datetime(
            2024, 12, 30, 23, 59, 59
        ): "top-tracks/2024/12/30/top-tracks_20241230_235959.parquet",
        DST_GAP_TIMESTAMP: "top-tracks/2025/03/09/top-tracks_20250309_023015.parquet",
        None: None,
    }
    assert_maps(
        spark,
        lambda ts: times.landing_key(times.format_timestamp_token(ts)),
        "timestamp_ntz",
        cases,
    )


def test_path_timestamp_is_parsed_from_first_token(spark):
    cases = {
        "a/b_20250309_023015.parquet": DST_GAP_TIMESTAMP,
        "restore_20250305_101500/b_20250301_000000.parquet": datetime(
            2025, 3, 5, 10, 15
        ),
        "b_120250305_1015009.parquet": datetime(2025, 3, 5, 10, 15),
        "b_20251345_000000/c_20250301_000000.parquet": None,
        "b_20250229_000000.parquet": None,
        "b_20250228_240000.parquet": None,
        "b_20250228_235960.parquet": None,
        "manual.parquet": None,
    }
    assert_maps(
        spark,
        lambda path: times.parse_timestamp_token(times.extract_timestamp_token(path)),
        "string",
        cases,
    )


def test_weeks_start_on_monday_across_year_boundary(spark):
    cases = {
        datetime(2025, 1, 5, 23, 59): date(2024, 12, 30),
        datetime(2025, 1, 6): date(2025, 1, 6),
    }
    assert_maps(
        spark, lambda _: times.truncate_to_week("value"), "timestamp_ntz", cases
    )


@pytest.mark.parametrize("zone", [None, UTC, timezone(timedelta(hours=-5))])
def test_timestamp_literal_is_utc_wall_clock_time(spark, zone):
    timestamp = (
        DST_GAP_TIMESTAMP.replace(tzinfo=UTC).astimezone(zone)
        if zone
        else DST_GAP_TIMESTAMP
    )
    assert (
        spark.range(1).select(times.timestamp_literal(timestamp)).first()[0]
        == DST_GAP_TIMESTAMP
    )


def test_rounding_is_half_away_from_zero_and_never_overflows(spark):
    cases = {
        72.5: 73,
        -72.5: -73,
        0.49999999999999994: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
    }
    cases |= {math.inf: None, -math.inf: None, math.nan: None, None: None}
    assert_maps(spark, numbers.round_to_long, "double", cases)


def test_split_artists_returns_distinct_non_empty_names(spark):
    cases = {
        "Bo, Al, Bo": ["Bo", "Al"],
        "Al,Bo, , Cy": ["Al,Bo", "Cy"],
        "": [],
        None: None,
    }
    assert_maps(spark, text.split_artists, "string", cases)


def test_normalise_changes_only_case_unicode_composition_and_spaces(spark):
    cases = {
        "  CAFE\u0301   Noir ": "caf\u00e9 noir",
        "a\tb\u00a0": "a\tb\u00a0",
        None: None,
    }
    assert_maps(spark, text.normalise, "string", cases)


def test_decode_body_accepts_only_well_formed_json_objects(spark):
    # Synthetic response bodies, most of them deliberately invalid.
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '"{}"',
        '{"a":',
        '{"a":1} x',
        '{"a":1}]',
        "{},{}",
        "{'a':1}",
    ]
    invalid_bodies += ['{"a":1}]}', '{"a":NaN}', '""', "7"]
    cases = dict.fromkeys([' {\n"a": null}\n', "{}", '{"a":[]}'], True) | dict.fromkeys(
        invalid_bodies, False
    )
    assert_maps(
        spark,
        lambda body: json_bodies.decode_body(body, "a double").isNotNull(),
        "string",
        cases,
    )


def test_type_mismatch_nulls_only_the_affected_value(spark):
    cases = {
        '{"a":[1,2]}': [1, 2],
        '{"b":{},"a":[1,[],3]}': [1, None, 3],
        '{"A":[1]}': None,
    }
    assert_maps(
        spark,
        lambda body: json_bodies.decode_body(body, "a array<int>, b int")["a"],
        "string",
        cases,
    )


def test_is_empty_object_ignores_whitespace(spark):
    assert_maps(
        spark,
        json_bodies.is_empty_object,
        "string",
        {"{}": True, " {\n} ": True, '{"a":{}}': False},
    )


def test_parse_numeric_cell_accepts_only_standard_notation(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p1", "0,5", " ", "1\t", "\u0661"]
    )
    double_cases = {" 1e-3 ": 0.001, "+.5": 0.5, "5.": 5.0} | invalid_cases
    int_cases = {
        " -7 ": -7,
        "1.0": None,
        "1e2": None,
        "2147483648": None,
    } | invalid_cases
    assert_maps(
        spark,
        lambda cell: csv_cells.parse_numeric_cell(cell, DOUBLE),
        "string",
        double_cases,
    )
    assert_maps(
        spark, lambda cell: csv_cells.parse_numeric_cell(cell, INT), "string", int_cases
    )


def test_split_cells_returns_null_for_unclosed_quotes_and_preserves_long_cells(spark):
    cases = {
        'a,"b': None,
        '"a""': None,
        '"' + 'x""' * 50_000 + '",b': ['x"' * 50_000, "b"],
    }
    assert_maps(spark, csv_cells.split_cells, "string", cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\U0001f319'), min_size=2, max_size=6),
        min_size=20,
        max_size=40,
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, csv_cells.split_cells, buffer.getvalue().splitlines(), "string")
        == records
    )
