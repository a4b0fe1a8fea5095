"""Tests for reading, validating and loading fallback CSV files. All lines are synthetic, some deliberately invalid."""

import pytest

from tests.building import T1, T2, Stopped, frame, settings, stop_before_commit
from tests.comparing import assert_rows
from tracklake.operators.feature_csv import validate_lines
from tracklake.plans.load import LoadReport, load_feature_csv, quarantined_lines
from tracklake.sources.csv_files import read_lines


@pytest.fixture
def folder(tmp_path):
    csv_dir = tmp_path / "csv files"
    (csv_dir / "more").mkdir(parents=True)
    (csv_dir / "one.csv").write_text(
        'energy,album,track_id,key\n0.5,"Vol. 2, ""Live""",a,3\n,x,b, 4 \nn/a,x,c,1\n\n'
    )
    (csv_dir / "more" / "two.csv").write_text(
        '\ufefftrack_id,energy\r\na ,1e-1\r\n,55\r\n"d,0.5', newline=""
    )
    (csv_dir / "notes.txt").write_text("not a CSV file")
    return str(csv_dir)


def stored(lake):
    return lake.audio_features.read().select("track_id", "energy", "key", "loaded_at")


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    contents = {
        "a.csv": [f"line {i}" * (i % 4) for i in range(3000)],
        "b c.csv": ["only"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = read_lines(spark, str(tmp_path), list(contents))
    assert_rows(
        actual,
        [
            (name, *line)
            for name, lines in contents.items()
            for line in enumerate(lines, 1)
        ],
    )


def test_load_maps_columns_by_file_header_and_is_idempotent(lake, folder):
    assert load_feature_csv(lake, folder, T1) == LoadReport(
        files=3, rows=4, rejected_lines=3
    )
    assert load_feature_csv(lake, folder, T2) == LoadReport()
    assert_rows(
        stored(lake),
        [
            ("a", 0.5, 3, T1),
            ("b", None, 4, T1),
            ("a ", 0.1, None, T1),
            (None, 55.0, None, T1),
        ],
    )
    assert_rows(
        quarantined_lines(lake),
        [
            ("one.csv", 4, "n/a,x,c,1", "not_a_number"),
            ("one.csv", 5, "", "malformed"),
            ("more/two.csv", 4, '"d,0.5', "malformed"),
        ],
    )


def test_fallback_load_inserts_only_missing_tracks_after_interruption(
    spark, lake, folder
):
    lake.audio_features.append(frame(spark, "audio_features", [{"track_id": "a"}]))
    with stop_before_commit(lake.audio_features.path), pytest.raises(Stopped):
        load_feature_csv(lake, folder, T1, only_missing=True)
    load_feature_csv(lake, folder, T2, only_missing=True)
    assert_rows(
        stored(lake),
        [("a", None, None, None), ("b", None, 4, T2), ("a ", 0.1, None, T2)],
    )
    assert quarantined_lines(lake).count() == 3


def test_id_is_flagged_as_duplicate_only_after_valid_line(spark):
    files = {
        "a.csv": ["track_id,energy", "x,0.1"],
        "B.csv": ["track_id,energy", "x,2", "x,0.5", ",0.5", "x,NaN"],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    assert_rows(
        validate_lines(frame(spark, "feature_csv_lines", lines)),
        [
            ("B.csv", 2, "out_of_range", "x"),
            ("B.csv", 4, "missing_id", None),
            ("B.csv", 5, "not_a_number", "x"),
            ("a.csv", 2, "repeated_id", "x"),
        ],
    )
