"""Tests that sort-based feature diffs for tracks with many values match an all-pairs comparison."""

import pytest
from pyspark.sql import functions as F

from tests.building import frame
from tests.comparing import assert_matches_sql, assert_rows
from tracklake.operators import feature_csv_sql
from tracklake.operators.feature_csv import accepted_lines
from tracklake.operators.gaps import summarise_feature_diffs
from tracklake.schemas import AUDIO_FEATURES
from tracklake.sources.catalog import read_source


@pytest.mark.parametrize("few_variants", [0, 2])
@pytest.mark.usefixtures("without_broadcast")
def test_sort_based_diffs_match_pairwise_diffs_on_edge_cases(
    spark, odd_dir, few_variants
):
    lines = accepted_lines(read_source(spark, odd_dir, "feature_csv_lines"))
    diffs = summarise_feature_diffs(
        lines, read_source(spark, odd_dir, "audio_features"), few_variants
    )
    assert_matches_sql(diffs, feature_csv_sql.CSV_FEATURE_DISAGREEMENT, odd_dir)


@pytest.mark.parametrize("few_variants", [0, 10])
def test_values_within_tolerance_are_treated_as_equal(spark, few_variants):
    def make_features(*energies):
        return frame(
            spark,
            "audio_features",
            [{"track_id": "a", "energy": energy} for energy in energies],
        )

    diffs = summarise_feature_diffs(
        make_features(0.5, 0.5, 0.75),
        make_features(0.5, 0.5 + 2**-40, float("nan")),
        few_variants,
    )
    assert_rows(diffs.filter("compared > 0"), [("energy", 6, 2, 0.25, 0.25)])


def test_summarises_track_with_billions_of_pairs(spark):
    n = 50_000
    df = (
        spark.range(n)
        .select(F.lit("hit").alias("track_id"), F.col("id").alias("duration_ms"))
        .to(AUDIO_FEATURES)
    )
    diffs = summarise_feature_diffs(df, df).filter("compared > 0")
    assert_rows(diffs, [("duration_ms", n * n, n * (n - 1), (n + 1) / 3, n - 1.0)])
