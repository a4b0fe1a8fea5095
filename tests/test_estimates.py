"""Tests that sketches and similarity searches stay within their error bounds."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests import error_bounds
from tests.building import T1, settings, track, write_source
from tests.comparing import assert_rows, rows_of
from tracklake.analytics import quantiles, similar_listeners, sketches, sound_alikes
from tracklake.functions.times import timestamp_literal
from tracklake.schemas import AUDIO_FEATURES, TOP_TRACKS, UNIT_FEATURES
from tracklake.sources.catalog import read_source

ESTIMATES = {
    sketches.approx_artist_reach: error_bounds.check_artist_reach,
    quantiles.approx_feature_quantiles: error_bounds.check_quantiles,
    sketches.approx_heavy_tracks: error_bounds.check_heavy_tracks,
    similar_listeners.approx_similar_listeners: error_bounds.check_similar_listeners,
    sound_alikes.approx_sound_alike_tracks: error_bounds.check_sound_alikes,
}


@pytest.mark.parametrize("query", ESTIMATES)
@pytest.mark.parametrize("folder", ["large_dir", "empty_dir"])
def test_within_bounds(spark, request, query, folder):
    sf_dir = request.getfixturevalue(folder)
    ESTIMATES[query](query(spark, sf_dir), sf_dir)


@pytest.mark.parametrize("query", ESTIMATES)
@pytest.mark.usefixtures("without_broadcast")
def test_within_bounds_on_edge_cases(spark, odd_dir, query):
    ESTIMATES[query](query(spark, odd_dir), odd_dir)


@pytest.mark.parametrize(
    "query", [sketches.approx_heavy_tracks, sketches.approx_artist_reach]
)
def test_within_bounds_when_sketches_are_saturated(spark, tmp_path, query):
    row_id = F.col("id")
    # Mix frequent tracks with counts around the thresholds into far more singletons than a sketch has counters.
    track_id = (
        F.when(row_id % 3 == 0, -F.floor(F.log1p(row_id) * 30))
        .otherwise(row_id)
        .cast("string")
    )
    spark.range(450_000, numPartitions=3).select(
        track_id.alias("track_id"),
        F.concat(F.lit("Everyone, "), F.floor(F.log2(row_id + 1)).cast("string")).alias(
            "artists_name"
        ),
        (timestamp_literal(T1) + F.make_dt_interval((row_id % 20).cast("int"))).alias(
            "loaded_at"
        ),
        F.floor(row_id / 4).alias("listener_id"),
    ).to(TOP_TRACKS).write.parquet(str(tmp_path / "top_tracks.parquet"))
    ESTIMATES[query](query(spark, str(tmp_path)), str(tmp_path))


def test_quantiles_are_exact_in_a_large_snapshot(spark):
    df = spark.range(1, 100_001).withColumns(
        {"popularity": F.col("id"), "loaded_at": timestamp_literal(T1)}
    )
    actual = quantiles.estimate_quantiles(
        df.to(TOP_TRACKS), df.limit(0).to(AUDIO_FEATURES)
    )
    assert_rows(
        actual,
        [
            (T1, "popularity", percent, percent * 1000.0, 100_000)
            for percent in quantiles.PERCENTS
        ],
    )


def test_quantiles_avoid_join_explosion_on_hot_key(spark):
    df = spark.range(100_000).withColumns(
        {"track_id": F.lit("hit"), "loaded_at": timestamp_literal(T1)}
    )
    features = df.withColumn("tempo", F.col("id") % 100 + 1.0).to(AUDIO_FEATURES)
    actual = quantiles.estimate_quantiles(df.to(TOP_TRACKS), features)
    assert_rows(
        actual,
        [
            (T1, "tempo", percent, float(percent), 10**10)
            for percent in quantiles.PERCENTS
        ],
    )


def test_similar_listeners_match_on_identical_sets_but_not_on_one_popular_track(
    spark, tmp_path
):
    rng = Random(0)
    base_sets = [
        ["hit", *(f"t{n}" for n in rng.sample(range(5000), 11))] for _ in range(300)
    ]
    at_threshold = [
        [*tracks[:8], *(f"own {i} {n}" for n in range(4))]
        for i, tracks in enumerate(base_sets[:100])
    ]
    track_sets = base_sets + at_threshold + [base_sets[0]] * 40
    rows = [
        track(track_id, listener_id=listener)
        for listener, ids in enumerate(track_sets)
        for track_id in ids
    ]
    write_source(tmp_path, "top_tracks", rows)
    pairs = similar_listeners.find_similar_listeners(
        read_source(spark, str(tmp_path), "top_tracks"), tile_rows=7
    )
    error_bounds.check_similar_listeners(pairs, str(tmp_path))
    assert pairs.filter("similarity = 0.5 AND listener_b < 400").count() >= 90


@pytest.mark.parametrize("sets", [10, 10**5, 10**9])
def test_lsh_bands_bound_false_negative_rate_at_any_size(sets):
    num_bands, hashes_per_band = similar_listeners.choose_bands(
        sets, threshold=0.5, miss_rate=0.01
    )
    assert (1 - 0.5**hashes_per_band) ** num_bands <= 0.01


@pytest.mark.parametrize(
    ("distinct", "copies"), [(1, 0), (2, 0), (6, 0), (1, 700), (3000, 1500)]
)
def test_nearest_neighbours_handle_small_inputs_and_duplicate_vectors(
    spark, tmp_path, distinct, copies
):
    rng = Random(0)
    vectors = [
        {name: rng.choice([0.0, 1.0, rng.random()]) for name in UNIT_FEATURES}
        for _ in range(distinct)
    ]
    rows = [
        {"track_id": f"t{i}", **vector}
        for i, vector in enumerate(vectors + vectors[:1] * copies)
    ]
    write_source(tmp_path, "audio_features", rows)
    error_bounds.check_sound_alikes(
        sound_alikes.approx_sound_alike_tracks(spark, str(tmp_path)), str(tmp_path)
    )


def test_nearest_neighbours_are_independent_of_arrow_batch_size_and_block_grouping(
    spark,
):
    vector = F.array(*(F.rand(seed) for seed in range(7))).alias("vector")
    vectors = spark.range(2000).select(
        F.col("id").cast("string").alias("track_id"), vector
    )
    expected = rows_of(
        sound_alikes.find_nearest_tracks(vectors, block=16, blocks_per_stretch=10_000)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        assert_rows(
            sound_alikes.find_nearest_tracks(vectors, block=16, blocks_per_stretch=3),
            expected,
        )
