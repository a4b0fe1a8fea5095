"""Tests for ML model quality on held-out data and for data leakage."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import error_bounds
from tests.building import T1, T2, frame, track, write_source
from tests.comparing import assert_rows, rows_of
from tracklake.learning import (
    communities,
    dropout,
    missing_features,
    popularity,
    recommendations,
    styles,
)
from tracklake.learning.linear import is_held_out
from tracklake.operators.lists import lookback_cutoff, identified
from tracklake.schemas import NUMERIC_FEATURES, UNIT_FEATURES
from tracklake.sources.catalog import read_source, read_tracks_and_features
from tracklake.sources.scratch import materialize

MODELS = {
    styles.sound_clusters: error_bounds.unexplained_share,
    popularity.popularity_regression: error_bounds.popularity_error_ratio,
    missing_features.missing_feature_estimates: error_bounds.estimate_error_ratio,
    dropout.list_dropout_prediction: error_bounds.dropout_quality,
    recommendations.track_recommendations: error_bounds.recommendation_hits,
    communities.taste_communities: error_bounds.modularity,
}


def evaluate_model(query, spark, sf_dir):
    return MODELS[query](query(spark, sf_dir), sf_dir)


def assert_same_scores(left_df, right_df):
    """Assert that both DataFrames have the same keys and approximately equal scores in the last column."""
    actual, expected = (
        {row[:-1]: row[-1] for row in rows_of(df)} for df in (left_df, right_df)
    )
    assert actual and actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("query", MODELS)
@pytest.mark.usefixtures("without_broadcast")
def test_edge_case_rows_produce_well_formed_output(spark, odd_dir, query):
    evaluate_model(query, spark, odd_dir)


@pytest.mark.parametrize("query", MODELS)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_eight_clusters_explain_most_of_the_variance(spark, large_dir):
    assert evaluate_model(styles.sound_clusters, spark, large_dir) <= 0.35


@pytest.mark.parametrize(("distinct", "copies"), [(1, 0), (3, 20), (100, 5000)])
def test_clustering_handles_few_distinct_feature_vectors(
    spark, tmp_path: Path, distinct, copies
):
    rng = Random(0)
    vectors = [{name: rng.random() for name in UNIT_FEATURES} for _ in range(distinct)]
    rows = [
        {"track_id": f"t{i}", **vector}
        for i, vector in enumerate(vectors + vectors[:1] * copies)
    ]
    write_source(tmp_path, "audio_features", rows)
    evaluate_model(styles.sound_clusters, spark, str(tmp_path))


def test_popularity_regression_beats_mean_baseline(spark, medium_dir):
    assert evaluate_model(popularity.popularity_regression, spark, medium_dir) <= 0.9


def test_held_out_popularity_does_not_leak_into_training(spark, small_dir):
    tracks, features = read_tracks_and_features(spark, small_dir)
    perturbed_df = tracks.withColumn(
        "popularity", F.col("popularity") * F.when(is_held_out(), 9).otherwise(1)
    )
    predictions = [
        popularity.predict_popularity(df, features) for df in (tracks, perturbed_df)
    ]
    assert_same_scores(*(df.select("track_id", "predicted") for df in predictions))


def test_feature_imputation_beats_mean_baseline(spark, medium_dir):
    assert (
        evaluate_model(missing_features.missing_feature_estimates, spark, medium_dir)
        <= 0.85
    )


def test_held_out_features_do_not_leak_into_training(spark, small_dir):
    tracks, features = read_tracks_and_features(spark, small_dir)
    perturbed_df = features.withColumn(
        "danceability", F.when(is_held_out(), 1.0).otherwise(F.col("danceability"))
    )
    estimates = [
        missing_features.estimate_features(tracks, df)
        for df in (features, perturbed_df)
    ]
    assert_same_scores(*(df.select("track_id", "est_danceability") for df in estimates))


def test_predictions_are_null_without_training_data(spark):
    tracks = frame(
        spark, "top_tracks", [track("t1", T1, popularity=5), track("t2", T2)]
    )
    feature_row = dict.fromkeys(NUMERIC_FEATURES, 0.5) | {
        "track_id": "t1",
        "duration_ms": 1,
    }
    features = frame(spark, "audio_features", [feature_row])
    assert_rows(
        popularity.predict_popularity(tracks, features), [("t1", True, 5.0, None)]
    )
    assert_rows(dropout.predict_dropouts(tracks), [(1, T1, "t1", 1, True, None)])
    assert_rows(
        missing_features.estimate_features(tracks, features),
        [("t1", True, 0.5, None, None, None), ("t2", False, None, None, None, None)],
    )


def test_dropout_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    auc, bias = evaluate_model(dropout.list_dropout_prediction, spark, medium_dir)
    assert auc >= 0.8 and bias <= 0.05


def test_future_lists_do_not_leak_into_dropout_probabilities(spark, small_dir):
    tracks = identified(read_source(spark, small_dir, "top_tracks"))
    is_after_cutoff = F.col("loaded_at") > lookback_cutoff(tracks, 7)
    perturbed_df = tracks.withColumn(
        "track_id", F.when(is_after_cutoff, "other").otherwise(F.col("track_id"))
    )
    assert_same_scores(
        *(
            dropout.predict_dropouts(df).filter(~is_after_cutoff).drop("dropped")
            for df in (tracks, perturbed_df)
        )
    )


def test_recommendations_beat_chart_baseline(spark, large_dir):
    hits, chart_hits = evaluate_model(
        recommendations.track_recommendations, spark, large_dir
    )
    assert hits > 2 * chart_hits


def test_rows_after_cutoff_do_not_leak_into_recommendations(spark, small_dir):
    tracks = identified(read_source(spark, small_dir, "top_tracks"))
    is_after_cutoff = F.col("loaded_at") > lookback_cutoff(tracks, 14)
    perturbed_df = tracks.withColumn(
        "track_id", F.when(is_after_cutoff, "other").otherwise(F.col("track_id"))
    )
    results = [recommendations.recommend(df) for df in (tracks, perturbed_df)]
    assert_same_scores(*(df.drop("hit") for df in results))


@pytest.mark.usefixtures("without_broadcast")
def test_candidate_pruning_matches_brute_force_scoring(spark):
    rng = Random(0)
    catalog = [f"t{i}" for i in range(60)]
    # One listener has listed every track and another nearly all; the last three form singleton communities.
    sizes = [60, 58, *(rng.randint(1, 12) for _ in range(15)), 1, 20, 59]
    seen_tracks = {
        listener: set(rng.sample(catalog, size)) for listener, size in enumerate(sizes)
    }
    community = {
        listener: listener % 3 if listener < 17 else listener
        for listener in seen_tracks
    }
    interactions = [
        (listener, track_id)
        for listener in seen_tracks
        for track_id in seen_tracks[listener]
    ]
    members = [
        (listener, len(seen_tracks[listener]), community[listener])
        for listener in seen_tracks
    ]
    result_df = recommendations.rank_unseen_tracks(
        spark.createDataFrame(interactions, "listener_id long, track_id string"),
        spark.createDataFrame(members, "listener_id long, links long, community long"),
        k=4,
        tile_rows=7,
    )

    def score(listener, track_id):
        peers = [
            other for other in seen_tracks if community[other] == community[listener]
        ]
        global_share = sum(track_id in tracks for tracks in seen_tracks.values()) / len(
            seen_tracks
        )
        return (sum(track_id in seen_tracks[peer] for peer in peers) + global_share) / (
            len(peers) + 1
        )

    expected = []
    for listener in seen_tracks:
        ranked = sorted(
            (-score(listener, track_id), track_id)
            for track_id in catalog
            if track_id not in seen_tracks[listener]
        )
        expected += [
            (listener, track_id, -neg_score, rank)
            for rank, (neg_score, track_id) in enumerate(ranked[:4], 1)
        ]
    assert_rows(result_df, expected)


def test_communities_have_high_modularity(spark, medium_dir):
    assert evaluate_model(communities.taste_communities, spark, medium_dir) >= 0.45


def test_recovers_planted_communities_despite_globally_popular_tracks(spark):
    rng = Random(0)
    rows = [
        track(track_id, listener_id=community * 100 + member)
        for community in range(4)
        for member in range(12)
        for track_id in [
            "hit 1",
            "hit 2",
            "hit 3",
            *(f"{community} {i}" for i in rng.sample(range(14), 9)),
        ]
    ]
    result_df = communities.find_communities(
        frame(spark, "top_tracks", rows + [track("own", listener_id=999)])
    )
    expected = [
        (community * 100 + member, community * 100)
        for community in range(4)
        for member in range(12)
    ]
    assert_rows(
        result_df.filter("kind = 'listener'").select("listener_id", "community"),
        [*expected, (999, 999)],
    )


def test_label_propagation_converges_or_raises_at_max_steps(spark):
    rng = Random(0)
    pairs = {
        (listener, f"t{(listener + rng.randint(0, 80)) % 1200}")
        for listener in range(1200)
        for _ in range(8)
    }
    interactions = materialize(
        spark.createDataFrame(sorted(pairs), "listener_id long, track_id string")
    )
    with pytest.raises(communities.ConvergenceError):
        communities.assign_listener_communities(interactions, max_steps=8)
    assert (
        communities.assign_listener_communities(interactions)
        .select("community")
        .distinct()
        .count()
        < 120
    )
