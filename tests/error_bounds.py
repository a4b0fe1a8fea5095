"""Validate the guarantees of approximate queries and trained models against brute-force results.

Each check takes a query result and its source directory. Model checks also return quality metrics.
"""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_rows, rows_of, run_sql
from tracklake.analytics.charts_sql import CREDITS
from tracklake.operators.lists_sql import IDENTIFIED, LISTED
from tracklake.operators.profiles import PROFILE_MEASURES
from tracklake.operators.profiles_sql import PAIRS
from tracklake.schemas import NUMERIC_FEATURES, UNIT_FEATURES

CUTOFF = "(SELECT max(loaded_at) - INTERVAL 14 DAYS FROM identified)"
HELD_OUT = "regexp_matches(track_id, '[0-9]$')"


def check_artist_reach(result: DataFrame, sf_dir: str) -> None:
    exact_sql = f"""
        WITH {CREDITS}
        SELECT artist_name, week_start, count(DISTINCT listener_id) FROM credits WHERE loaded_at IS NOT NULL
        GROUP BY artist_name, ROLLUP (week_start)"""
    expected = {
        (artist, week): count for artist, week, count in run_sql(sf_dir, exact_sql)
    }
    actual = rows_of(result)
    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    errors = [
        (abs(estimate - expected[artist, week]), expected[artist, week])
        for artist, week, estimate in actual
    ]
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error <= max(1, 0.05 * count) for error, count in errors) >= 0.98 * len(
        errors
    )


def check_quantiles(result: DataFrame, sf_dir: str) -> None:
    exact_sql = f"""
        WITH {PAIRS}
        SELECT loaded_at, measure, list(value ORDER BY value) FROM (
            SELECT loaded_at, unnest({list(PROFILE_MEASURES)}) AS measure,
                   unnest([{", ".join(PROFILE_MEASURES)}]) AS value FROM pairs
        ) WHERE isfinite(value) GROUP BY ALL"""
    groups = {
        (loaded_at, measure): np.array(values)
        for loaded_at, measure, values in run_sql(sf_dir, exact_sql)
    }
    actual = defaultdict(list)
    for loaded_at, measure, percentile, estimate, count in rows_of(result):
        values = groups[loaded_at, measure]
        low_rank = np.searchsorted(values, estimate, "left")
        high_rank = np.searchsorted(values, estimate, "right")
        assert count == len(values) and high_rank > low_rank
        assert (
            100 * low_rank <= (percentile + 1) * count
            and 100 * high_rank >= (percentile - 1) * count
        )
        actual[loaded_at, measure].append((percentile, estimate))
    assert actual.keys() == groups.keys()
    for quantiles in actual.values():
        percentiles, estimates = zip(*sorted(quantiles))
        assert percentiles == (5, 25, 50, 75, 95) and list(estimates) == sorted(
            estimates
        )


def check_heavy_tracks(result: DataFrame, sf_dir: str) -> None:
    expected = dict(
        run_sql(
            sf_dir,
            "SELECT track_id, count(*) FROM top_tracks WHERE track_id IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(expected.values())
    actual = rows_of(result)
    reported_ids = {track_id for track_id, *_ in actual}
    assert len(reported_ids) == len(actual)
    assert reported_ids >= {
        track_id for track_id, count in expected.items() if 1000 * count >= total
    }
    for track_id, estimate, total_rows in actual:
        assert total_rows == total and 2000 * expected[track_id] >= total
        assert estimate >= 1 and 2000 * abs(estimate - expected[track_id]) <= total


def check_similar_listeners(result: DataFrame, sf_dir: str) -> None:
    exact_sql = f"""
        WITH {LISTED}, sized AS (SELECT *, count(*) OVER (PARTITION BY listener_id) AS size FROM listed)
        SELECT a.listener_id, b.listener_id, count(*), count(*) / (a.size + b.size - count(*)) AS similarity
        FROM sized a JOIN sized b USING (track_id) WHERE a.listener_id < b.listener_id
        GROUP BY a.listener_id, b.listener_id, a.size, b.size HAVING similarity >= 0.5"""
    expected = set(run_sql(sf_dir, exact_sql))
    actual = rows_of(result)
    missing = expected.difference(actual)
    assert len(actual) == len(set(actual)) and expected.issuperset(actual)
    assert len(missing) <= math.ceil(len(expected) / 10) and all(
        similarity < 1 for *_, similarity in missing
    )


def load_feature_vectors(sf_dir: str) -> dict[str, np.ndarray]:
    avg_exprs = ", ".join(
        f"avg({name}) FILTER ({name} BETWEEN 0 AND 1)" for name in UNIT_FEATURES
    )
    rows = run_sql(
        sf_dir, f"SELECT track_id, {avg_exprs} FROM audio_features GROUP BY track_id"
    )
    return {row[0]: np.array(row[1:]) for row in rows if None not in row}


def check_sound_alikes(result: DataFrame, sf_dir: str) -> None:
    vectors = load_feature_vectors(sf_dir)
    neighbours_by_track = defaultdict(list)
    for track_id, neighbour, rank, distance in rows_of(result):
        assert neighbour != track_id
        assert distance == pytest.approx(
            np.linalg.norm(vectors[track_id] - vectors[neighbour]), abs=1e-9
        )
        neighbours_by_track[track_id].append((distance, neighbour, rank))
    points = np.array(list(vectors.values()))
    k = min(5, len(vectors) - 1)
    hits = 0
    for track_id, neighbours in neighbours_by_track.items():
        assert (
            len({neighbour for _, neighbour, _ in neighbours}) == len(neighbours) <= 5
        )
        assert [rank for *_, rank in sorted(neighbours)] == list(
            range(1, len(neighbours) + 1)
        )
        kth_distance = np.partition(
            np.linalg.norm(points - vectors[track_id], axis=1), k
        )[k]
        hits += sum(distance <= kth_distance + 1e-9 for distance, *_ in neighbours)
    assert hits >= 0.9 * len(vectors) * k


def unexplained_share(result: DataFrame, sf_dir: str) -> float:
    """Validate the audio feature clusters and return the ratio of within-cluster variance to total variance."""
    vectors = load_feature_vectors(sf_dir)
    pdf = result.toPandas()
    assert sorted(pdf.track_id) == sorted(vectors) and pdf.cluster.between(0, 7).all()
    points = np.array([vectors[track_id] for track_id in pdf.track_id])
    centroids = pd.DataFrame(points).groupby(pdf.cluster).mean()
    assigned_dist = np.linalg.norm(
        points - centroids.loc[pdf.cluster].to_numpy(), axis=1
    )
    nearest_dist = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert (
        np.allclose(pdf.distance, assigned_dist)
        and np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    )
    assert (pdf.cluster_size == pdf.cluster.map(pdf.cluster.value_counts())).all()
    assert len(centroids) == 8 or len(np.unique(points, axis=0)) < 100
    return (assigned_dist**2).sum() / max(
        ((points - points.mean(axis=0)) ** 2).sum(), 1e-12
    )


def popularity_error_ratio(result: DataFrame, sf_dir: str) -> float:
    """Validate popularity predictions and return the held-out RMSE relative to a training-mean baseline."""
    has_all_features = " AND ".join(
        f"bool_or(isfinite({name}))" for name in NUMERIC_FEATURES
    )
    expected_sql = f"""
        SELECT track_id, {HELD_OUT}, avg(popularity) FROM top_tracks
        WHERE popularity IS NOT NULL
          AND track_id IN (SELECT track_id FROM audio_features GROUP BY track_id HAVING {has_all_features})
        GROUP BY track_id"""
    assert_rows(result.drop("predicted"), run_sql(sf_dir, expected_sql))
    pdf = result.toPandas()
    assert pdf.predicted.between(0, 100).all()
    test = pdf[pdf.held_out]
    baseline = pdf[~pdf.held_out].popularity.mean()
    return math.sqrt(
        ((test.predicted - test.popularity) ** 2).mean()
        / ((baseline - test.popularity) ** 2).mean()
    )


def estimate_error_ratio(result: DataFrame, sf_dir: str) -> float:
    """Validate feature estimates and return the held-out danceability MAE relative to a held-out-mean baseline."""
    expected_sql = f"""
        SELECT t.track_id, count(f.track_id) > 0, avg(danceability) FILTER (danceability BETWEEN 0 AND 1)
        FROM (SELECT DISTINCT track_id, {HELD_OUT} AS digit FROM top_tracks WHERE track_id IS NOT NULL) t
        LEFT JOIN audio_features f ON t.track_id = f.track_id
        WHERE f.track_id IS NULL OR digit GROUP BY t.track_id"""
    assert_rows(
        result.select("track_id", "held_out", "true_danceability"),
        run_sql(sf_dir, expected_sql),
    )
    pdf = result.toPandas()
    assert (
        pdf.est_danceability.between(0, 1).all() and pdf.est_energy.between(0, 1).all()
    )
    assert pdf.est_tempo.between(0, math.inf, inclusive="left").all()
    y_true = pdf.true_danceability
    return (pdf.est_danceability - y_true).abs().mean() / (
        y_true.mean() - y_true
    ).abs().mean()


def dropout_quality(result: DataFrame, sf_dir: str) -> tuple[float, float]:
    """Validate dropout predictions and return the ROC AUC and the absolute error of the mean predicted probability."""
    expected_sql = f"""
        WITH {IDENTIFIED},
        lists AS (
            SELECT listener_id, loaded_at, lead(loaded_at) OVER (PARTITION BY listener_id ORDER BY loaded_at) AS next
            FROM identified GROUP BY listener_id, loaded_at
        )
        SELECT e.listener_id, e.loaded_at, e.track_id, min(e.list_rank), count(n.track_id) = 0
        FROM identified e JOIN lists l ON l.listener_id = e.listener_id AND l.loaded_at = e.loaded_at
        LEFT JOIN identified n ON n.listener_id = e.listener_id AND n.track_id = e.track_id AND n.loaded_at = next
        WHERE next > {CUTOFF} GROUP BY ALL"""
    assert_rows(result.drop("drop_probability"), run_sql(sf_dir, expected_sql))
    pdf = result.toPandas()
    assert pdf.drop_probability.between(0, 1).all()
    mean_positive_rank = pdf.drop_probability.rank()[pdf.dropped].mean()
    auc = (mean_positive_rank - (pdf.dropped.sum() + 1) / 2) / (~pdf.dropped).sum()
    return auc, abs(pdf.drop_probability.mean() - pdf.dropped.mean())


def recommendation_hits(result: DataFrame, sf_dir: str) -> tuple[int, int]:
    """Validate recommendations and return the hit counts for the model and a most-popular baseline."""
    train, test = defaultdict(set), defaultdict(set)
    pairs_sql = f"WITH {IDENTIFIED} SELECT DISTINCT listener_id, track_id, loaded_at <= {CUTOFF} FROM identified"
    for listener, track_id, is_train in run_sql(sf_dir, pairs_sql):
        (train if is_train else test)[listener].add(track_id)
    listener_counts = Counter(
        track_id for tracks in train.values() for track_id in tracks
    )
    most_popular = sorted(
        listener_counts, key=lambda track_id: (-listener_counts[track_id], track_id)
    )

    recommendations = defaultdict(list)
    for listener, track_id, rank, score, hit in rows_of(result):
        assert track_id in listener_counts and track_id not in train[listener]
        assert math.isfinite(score) and hit == (track_id in test[listener])
        recommendations[listener].append((-score, track_id, rank))
    assert recommendations.keys() <= train.keys()
    hits = baseline_hits = 0
    for listener, tracks in train.items():
        baseline_tracks = [
            track_id
            for track_id in most_popular[: len(tracks) + 10]
            if track_id not in tracks
        ][:10]
        assert [rank for *_, rank in sorted(recommendations[listener])] == list(
            range(1, len(baseline_tracks) + 1)
        )
        hits += len(
            test[listener].intersection(
                track_id for _, track_id, _ in recommendations[listener]
            )
        )
        baseline_hits += len(test[listener].intersection(baseline_tracks))
    return hits, baseline_hits


def modularity(result: DataFrame, sf_dir: str) -> float:
    """Validate community assignments and return the bipartite modularity of the listener-track graph."""
    pairs = run_sql(sf_dir, f"WITH {LISTED} FROM listed")
    rows = result.collect()
    nodes = {
        (row.kind, row.listener_id if row.kind == "listener" else row.track_id): row
        for row in rows
    }
    edges = [
        (("listener", listener), ("track", track_id)) for listener, track_id in pairs
    ]
    intra_edges = [
        edge for edge in edges if nodes[edge[0]].community == nodes[edge[1]].community
    ]
    assert len(nodes) == len(rows)
    assert Counter({node: row.links for node, row in nodes.items()}) == Counter(
        n for edge in edges for n in edge
    )
    assert Counter({node: row.inside_links for node, row in nodes.items()}) == Counter(
        n for e in intra_edges for n in e
    )

    members, weights = defaultdict(list), Counter()
    for (kind, node_id), row in nodes.items():
        weights[kind, row.community] += row.links / len(pairs)
        if kind == "listener":
            members[row.community].append(node_id)
    assert all(
        (row.community, row.community_listeners)
        == (min(m := members[row.community]), len(m))
        for row in rows
    )
    return len(intra_edges) / len(pairs) - sum(
        weights["listener", c] * weights["track", c] for c in members
    )
