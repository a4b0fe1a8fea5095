"""Test LSH nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import with_clashing_columns
from tracklake.llm import queries
from tracklake.llm.neighbours import LshConfig, ShardIndex, find_nearest_neighbours
from tracklake.llm.tables import read_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors, query_ids, k):
    """Validate neighbour counts, ordering and scores, then return recall@k."""
    rows, hits = sorted(rows_of(result)), 0
    assert [row[:2] for row in rows] == [
        (query, rank) for query in query_ids for rank in range(1, k + 1)
    ]
    for i, query in enumerate(query_ids):
        _, _, ids, scores = zip(*rows[i * k : (i + 1) * k])
        exact_scores = vectors @ vectors[query]
        exact_scores[query] = -np.inf
        assert (
            scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
            and len(set(ids)) == k
        )
        assert sorted(zip(np.negative(scores), ids)) == list(
            zip(np.negative(scores), ids)
        )
        hits += np.sum(exact_scores[list(ids)] >= np.sort(exact_scores)[-k] - 1e-12)
    return hits / len(rows)


@pytest.mark.parametrize("length_spread", [0.0, 1.0])
def test_recall_across_shards_with_many_duplicate_vectors(spark, length_spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, length_spread, (3000, 1))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    result = find_nearest_neighbours(
        df.filter("vec_id % 50 = 0"), df, k=10, shard_rows=1000
    )
    assert compute_recall(result, vectors, range(0, 3000, 50), 10) >= 0.9


def test_search_compares_few_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (10_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ShardIndex(np.arange(10_000), vectors, 10, LshConfig())
    results = {
        query: index.search(query, vectors[query]) for query in range(0, 10_000, 200)
    }
    expected = {
        query: np.argsort(-(vectors @ vectors[query]))[1:11] for query in results
    }
    assert (
        np.mean(
            [
                np.isin(expected[query], result["vec_ids"])
                for query, result in results.items()
            ]
        )
        >= 0.9
    )
    assert np.mean([result["compared"] for result in results.values()]) < 500


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        EMBEDDINGS_SCHEMA,
    )
    df = with_clashing_columns(df)
    result = find_nearest_neighbours(
        df.filter("vec_id NOT IN (1, 2, 3) OR vec_id IS NULL"), df
    )
    assert_rows(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])
    assert (
        find_nearest_neighbours(df, df.limit(0)).collect()
        == find_nearest_neighbours(df.limit(0), df).collect()
        == []
    )


def test_recall_on_full_table(spark, large_dir):
    vectors = np.array(
        [
            vector
            for _, vector, _ in sorted(
                rows_of(read_table(spark, large_dir, "embeddings"))
            )
        ]
    )
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, large_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )
