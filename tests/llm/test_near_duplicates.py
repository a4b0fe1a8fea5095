"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import rows_of
from tests.llm.corpus import words
from tracklake.llm.tables import read_table
from tracklake.llm.weighted_minhash import weighted_samples


def shingles(text):
    tokens = text.lower().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def compute_expected_clusters(rows):
    counts = {text or "": shingles(text or "") for _, text in rows}
    doc_freq = Counter(shingle for count in counts.values() for shingle in count)
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + num_docs))
        for shingle, num_docs in doc_freq.items()
    }
    total_weights = {
        text: sum(tf * idf[shingle] for shingle, tf in count.items())
        for text, count in counts.items()
    }
    clusters = {text: {text} for text in counts}
    for a, b in combinations(counts, 2):
        shared_shingles = counts[a].keys() & counts[b]
        overlap_weight = sum(
            min(counts[a][shingle], counts[b][shingle]) * idf[shingle]
            for shingle in shared_shingles
        )
        overlap_count = sum(
            min(counts[a][shingle], counts[b][shingle]) for shingle in shared_shingles
        )
        is_similar_by_count = 5 * overlap_count >= 4 * (
            counts[a].total() + counts[b].total() - overlap_count
        )
        if is_similar_by_count or overlap_weight >= 0.8 * (
            total_weights[a] + total_weights[b] - overlap_weight
        ):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**63, 600).astype(np.uint64)
    weights_a, weights_b = rng.lognormal(0, 1, (2, 600))
    matches = weighted_samples(features, weights_a, 4000) == weighted_samples(
        features[::-1], weights_b[::-1], 4000
    )
    assert matches.mean() == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.03,
    )
