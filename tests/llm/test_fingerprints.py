"""Test document fingerprints against a set-based reference implementation."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import (
    documents,
    replace_random_words,
    with_clashing_columns,
    words,
)
from tracklake.llm import fingerprints
from tracklake.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tracklake.llm.texts import hash_strings


@pytest.mark.parametrize("broadcast_limit", [0, fingerprints.MAX_BROADCAST_TERMS])
@pytest.mark.usefixtures("without_broadcast")
def test_similarity_equals_fraction_of_matching_term_subsets(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", broadcast_limit)
    rng = Random(0)
    originals = [words(rng, 200) for _ in range(30)]
    texts = [
        text
        for original in originals
        for text in (original, original[::-1], original[:150] + words(rng, 50))
    ]
    docs = documents(
        spark, [(doc_id, ", ".join(text).title()) for doc_id, text in enumerate(texts)]
    )
    lexicon = build_lexicon(docs, min_idf=2.0, max_idf=4.0)

    doc_freq = Counter(word for text in texts for word in set(text))
    band_words = [
        word
        for word, count in doc_freq.items()
        if 2.0 <= math.log(len(texts) / count) <= 4.0
    ]
    codes = dict(rows_of(lexicon))
    assert codes.keys() == set(hash_strings(band_words))
    subset_by_word = {
        word: codes[term] >> 25
        for word, term in zip(band_words, hash_strings(band_words))
    }

    def get_subsets(text):
        subsets = defaultdict(set)
        for word in subset_by_word.keys() & text:
            subsets[0].add(word)
            subsets[subset_by_word[word]].add(word)
        return subsets

    expected = [
        sum(a[key] == b.get(key) for key in a) / len(a.keys() | b)
        for a, b in pairwise(map(get_subsets, texts))
    ]
    doc_fingerprints = [
        fingerprint
        for _, fingerprint in sorted(rows_of(fingerprint_documents(docs, lexicon)))
    ]
    pairs = [(i, *pair) for i, pair in enumerate(pairwise(doc_fingerprints))]
    pairs_df = spark.createDataFrame(pairs, "n int, a string, b string")
    assert_rows(
        pairs_df.select("n", fingerprint_similarity("a", "b")), enumerate(expected)
    )
    assert set(expected[::3]) == {1.0} and min(expected[1::3]) > max(expected[2::3])


def compute_similarity_to_first(spark, texts):
    df = fingerprint_documents(documents(spark, enumerate(texts)))
    first = F.lit(df.filter("doc_id = 0").first().fingerprint)
    return [
        score
        for _, score in sorted(
            rows_of(df.select("doc_id", fingerprint_similarity("fingerprint", first)))
        )
    ]


def test_exact_duplicates_do_not_change_lexicon(spark):
    texts = [" ".join(words(Random(seed), 50)) for seed in range(40)]
    expected, actual = (
        build_lexicon(documents(spark, enumerate(rows)))
        for rows in (texts, texts + texts[:1] * 20)
    )
    assert_rows(actual, rows_of(expected))


@pytest.mark.parametrize("edits", [0, 1], ids=["exact", "near"])
def test_heavily_duplicated_text_matches_its_near_duplicates(spark, edits):
    # The texts and their perturbed copies are synthetic.
    rng = Random(0)
    original = words(rng, 120)
    unrelated = [words(rng, 120) for _ in range(120)]
    duplicates = [replace_random_words(rng, original, edits) for _ in range(56)]
    spliced = original[:80] + unrelated[0][:40]
    texts = [
        " ".join(text)
        for text in (
            original,
            spliced,
            replace_random_words(rng, original, 1),
            *duplicates,
            *unrelated,
        )
    ]
    _, spliced_score, *scores, reformatted_score = compute_similarity_to_first(
        spark, [*texts, "  ".join(original).upper()]
    )
    assert reformatted_score == 1 and min(scores[: -len(unrelated)]) > 0.8
    assert spliced_score > 0.1 > max(scores[-len(unrelated) :])


def test_near_duplicates_stay_similar_when_only_one_uses_secondary_band(spark):
    rare, common = ([f"{prefix}{i}" for i in range(40)] for prefix in ("own", "common"))
    texts = [
        rare + common,
        rare[1:] + common,
        *([f"other{i}", *common] for i in range(30)),
    ]
    assert 0.4 < compute_similarity_to_first(spark, map(" ".join, texts))[1] < 1


def test_detects_near_duplicates_when_corpus_is_too_small_for_lexicon(spark):
    assert compute_similarity_to_first(
        spark, ["one small text", "One  small TEXT!", "something else"]
    ) == [1, 1, 0]


def test_fingerprints_edge_case_rows(spark):
    long_text = words(Random(0), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (None, "the rare"),
        (4, "The RARE!"),
        (4, "The RARE!"),
    ]
    rows += [
        (5, " ".join(long_text)),
        (6, " ".join(long_text[:-1] + replace_random_words(Random(0), ["x"], 1))),
    ]
    rows += [(doc_id, "the") for doc_id in range(10, 40)]
    result = fingerprint_documents(with_clashing_columns(documents(spark, rows)))
    actual = dict(rows_of(result))
    assert (
        result.count() == len(rows)
        and actual[1] == actual[2]
        and actual[None] == actual[4]
    )
    assert len({actual[doc_id] for doc_id in (1, 3, 4, 5, 6, 10)}) == 6
    assert 2 <= len(set(actual[5].split()) - set(actual[6].split())) <= 3


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
