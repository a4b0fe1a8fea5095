"""Test language identification against a reference implementation and on held-out documents."""

import math
from collections import Counter
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import documents, with_clashing_columns, words
from tracklake.llm import queries
from tracklake.llm.language import (
    LONGEST_NGRAM,
    identify_language,
    train_language_model,
)
from tracklake.llm.sampling import bounded_sample
from tracklake.llm.tables import read_table

TRAINING_WORDS = {
    "aa": words(Random(1), 300, "abcdé"),
    "bb": words(Random(2), 100, "cdxyß"),
    "cc": words(Random(3), 50, "日本語"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ", ".join(text).title(), lang)
        for lang, text in TRAINING_WORDS.items()
        if lang != "bb"
    ]
    rows += [
        (None, " ".join(TRAINING_WORDS["bb"]), "bb"),
        (2, "qqq", None),
        (3, None, "dd"),
    ]
    return train_language_model(with_clashing_columns(documents(spark, rows)))


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def compute_expected_gains(word):
    for order in (0, *range(LONGEST_NGRAM, 0, -1)):
        counts = [
            Counter(ngram for token in text for ngram in features(token, order))
            for text in TRAINING_WORDS.values()
        ]
        unseen_prob = 0.5 / max(count.total() for count in counts)
        if known_ngrams := [
            ngram
            for ngram in features(word, order)
            if any(ngram in count for count in counts)
        ]:
            probs = [
                [count[ngram] / count.total() or unseen_prob for ngram in known_ngrams]
                for count in counts
            ]
            return [
                mean(math.log(prob / unseen_prob) for prob in lang_probs)
                for lang_probs in probs
            ]
    return [0.0] * len(TRAINING_WORDS)


def test_scores_match_reference_for_known_words_and_all_backoff_levels(model):
    test_words = [
        *TRAINING_WORDS["aa"][:5],
        *words(Random(4), 40, "abcdéxyß日q"),
        "qqq",
        "q日q",
    ]
    assert model.languages == list(TRAINING_WORDS)
    assert model.word_gains(np.array(test_words, object)) == pytest.approx(
        np.array([compute_expected_gains(word) for word in test_words])
    )


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 !? ́",
        "qqq",
        "XYXYXYXY",
        "XYXYXYXY",
        "語語語本日本本 " * 200_000,
    ]
    result = identify_language(
        with_clashing_columns(documents(spark, enumerate(texts))), model
    )
    assert_rows(
        result.select("doc_id", "language.code"),
        enumerate(["und", "und", "und", "aa", "bb", "bb", "cc"]),
    )
    assert_rows(
        result.filter("doc_id < 4").select("language.score"),
        [(0.0,), (0.0,), (0.0,), (1 / 3,)],
    )


def test_language_is_undetermined_without_training_data(spark):
    untrained = train_language_model(documents(spark, []))
    assert_rows(
        identify_language(documents(spark, [(1, "word")]), untrained).select(
            "language.*"
        ),
        [("und", 0.0)],
    )
    assert identify_language(documents(spark, []), untrained).collect() == []


def test_bounded_sample_respects_limit_and_keeps_entire_minority_class(spark):
    columns = {
        "label": F.when(F.col("id") < 10, "small").otherwise("large"),
        "characters": F.lit(200),
    }
    df = spark.range(20_000).withColumns(columns | {"draw": F.xxhash64("id")})
    sample = bounded_sample(df, 200_000)
    class_counts = dict(sample.groupBy("label").count().collect())
    assert class_counts["small"] == 10 and 450 <= class_counts["large"] <= 500
    assert_rows(bounded_sample(df.repartition(3), 200_000), rows_of(sample))


def test_accuracy_on_held_out_documents(spark, medium_dir):
    result = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    held_out = (
        result.filter("held_out")
        .select(F.col("lang") == F.col("lang_pred"), "score")
        .collect()
    )
    assert (
        len(held_out) > 200 and mean(is_correct for is_correct, _ in held_out) >= 0.99
    )
    assert all(0 <= score <= 1 for _, score in held_out)
