"""Tests that the toxicity models are valid distributions and classify held-out texts. Toxic terms are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import documents, with_clashing_columns, words
from tracklake.llm import queries, toxicity
from tracklake.llm.calibration import calibrate, logistic
from tracklake.llm.sampling import in_fold
from tracklake.llm.tables import read_table
from tracklake.llm.texts import hash_strings

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id):
    """Generate a text. Every fifth one is toxic, with two words starting with ``zorg`` and the bigram ``aa bb``."""
    rng = Random(doc_id)
    marker_terms = (
        [f"zorg{suffix}" for suffix in words(rng, 2)] + ["aa bb"]
        if doc_id % 5 == 0
        else ["bb aa"]
    )
    neutral_words = words(rng, 60, "cdef")
    return " ".join(neutral_words[:30] + marker_terms + neutral_words[30:])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_text(doc_id)) for doc_id in (*range(300), 1)] + [
        (None, "x"),
        (900, None),
        (901, "y"),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (900, 1),
        (901, None),
    ]
    tables = documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    return toxicity.train_toxicity_model(*map(with_clashing_columns, tables))


def test_conditional_probabilities_sum_to_one_for_both_models(model):
    word_ids = np.arange(len(model.words) + 1)
    for previous_id in (*word_ids[::40], word_ids[-1], *model.backoff.argmin(axis=0)):
        probabilities = model.probabilities(
            np.full_like(word_ids, previous_id), word_ids
        )
        assert (
            probabilities.sum(axis=0) == pytest.approx([1, 1])
            and probabilities.min() > 0
        )


def test_learns_toxic_bigram_of_benign_words_and_keeps_rare_words_neutral(model):
    first_id, second_id = np.searchsorted(model.words, hash_strings(["aa ", "bb "]))
    ((clean_prob, toxic_prob),) = model.probabilities(
        np.array([first_id]), np.array([second_id])
    )
    assert toxic_prob > 20 * clean_prob
    assert (
        np.median(np.abs(np.log(model.continuation[:, 1] / model.continuation[:, 0])))
        < 0.05
    )


def test_generalizes_to_unseen_texts_and_inflections(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000, 1100)])
    )
    assert_rows(
        toxicity.drop_toxic(docs, model), rows_of(docs.filter("doc_id % 5 != 0"))
    )


def test_scores_edge_case_texts(spark, model):
    clean_then_toxic = f"{make_text(1)} " * 5000 + "zorgish " * 100_000
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            *[(None, make_text(5))] * 2,
            (4, clean_then_toxic),
        ],
    )
    scores = toxicity.score_toxicity(with_clashing_columns(docs), model).select(
        "doc_id", F.round("toxicity", 1)
    )
    assert_rows(
        scores, [(1, 0.0), (2, 0.0), (3, 0.0), (None, 1.0), (None, 1.0), (4, 1.0)]
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "one text"), (2, "another text")])
    prior_only_model = toxicity.train_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert_rows(
        toxicity.score_toxicity(docs, prior_only_model).select("toxicity"),
        [(score,), (score,)],
    )


def count_learned_words(spark, texts, word_groups, **options):
    """Train on ``texts`` (word lists, all labelled non-toxic) and count the in-vocabulary words in each group."""
    labels = spark.createDataFrame(
        [(doc_id, 0) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    trained_model = toxicity.train_toxicity_model(
        documents(spark, enumerate(map(" ".join, texts))), labels, **options
    )
    return [
        np.isin(hash_strings(f"{word} " for word in group), trained_model.words).sum()
        for group in word_groups
    ]


def test_training_keeps_distinct_texts_that_share_a_passage(spark):
    rng = Random(0)
    markers = [f"own{index}" for index in range(60)]
    passage = words(rng, 40)
    assert count_learned_words(
        spark, [[word, *words(rng, 40), *passage] for word in markers], [markers]
    ) == [len(markers)]


def test_exact_and_near_duplicates_do_not_exhaust_sample_budget(spark):
    rng = Random(0)
    markers = [f"own{index}" for index in range(40)]
    edits = [f"edit{index}" for index in range(200)]
    duplicate = words(rng, 100)
    template = words(rng, 100)
    texts = (
        [[word, *words(rng, 100)] for word in markers]
        + [duplicate] * 200
        + [[*template, word] for word in edits]
    )
    assert count_learned_words(
        spark, texts, [markers, edits], max_characters=50_000
    ) == [len(markers), 1]


def test_calibration_is_robust_to_single_outlier():
    rng = np.random.default_rng(0)
    labels = np.array([0] * 1000 + [1] * 200 + [0])
    values = rng.normal(labels[:-1], 0.1)
    slope, intercept = calibrate(np.append(values, 5000), labels, np.bincount(labels))
    assert (slope, intercept) == pytest.approx(
        calibrate(np.append(values, 2), labels, np.bincount(labels))
    )
    assert (
        (logistic(values * slope + intercept) >= toxicity.THRESHOLD) == labels[:-1]
    ).all()


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = read_table(spark, medium_dir, "labels")
    flipped_label = F.when(in_fold("doc_id", 3, 1), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, medium_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = queries.toxicity_scores(spark, medium_dir)
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), rows_of(scores))
    confusion = Counter(
        rows_of(
            scores.filter("held_out")
            .join(labels, "doc_id")
            .select("toxic", "predicted")
        )
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )
