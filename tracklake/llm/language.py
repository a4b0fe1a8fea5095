"""Word-based language identification with character n-gram backoff (Jauhiainen et al., VarDial 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its known n-grams, backing off from the longest order to shorter ones until there is a match.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import find_sorted, concat_ranges, find_run_starts
from tracklake.llm.sampling import bounded_sample
from tracklake.llm.texts import (
    count_words,
    hash_strings,
    map_texts,
    split_words,
    sanitize_text,
)
from tracklake.operators.columns import with_column_once
from tracklake.operators.joins import repartition_by_keys

UNDETERMINED = "und"
MAX_TRAINING_CHARACTERS = 24_000_000
LONGEST_NGRAM = 4

_WORD_CHARACTERS = r"\pL\pM"
# Feature names have the form "<order>:<text>". This order is reserved for whole words.
_WORD_ORDER = 0
_PREDICTION_SCHEMA = "struct<code: string, score: double>"


class LanguageModel(NamedTuple):
    """A sparse feature-by-language weight matrix in CSR layout.

    Feature ``i`` has the entries ``offsets[i]:offsets[i + 1]``, one per language it occurs in. An entry's gain is
    its log frequency minus the log frequency assigned to unseen features.
    """

    languages: list[str]
    longest_ngram: int
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def _mean_gains(
        self, names: list[str], word_ids: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its known features, and a mask of words that have any."""
        indices = find_sorted(self.features, hash_strings(names))
        known = indices < len(self.features)
        indices = indices[known]
        word_ids = word_ids[known]
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        gains = np.zeros((num_words, len(self.languages)))
        np.add.at(
            gains,
            (np.repeat(word_ids, lengths), self.entry_languages[entries]),
            self.entry_gains[entries],
        )
        match_counts = np.bincount(word_ids, minlength=num_words)
        return gains / np.maximum(match_counts, 1)[:, None], match_counts > 0

    def word_gains(self, words: np.ndarray) -> np.ndarray:
        """Return a matrix of gains with one row per word and one column per language."""
        word_ids = np.arange(len(words))
        gains, known = self._mean_gains(
            [f"{_WORD_ORDER}:{word}" for word in words], word_ids, len(words)
        )
        oov_ids = word_ids[~known]
        for order in range(self.longest_ngram, 0, -1):
            padded = [f" {word} " if order > 1 else word for word in words[oov_ids]]
            counts = [max(len(word) - order + 1, 0) for word in padded]
            names = [
                f"{order}:{word[i : i + order]}"
                for word, count in zip(padded, counts)
                for i in range(count)
            ]
            ngram_word_ids = np.repeat(np.arange(len(oov_ids)), counts)
            gains[oov_ids], known = self._mean_gains(
                names, ngram_word_ids, len(oov_ids)
            )
            oov_ids = oov_ids[~known]
        return gains

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability among the model's languages."""
        best = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = split_words(texts, _WORD_CHARACTERS)
            gains = self.word_gains(words.vocabulary)
            logits = np.array(
                [
                    np.bincount(words.rows, column[words.codes], len(texts))
                    for column in gains.T
                ]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best = np.where(has_letter, logits.argmax(axis=0), best)
            scores = np.where(
                has_letter, 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0), scores
            )
        codes = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([codes, pa.array(scores)], ["code", "score"])


def _count_features(sample: DataFrame, longest_ngram: int) -> DataFrame:
    """Count feature occurrences per language. N-grams are extracted from distinct words, not the full text."""
    words = repartition_by_keys(count_words(sample, _WORD_CHARACTERS), ["word"])
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngrams = [
        F.regexp_extract_all(
            padded if order > 1 else "word", F.lit(f"(?=(.{{{order}}})).")
        )
        for order in range(1, longest_ngram + 1)
    ]
    return (
        words.select(
            "label",
            "count",
            F.posexplode(F.array(F.array("word"), *ngrams)).alias("order", "parts"),
        )
        .withColumn("part", F.explode("parts"))
        .groupBy(
            F.xxhash64(F.concat_ws(":", "order", "part")).alias("feature"),
            "order",
            "label",
        )
        .agg(F.sum("count").alias("count"))
    )


def train_language_model(
    documents: DataFrame,
    max_characters: int = MAX_TRAINING_CHARACTERS,
    longest_ngram: int = LONGEST_NGRAM,
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``. Rows are not deduplicated.

    Training uses a sample of at most ``max_characters``, split equally across languages. This bounds the size of
    the model, which is collected to the driver and broadcast. With no labelled rows, the model has no languages.
    """
    rows = documents.select(
        F.col("lang").cast("string").alias("label"),
        sanitize_text("text").alias("text"),
        "doc_id",
    )
    hashed = rows.withColumns(
        {"characters": F.octet_length("text"), "draw": F.xxhash64("doc_id", "text")}
    )
    counts = (
        _count_features(bounded_sample(hashed, max_characters), longest_ngram)
        .toArrow()
        .sort_by("feature")
    )

    languages = sorted(counts["label"].unique().to_pylist())
    lang_ids = pc.index_in(counts["label"], pa.array(languages, pa.string())).to_numpy()
    feature, order, count = (
        counts[name].to_numpy() for name in ("feature", "order", "count")
    )
    totals = np.zeros((longest_ngram + 1, len(languages)))
    np.add.at(totals, (order, lang_ids), count)
    # Smoothing: unseen features get the same frequency in every language, half an occurrence in the largest one.
    unseen_freq = 0.5 / totals.max(axis=1, initial=1)
    gains = np.log(count / totals[order, lang_ids] / unseen_freq[order])
    starts = find_run_starts(feature)
    return LanguageModel(
        languages,
        longest_ngram,
        feature[starts],
        np.append(starts, len(feature)),
        lang_ids,
        gains,
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``language``, a struct of the predicted ``code`` and its ``score`` from 0 to 1, without a shuffle.

    Prediction uses only the text, which is never truncated. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties go to the first code in code point order. All rows
    are kept; an existing ``language`` column is replaced and other columns pass through.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(tuple(model))
    prediction = map_texts(
        text_col,
        lambda texts: LanguageModel(*model_bc.value).predict(texts),
        _PREDICTION_SCHEMA,
    )
    return with_column_once(documents, "language", prediction)
