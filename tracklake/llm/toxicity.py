"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Independently estimated models differ by chance on every rare n-gram, and that noise overwhelms the few
informative n-grams. Each class's counts are therefore shrunk towards the pooled counts, unless an n-gram's
document frequencies show that it is associated with one class. Words that start with a toxic stem share that
stem's counts, which covers rare and unseen inflections. A text's score is the calibrated difference between
its mean per-word log-likelihoods under the two models.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    lengths_to_offsets,
    find_run_starts,
    mix64,
)
from tracklake.llm.calibration import calibrate, logistic
from tracklake.llm.sampling import bounded_sample
from tracklake.llm.texts import (
    TokenizedWords,
    count_words,
    hash_strings,
    map_slices,
    map_texts,
    split_words,
    sanitize_text,
)
from tracklake.operators.columns import with_column_once
from tracklake.operators.joins import fits_broadcast, lookup_join, repartition_by_keys
from tracklake.sources.scratch import cached, materialize

THRESHOLD = 0.7
MAX_TRAINING_CHARACTERS = 32_000_000
DISCOUNT = 0.75
# Prior odds that an n-gram is more frequent in one class than in the other.
PRIOR_ODDS = 1e-4
# A stem is a word prefix of one of these lengths that is at least STEM_RATIO times as frequent in toxic text.
STEM_LENGTHS = range(3, 9)
STEM_RATIO = 8
# Two texts are near-duplicates if at least MIN_MATCHING_HASHES of their MinHash values over word shingles match.
SHINGLE_WORDS = 5
MIN_HASHES = 32
MIN_MATCHING_HASHES = 22

_BANDS = 4
_WORD_CHARACTERS = r"\pL\pM\pN"
# Sentinels for the previous word's hash: the start of a text, and a wildcard for unigram counts.
_START, _ANY = 0, 1
_CLASSES = (0, 1)
_COUNT_COLUMNS = ("count_0", "count_1")
_DOCUMENT_COUNT_COLUMNS = ("documents_0", "documents_1")


class ToxicityModel(NamedTuple):
    """Bigram models for both classes. In each probability table, column 0 is non-toxic and column 1 is toxic.

    ``stems`` is sorted by descending evidence. The id of a word or stem is its index in the sorted hash array
    ``words``, and ``len(words)`` is the out-of-vocabulary id. A bigram's id is
    ``previous * (len(words) + 1) + word``. The last row of ``direct`` is zero, for unseen bigrams.
    """

    stems: pa.Array
    words: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    direct: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(
        self, previous_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the per-class probability of each word given the previous word."""
        bigram_indices = find_sorted(
            self.bigrams, previous_ids * (len(self.words) + 1) + word_ids
        )
        return (
            self.direct[bigram_indices]
            + self.backoff[previous_ids] * self.continuation[word_ids]
        )

    def log_ratios(self, texts: pa.Array) -> pa.Array:
        """Return each text's mean per-word log-likelihood ratio (toxic to non-toxic), or null if it has no words."""
        words = split_words(texts, _WORD_CHARACTERS)
        word_ids = find_sorted(
            self.words, _hash_vocabulary_with_start_token(words, self.stems)
        )
        class_probs = self.probabilities(
            word_ids[_previous_codes(words)], word_ids[words.codes]
        )
        lengths = np.bincount(words.rows, minlength=len(texts))
        totals = np.bincount(
            words.rows, np.log(class_probs[:, 1] / class_probs[:, 0]), len(texts)
        )
        return pa.array(totals / np.maximum(lengths, 1), mask=lengths == 0)


def _hash_vocabulary_with_start_token(
    words: TokenizedWords, stems: pa.Array
) -> np.ndarray:
    """Hash each vocabulary word, or its highest-ranked stem if it has one, and append the start token."""
    terminated_words = pc.binary_join_element_wise(
        pa.array(words.vocabulary, pa.string()), "", " "
    )
    stem_ranks = (
        pc.index_in(pc.utf8_slice_codeunits(terminated_words, 0, length), stems)
        for length in STEM_LENGTHS
    )
    tokens = pc.coalesce(stems.take(pc.min_element_wise(*stem_ranks)), terminated_words)
    return np.append(hash_strings(tokens.to_numpy(zero_copy_only=False)), _START)


def _previous_codes(words: TokenizedWords) -> np.ndarray:
    previous = np.roll(words.codes, 1).astype(np.int64)
    previous[find_run_starts(words.rows)] = len(words.vocabulary)
    return previous


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], stems: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield per-class occurrence and document counts for each unigram and bigram, pre-aggregated per batch."""
    for batch in batches:
        words = split_words(batch["text"], _WORD_CHARACTERS)
        hashes = np.append(_hash_vocabulary_with_start_token(words, stems), _ANY)
        for previous in (_previous_codes(words), np.int64(len(hashes) - 1)):
            ngrams = previous * len(hashes) + words.codes
            order = np.argsort(ngrams, kind="stable")
            ngrams, rows = ngrams[order], words.rows[order]
            starts = find_run_starts(ngrams)
            first_in_text = np.zeros(len(rows), np.int64)
            first_in_text[find_run_starts(ngrams, rows)] = 1
            columns = dict(
                zip(
                    ("previous", "word"),
                    hashes[list(np.divmod(ngrams[starts], len(hashes)))],
                )
            )
            in_class = [
                (batch["label"].to_numpy()[rows] == label).astype(np.int64)
                for label in _CLASSES
            ]
            for name, values in zip(
                (*_COUNT_COLUMNS, *_DOCUMENT_COUNT_COLUMNS),
                (*in_class, *(first_in_text * in_class)),
            ):
                columns[name] = np.add.reduceat(values, starts)
            yield pa.record_batch(columns)


def _class_association_log_odds(class_priors: list[float]) -> Column:
    """Compute the log odds that an n-gram is associated with a class, from its document counts and the class priors."""
    total = sum(map(F.col, _DOCUMENT_COUNT_COLUMNS))
    terms = [
        F.col(name) * F.log(F.try_divide(name, total * prior))
        for name, prior in zip(_DOCUMENT_COUNT_COLUMNS, class_priors)
    ]
    log_likelihood_ratio = sum(F.coalesce(term, F.lit(0)) for term in terms)
    return (math.log(PRIOR_ODDS) + log_likelihood_ratio - F.log1p(total)).alias(
        "evidence"
    )


def _find_toxic_stems(sample: DataFrame, class_priors: list[float]) -> pa.Array:
    """Return word prefixes that indicate toxic text, strongest evidence first. A trailing space marks a whole word."""
    prefixes = F.array(
        *(
            F.substring(F.concat("word", F.lit(" ")), 1, length)
            for length in STEM_LENGTHS
        )
    )
    class_counts = [
        F.sum(F.when(F.col("label") == label, F.col("texts")).otherwise(0))
        for label in _CLASSES
    ]
    non_toxic_rate, toxic_rate = (
        F.col(name) / prior
        for name, prior in zip(_DOCUMENT_COUNT_COLUMNS, class_priors)
    )
    stems = (
        count_words(sample, _WORD_CHARACTERS)
        .withColumn("stem", F.explode(F.array_distinct(prefixes)))
        .groupBy("stem")
        .agg(
            *(
                total.alias(name)
                for name, total in zip(_DOCUMENT_COUNT_COLUMNS, class_counts)
            )
        )
        .filter(toxic_rate >= STEM_RATIO * non_toxic_rate)
        .select("stem", _class_association_log_odds(class_priors))
        .filter("evidence > 0")
    )
    return (
        stems.toArrow()
        .sort_by([("evidence", "descending"), ("stem", "descending")])["stem"]
        .combine_chunks()
    )


def _collect_counts(
    sample: DataFrame, stems: pa.Array, class_priors: list[float]
) -> tuple[pa.Table, pa.Table]:
    """Collect counts for all words and for bigrams seen in multiple documents. Other bigrams only affect backoff."""
    measures = (*_COUNT_COLUMNS, *_DOCUMENT_COUNT_COLUMNS)
    schema = ", ".join(f"{name} long" for name in ("previous", "word", *measures))
    partial_counts = map_slices(sample, partial(_count_ngrams, stems=stems), schema)
    with cached(
        partial_counts.groupBy("previous", "word").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    ) as counts:
        bigrams = counts.filter(F.col("previous") != _ANY)
        in_multiple_docs = sum(map(F.col, _DOCUMENT_COUNT_COLUMNS)) > 1
        contexts = {
            f"contexts_{label}": F.sign(_COUNT_COLUMNS[label]) for label in _CLASSES
        } | {"contexts": F.lit(1.0)}
        rare_count = F.when(in_multiple_docs, 0).otherwise(
            sum(map(F.col, _COUNT_COLUMNS))
        )
        word_stats = (
            counts.filter(F.col("previous") == _ANY)
            .select("word", *_DOCUMENT_COUNT_COLUMNS)
            .unionByName(
                bigrams.withColumns(contexts).select("word", *contexts),
                allowMissingColumns=True,
            )
            .unionByName(
                bigrams.select(
                    F.col("previous").alias("word"), rare_count.alias("rare")
                ),
                allowMissingColumns=True,
            )
            .fillna(0)
        )
        words = word_stats.groupBy("word").agg(
            *(F.sum(name).cast("int").alias(name) for name in word_stats.columns[1:])
        )
        tables = words, bigrams.filter(in_multiple_docs)
        return tuple(
            df.select("*", _class_association_log_odds(class_priors))
            .drop(*_DOCUMENT_COUNT_COLUMNS)
            .toArrow()
            for df in tables
        )


def _to_matrix(table: pa.Table, *columns: str) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(float)


def _shrink_to_pooled_counts(
    per_class: np.ndarray, pooled: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Rescale per-class counts to the pooled total and interpolate with the pooled counts, weighted by evidence."""
    return (
        evidence * per_class * pooled.sum() / np.maximum(per_class.sum(axis=0), 1)
        + (1 - evidence) * pooled
    )


def _estimate_model(
    stems: pa.Array, words: pa.Table, bigrams: pa.Table
) -> ToxicityModel:
    words = words.sort_by("word")
    hashes = words["word"].to_numpy()
    vocab_size = len(words) + 1
    word_evidence = logistic(_to_matrix(words, "evidence"))
    contexts = _shrink_to_pooled_counts(
        _to_matrix(words, "contexts_0", "contexts_1"),
        _to_matrix(words, "contexts"),
        word_evidence,
    )
    continuation = np.vstack(
        [
            np.maximum(contexts - DISCOUNT, 0) / np.maximum(contexts.sum(axis=0), 1),
            [0, 0],
        ]
    )
    continuation += (1 - continuation.sum(axis=0)) / vocab_size

    previous_ids, word_ids = (
        find_sorted(hashes, bigrams[name].to_numpy()) for name in ("previous", "word")
    )
    evidence = np.maximum(
        logistic(_to_matrix(bigrams, "evidence")), word_evidence[word_ids]
    )
    class_counts = _to_matrix(bigrams, *_COUNT_COLUMNS)
    counts = _shrink_to_pooled_counts(
        class_counts, class_counts.sum(axis=1, keepdims=True), evidence
    )
    totals = np.vstack([_to_matrix(words, "rare", "rare"), [0, 0]])
    np.add.at(totals, previous_ids, counts)
    direct = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        totals[previous_ids], DISCOUNT
    )
    backoff = np.ones((vocab_size, 2))
    np.subtract.at(backoff, previous_ids, direct)

    bigram_ids = previous_ids * vocab_size + word_ids
    order = np.argsort(bigram_ids)
    return ToxicityModel(
        stems,
        hashes,
        continuation,
        backoff,
        bigram_ids[order],
        np.vstack([direct[order], [0, 0]]),
    )


def _log_likelihood_ratio(
    df: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    broadcast_model = df.sparkSession.sparkContext.broadcast(tuple(model))
    return map_texts(
        text_column,
        lambda texts: ToxicityModel(*broadcast_model.value).log_ratios(texts),
        "double",
    )


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature. Zero padding between texts ensures that every text has shingles."""
    words = split_words(texts)
    padding = SHINGLE_WORDS - 1
    offsets = lengths_to_offsets(
        np.bincount(words.rows, minlength=len(texts)) + padding
    )
    padded, shingles = np.zeros(offsets[-1] + padding, np.uint64), np.zeros(
        offsets[-1], np.uint64
    )
    positions = np.arange(len(words.rows)) + padding * (words.rows + 1)
    padded[positions] = hash_strings(words.vocabulary).view(np.uint64)[words.codes]
    for shift in range(SHINGLE_WORDS):
        shingles = shingles * GOLDEN_GAMMA + padded[shift : shift + len(shingles)]
    multipliers = mix64(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    signatures = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )
    return pa.FixedSizeListArray.from_arrays(
        signatures.astype(np.int32).ravel(), MIN_HASHES
    ).cast(pa.list_(pa.int32()))


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Keep one row per ``label`` and ``text_hash`` and drop near-duplicates, since duplicates add no evidence.

    Texts that share an LSH band (a pair of ``min_hashes``) are compared with the bucket's text that has the lowest
    ``text_hash``, and are dropped only if at least ``MIN_MATCHING_HASHES`` of their hashes match.
    """
    keys = ["label", "text_hash"]
    distinct = labelled.groupBy(keys).agg(
        *(F.min(name).alias(name) for name in ("doc_id", "characters", "min_hashes"))
    )
    distinct = materialize(distinct)
    bands = (
        F.xxhash64("label", F.slice("min_hashes", 2 * band + 1, 2))
        for band in range(_BANDS)
    )
    banded = distinct.select(
        *keys, "min_hashes", F.explode(F.array(*bands)).alias("band")
    )
    buckets = banded.groupBy("band").agg(
        F.min(F.struct("text_hash", "min_hashes")).alias("leader"), F.count("*")
    )
    buckets = materialize(buckets.toDF("band", "leader", "texts").filter("texts > 1"))
    match_count = F.size(
        F.filter(
            F.zip_with("min_hashes", "leader.min_hashes", F.equal_null),
            lambda equal: equal,
        )
    )
    candidates = lookup_join(banded, buckets, "band").filter(
        "text_hash != leader.text_hash"
    )
    near_duplicates = candidates.filter(match_count >= MIN_MATCHING_HASHES).select(keys)
    return distinct.drop("min_hashes").join(near_duplicates, keys, "left_anti")


def _class_sizes(df: DataFrame) -> np.ndarray:
    return np.array(
        df.select(*(F.count_if(F.col("label") == label) for label in _CLASSES)).first()
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_characters: int = MAX_TRAINING_CHARACTERS,
) -> ToxicityModel:
    """Train a model on the ``(doc_id, text)`` rows whose ``toxic`` value in ``labels`` is 0 or 1.

    Training uses a sample of at most ``max_characters``, half per class, which bounds the broadcast ids and the
    model size. Null ids and labels are ignored, and an id with both labels is treated as toxic. Exact and near
    duplicates are removed within each label before sampling. If either class is missing, every text gets the
    smoothed proportion of toxic labels.
    """
    doc_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(*_CLASSES))
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    # Filter out unlabelled texts early only if the labels can be broadcast, to avoid shuffling the texts.
    candidates = (
        texts.join(F.broadcast(doc_labels), "doc_id", "left_semi")
        if fits_broadcast(doc_labels)
        else texts
    )
    sketch_columns = {
        "characters": F.octet_length("text"),
        "min_hashes": map_texts("text", _minhash_signatures, "array<int>"),
    }
    labelled = materialize(
        lookup_join(
            candidates.withColumns(sketch_columns).drop("text"), doc_labels, "doc_id"
        )
    )
    with cached(
        _deduplicate_texts(labelled).withColumn("draw", F.xxhash64("doc_id"))
    ) as deduplicated:
        sampled_keys = F.broadcast(
            bounded_sample(deduplicated, max_characters).select(
                "doc_id", "text_hash", "label"
            )
        )
        sampled_texts = (
            texts.join(sampled_keys, ["doc_id", "text_hash"])
            .select("label", "text")
            .distinct()
        )
        with cached(repartition_by_keys(sampled_texts, ["text"])) as sample:
            smoothed_sizes = _class_sizes(sample) + 1
            class_priors = (smoothed_sizes / smoothed_sizes.sum()).tolist()
            stems = _find_toxic_stems(sample, class_priors)
            model = _estimate_model(
                stems, *_collect_counts(sample, stems, class_priors)
            )
            scored = sample.select(
                _log_likelihood_ratio(sample, model, "text").alias("ratio"), "label"
            ).toArrow()
    class_sizes = _class_sizes(labelled.select("doc_id", "label").distinct())
    scored = scored.drop_null().sort_by(
        [("ratio", "ascending"), ("label", "ascending")]
    )
    slope, intercept = calibrate(
        scored["ratio"].to_numpy(), scored["label"].to_numpy(), class_sizes
    )
    return model._replace(slope=slope, intercept=intercept)


def _toxicity_probability(
    documents: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    log_odds = (
        _log_likelihood_ratio(documents, model, text_column) * model.slope
        + model.intercept
    )
    return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that a text would be labelled toxic, without a shuffle.

    The score depends only on the text, which is never truncated, so identical texts get the same score. Null texts
    and texts without words score 0. All rows and other columns are kept; an existing ``toxicity`` is replaced.
    """
    return with_column_once(
        documents, "toxicity", _toxicity_probability(documents, model, text_column)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, with their columns unchanged."""
    return documents.filter(_toxicity_probability(documents, model, "text") < threshold)
