"""TF-IDF vectors of word shingles, with exact document frequencies over all distinct texts.

A corpus has about as many distinct shingles as words, so one row per shingle would be many times the corpus size.
Instead, texts are hash-partitioned into chunks and shingle hashes are range-partitioned, both with bounded size. Each
chunk emits one packed row of shingle counts per hash range and receives the global totals back. This avoids skew: a
shingle that occurs in every text costs one entry per chunk, like any other.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    from_blobs,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    to_blobs,
)
from tracklake.llm.texts import hash_strings, map_slices, split_words
from tracklake.operators.joins import repartition_by_keys, task_count

CHUNK_BYTES = 4 << 20
VECTOR_SCHEMA = (
    "text_key binary, features binary, weights binary, weight double, shared_weight double, "
    "counts binary, count double, shared_count double, bands array<long>"
)


class CorpusSize(NamedTuple):
    """The number of distinct texts and their total size in bytes."""

    texts: int
    bytes: int


class _Postings(NamedTuple):
    """Inverted index for one chunk.

    ``shingles`` holds the sorted distinct hashes and ``texts`` their document frequencies within the chunk.
    ``rows`` and ``counts`` hold the row index and term frequency of each posting.
    """

    shingles: np.ndarray
    texts: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def smoothed_idf(doc_freq: np.ndarray | int, num_docs: int) -> np.ndarray:
    """Return the smoothed inverse document frequency. It is at least 1, so shingles in every text still have weight."""
    return 1 + np.log((1 + num_docs) / (1.0 + doc_freq))


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each text as 32-bit word hashes, deduplicating by ``text_key`` within the task."""
    seen_keys = set()
    for batch in batches:
        new_rows_by_key = {
            key: row
            for row, key in enumerate(batch["text_key"].to_pylist())
            if key not in seen_keys
        }
        seen_keys.update(new_rows_by_key)
        batch = batch.take(pa.array(new_rows_by_key.values(), pa.int64()))
        words = split_words(batch["text"])
        hashes = hash_strings(words.vocabulary).astype(np.uint32)[words.codes]
        blobs = to_blobs(
            hashes, lengths_to_offsets(np.bincount(words.rows, minlength=len(batch)))
        )
        yield pa.record_batch({"text_key": batch["text_key"], "words": blobs})


def _build_postings(chunk: pa.Table, shingle_size: int) -> _Postings:
    """Build a chunk's inverted index. A text shorter than ``shingle_size`` words, even if empty, has one shingle."""
    words, offsets = from_blobs(chunk["words"], np.uint32)
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_size + 1, 1)
    padded_offsets = lengths_to_offsets(counts + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = mix64(words + np.uint64(1))
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for pos in range(shingle_size):
        hashes = hashes * GOLDEN_GAMMA + padded[pos : pos + len(hashes)]
    hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])

    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = np.repeat(np.arange(len(chunk)), counts)[order]
    posting_starts = find_run_starts(hashes, rows)
    shingle_starts = find_run_starts(hashes[posting_starts])
    doc_freqs = np.diff(shingle_starts, append=len(posting_starts))
    counts = np.diff(posting_starts, append=len(hashes))
    return _Postings(
        hashes[posting_starts[shingle_starts]], doc_freqs, rows[posting_starts], counts
    )


def _sum_document_frequencies(sent: pa.Table) -> pa.Table:
    shingles, offsets = from_blobs(sent["shingles"], np.uint64)
    _, shingle_indices = np.unique(shingles, return_inverse=True)
    totals = np.bincount(
        shingle_indices, from_blobs(sent["texts"], np.uint32)[0]
    ).astype(np.int64)
    return sent.select(["chunk", "part"]).append_column(
        "texts", to_blobs(totals[shingle_indices], offsets)
    )


def _compute_tfidf_weights(
    chunk: pa.Table,
    totals: pa.Table,
    shingle_size: int,
    num_docs: int,
    min_shared: float,
) -> pa.Table:
    postings = _build_postings(chunk, shingle_size)
    doc_freqs = np.repeat(
        from_blobs(totals.sort_by("part")["texts"], np.int64)[0], postings.texts
    )
    weights = postings.counts * smoothed_idf(doc_freqs, num_docs)
    features = np.repeat(postings.shingles, postings.texts)
    rows = postings.rows
    is_shared = doc_freqs > 1

    total_weights = np.bincount(rows, weights)
    shared_weights = np.bincount(rows, weights * is_shared)
    counts = postings.counts.astype(np.uint32)
    total_counts = np.bincount(rows, counts)
    shared_counts = np.bincount(rows, counts * is_shared)
    is_candidate = (shared_weights >= min_shared * total_weights) | (
        shared_counts >= min_shared * total_counts
    )
    unshared_indices = np.flatnonzero(is_candidate[rows] & ~is_shared)
    representatives = unshared_indices[
        np.unique(rows[unshared_indices], return_index=True)[1]
    ]
    weights[representatives] = (total_weights - shared_weights)[rows[representatives]]
    counts[representatives] = (total_counts - shared_counts)[rows[representatives]]
    output_indices = np.concatenate(
        [representatives, np.flatnonzero(is_candidate[rows] & is_shared)]
    )
    output_indices = output_indices[np.argsort(rows[output_indices], kind="stable")]
    offsets = lengths_to_offsets(
        np.bincount(rows[output_indices], minlength=len(chunk))[is_candidate]
    )
    columns = {
        "text_key": chunk["text_key"].filter(is_candidate),
        "features": to_blobs(features[output_indices], offsets),
        "weights": to_blobs(weights[output_indices], offsets),
        "weight": total_weights[is_candidate],
        "shared_weight": shared_weights[is_candidate],
        "counts": to_blobs(counts[output_indices], offsets),
        "count": total_counts[is_candidate],
        "shared_count": shared_counts[is_candidate],
    }
    return pa.table(columns)


def build_shingle_vectors(
    df: DataFrame,
    size: CorpusSize,
    shingle_size: int,
    bands_fn: Callable[[pa.Table], pa.Array],
    min_shared: float = 0.0,
) -> DataFrame:
    """Build a sparse TF-IDF vector of lowercase word shingles for each distinct ``(text_key, text)``.

    ``features`` packs unsigned 64-bit hashes and ``weights`` packs their weights as doubles. ``weight`` is the total
    weight, and ``shared_weight`` is the portion from shingles that also occur in other texts. ``counts`` (unsigned
    32-bit), ``count`` and ``shared_count`` are the equivalents without IDF. Shingles unique to a text are collapsed
    into one feature, which does not affect pairwise similarity. Texts whose shared fractions of weight and count
    are both below ``min_shared`` cannot reach that similarity with any other text and are dropped.

    ``bands_fn`` computes the ``bands`` for a chunk's vectors. It runs in the same UDF as the weighting because a
    separate UDF would give every task a second Python worker, which stays in executor memory for all later jobs.
    """
    num_partitions = max(
        math.ceil(size.bytes / CHUNK_BYTES), task_count(df.sparkSession)
    )

    def count_document_frequencies(chunk: pa.Table) -> pa.Table:
        postings = _build_postings(chunk, shingle_size)
        partition_ids = (postings.shingles >> 32) * num_partitions >> 32
        offsets = np.append(find_run_starts(partition_ids), len(partition_ids))
        columns = {
            "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
            "part": partition_ids[offsets[:-1]].astype(np.int64),
            "shingles": to_blobs(postings.shingles, offsets),
            "texts": to_blobs(postings.texts.astype(np.uint32), offsets),
        }
        return pa.table(columns)

    def vectorize_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        vectors = _compute_tfidf_weights(
            chunk, totals, shingle_size, size.texts, min_shared
        )
        return vectors.append_column("bands", bands_fn(vectors))

    words_df = map_slices(
        df.select("text_key", "text"), _hash_words, "text_key binary, words binary"
    )
    words_df = words_df.withColumn(
        "chunk", F.pmod(F.xxhash64("text_key"), F.lit(num_partitions))
    )
    chunks = (
        repartition_by_keys(words_df, ["chunk"])
        .dropDuplicates(["chunk", "text_key"])
        .groupBy("chunk")
    )
    counts_df = chunks.applyInArrow(
        count_document_frequencies,
        "chunk long, part long, shingles binary, texts binary",
    )
    totals_df = counts_df.groupBy("part").applyInArrow(
        _sum_document_frequencies, "chunk long, part long, texts binary"
    )
    return chunks.cogroup(totals_df.groupBy("chunk")).applyInArrow(
        vectorize_chunk, VECTOR_SCHEMA
    )
