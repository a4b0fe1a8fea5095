"""Helpers for passing whole texts to Python in size-bounded Arrow slices and tokenizing them into words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.arrays import lengths_to_offsets, find_run_starts

SLICE_BYTES = 2 << 20

# Both settings limit the executor's off-heap memory usage on long texts, since Python workers need that memory too.
MEMORY_SETTINGS = {
    # The JVM and Python each hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    # Each vectored read thread keeps a buffer the size of an entire column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}

# Use Spark's xxhash64 seed so that word hashes match between SQL and Python.
_SPARK_SEED = 42


def sanitize_text(column: Column | str) -> Column:
    """Sanitize text input for all operators: convert nulls to empty strings and replace invalid UTF-8 bytes."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each at most ``max_bytes`` excluding its last text. Texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    for start, stop in pairwise(
        [*find_run_starts(starts // max_bytes).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def _apply_memory_settings(spark: SparkSession) -> None:
    """Apply any ``MEMORY_SETTINGS`` that are not already set on the session."""
    for key, value in MEMORY_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, slicing each batch to bound the size of its ``text`` column."""
    _apply_memory_settings(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ),
        schema,
    )


def map_texts(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(texts)] or [func(texts)]
        )

    _apply_memory_settings(SparkSession.active())
    return apply_to_slices(sanitize_text(column))


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Hash each string, matching Spark's ``xxhash64``."""
    hashes = (
        xxhash.xxh64_intdigest(string.encode(), _SPARK_SEED) for string in strings
    )
    return np.fromiter(hashes, np.uint64).view(np.int64)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded word tokens. Token ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array, char_class: str | None = None) -> TokenizedWords:
    """Split texts into lowercase words: runs of ``char_class`` characters, or of non-whitespace by default."""
    texts = pc.utf8_lower(texts)
    if char_class:
        texts = pc.replace_substring_regex(texts, f"[^{char_class} ]+", " ")
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    encoded = words.filter(is_non_empty).dictionary_encode()
    return TokenizedWords(
        encoded.dictionary.to_numpy(zero_copy_only=False),
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def count_words(labelled_df: DataFrame, char_class: str) -> DataFrame:
    """Count occurrences (``count``) and documents (``texts``) per ``label`` and ``word`` in ``(label, text)`` rows."""

    def count_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"], char_class)
            labels = batch["label"].dictionary_encode()
            tokens = pa.table(
                {
                    "label": labels.indices.take(words.rows),
                    "code": words.codes,
                    "row": words.rows,
                }
            )
            grouped = tokens.group_by(["label", "code"], use_threads=False)
            counts = grouped.aggregate([("row", "count"), ("row", "count_distinct")])
            columns = {
                "label": labels.dictionary.take(counts["label"]),
                "word": pa.array(words.vocabulary, pa.string()).take(counts["code"]),
                "count": counts["row_count"],
                "texts": counts["row_count_distinct"],
            }
            yield from pa.table(columns).to_batches()

    schema = f"label {labelled_df.schema['label'].dataType.simpleString()}, word string, count long, texts long"
    slice_counts_df = map_slices(
        labelled_df.select("label", "text"), count_in_slices, schema
    )
    return slice_counts_df.groupBy("label", "word").agg(
        F.sum("count").alias("count"), F.sum("texts").alias("texts")
    )
