"""Packing document pieces into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the plan is built from a length histogram and its cost does not
grow with the corpus. Each piece is then assigned a position from its length and its rank within that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.tokens import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    TOKEN_TYPE,
    tokenize_into_pieces,
)
from tracklake.sources.scratch import materialize

# Row limit for broadcasting the rank shift table, which has one row per length and partition.
MAX_BROADCAST_SHIFTS = 500_000


class Slot(NamedTuple):
    """Maps ``pieces`` equal-length pieces, from ``first_rank`` on, to consecutive sequences of ``abreast`` each."""

    length: int
    first_rank: int
    pieces: int
    abreast: int
    first_sequence: int
    first_offset: int


def find_best_fit_subset(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum up to ``capacity``, preferring earlier lengths.

    Solves subset sum with a bitset: bit ``s`` of ``reachable`` is set if the lengths tried so far can sum to ``s``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        if max_count := min(count, capacity // length):
            history.append((length, reachable))
            for _ in range(max_count):
                reachable |= (reachable << length) & capacity_mask
    subset = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            subset[length] += 1
            total -= length
    return subset


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (piece counts by length), each with the number of sequences that use it.

    Every pattern includes the longest remaining piece, so that short pieces are not used up first.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    counts = dict(sorted(histogram.items(), reverse=True))
    while counts:
        longest = next(iter(counts))
        pattern = find_best_fit_subset(
            counts | {longest: counts[longest] - 1}, capacity - longest
        ) + Counter([longest])
        repeats = min(counts[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            counts[length] -= count * repeats
            if not counts[length]:
                del counts[length]
        yield pattern, repeats


def _generate_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[Slot]:
    next_rank, next_sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield Slot(
                length,
                next_rank[length],
                count * repeats,
                count,
                next_sequence_id,
                offset,
            )
            next_rank[length] += count * repeats
            offset += count * length
        next_sequence_id += repeats


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, replacing existing columns with those names.

    Pieces are numbered within each partition as they are written, and only the per-partition counts by length are
    shuffled to convert those numbers to global ranks. Skew in piece lengths therefore adds no cost.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("long"), F.struct("*").alias("piece")
    )
    id_columns = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    # Sort longest first: Parquet sizes pages from the rows seen so far, so short pieces first would give huge pages.
    numbered = materialize(
        rows.sortWithinPartitions(F.desc("length")).withColumns(id_columns)
    )

    runs = numbered.groupBy("length", "task").agg(
        F.count("*").alias("pieces"), F.min("number").alias("first")
    )
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("pieces")
    shifts = materialize(
        runs.select(
            "length",
            "task",
            "pieces",
            (preceding_count - F.col("first")).alias("shift"),
        )
    )
    by_length = shifts.groupBy("length").agg(
        F.sum("pieces").alias("pieces"), F.count("*").alias("tasks")
    )
    totals = by_length.take(capacity + 1)
    if sum(row.tasks for row in totals) <= MAX_BROADCAST_SHIFTS:
        shifts = F.broadcast(shifts)

    # Each pattern leaves too few pieces of some length to repeat, so the capacity alone bounds the number of slots.
    plan = [
        slot._asdict()
        for slot in _generate_slots(
            {row.length: row.pieces for row in totals}, capacity
        )
    ]
    slots = spark.createDataFrame(
        pa.Table.from_pylist(plan, pa.schema(dict.fromkeys(Slot._fields, pa.int64())))
    )
    rank_in_slot = F.col("number") + F.col("shift") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.floor(rank_in_slot / F.col("abreast"))
    offset = F.col("first_offset") + rank_in_slot % F.col("abreast") * F.col("length")
    return (
        numbered.join(shifts.drop("pieces"), ["length", "task"])
        .join(F.broadcast(slots), "length")
        .filter(rank_in_slot.between(0, F.col("pieces") - 1))
        .select("piece.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Run :func:`~tracklake.llm.tokens.tokenize_into_pieces` and add each piece's ``sequence_id`` and ``offset``.

    Only documents longer than a sequence are split. Null or empty text becomes the single token ``end_id``. All
    rows are packed, including duplicates and rows with a null ``doc_id``, and pieces of equal length are placed in
    input order. Other columns are ignored, and empty input returns no pieces.
    """
    return place_pieces(
        tokenize_into_pieces(documents, tokenizer_file, capacity, end_id), capacity
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``token_ids``, plus piece ``offsets`` and a ``tokens`` count for masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(
        token_ids,
        capacity * TOKEN_TYPE.itemsize,
        F.lit(pad_id.to_bytes(TOKEN_TYPE.itemsize, "little")),
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            padded.alias("token_ids"),
            F.col("pieces.offset").alias("offsets"),
            "tokens",
        )
    )
