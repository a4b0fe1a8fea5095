"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

All documents in a source have the same expected number of copies, which is rarely an integer. Each pivotal step
redistributes the words of two documents' fractional copies, randomly and without bias, so that one fraction
becomes 0 or 1. The other is carried forward in a tree reduction that leaves one fraction per source at the root.
Each step preserves the source's total word count, so the result is within half a document of its target.

Everything here is built from SQL functions and runs in the JVM.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.columns import with_column_once
from tracklake.operators.joins import lookup_join, repeat_rows
from tracklake.operators.ranking import add_row_index
from tracklake.sources.scratch import materialize

FAN_IN = 64


class MixConfig(NamedTuple):
    """Source mixing settings. ``weights`` are assigned round-robin to sources in code point order, nulls last.

    The total word budget is ``budget`` times the corpus word count. Each source is capped at ``max_copies`` times
    its own word count, and any excess is redistributed to the other sources by weight.
    """

    weights: Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_copies: int = 2
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count by water-filling, iterating until no more sources reach their cap."""
    if not config.weights or min(config.weights) < 0 or config.budget < 0:
        raise ValueError(
            "A recipe needs weights, and neither they nor the budget may be negative."
        )
    weights = F.lit([float(weight) for weight in config.weights])
    indexed = add_row_index(
        sources, [F.col("stratum.source").asc_nulls_last()], "place"
    )
    weight = weights[F.col("place") % len(config.weights)]
    cap = F.col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        updated = indexed.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if updated is None or updated <= words_per_weight:
            return indexed.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            ).drop("place")
        words_per_weight = updated


def _apply_pivotal_step(state: Column, candidate: Column, salt: Column) -> Column:
    """Redistribute words between the pivot and a candidate so one is rounded. The other becomes the next pivot."""
    pivot = state["open"]
    total_words = pivot["words"] + candidate["words"]
    upper = F.least(pivot["size"], total_words)
    lower = F.greatest(F.lit(0.0), total_words - candidate["size"])
    uniform = F.shiftrightunsigned(
        F.xxhash64(salt, pivot["draw"], candidate["draw"]), 11
    ) / float(2**53)
    pivot_receives = uniform * (upper - lower) < pivot["words"] - lower

    def transfer_words(receiver: Column, donor: Column) -> Column:
        rounded_up = F.struct(
            donor.withField("words", total_words - receiver["size"]).alias("open"),
            F.array_append(state["filled"], receiver["seat"]).alias("filled"),
        )
        rounded_down = state.withField("open", receiver.withField("words", total_words))
        return F.when(total_words >= receiver["size"], rounded_up).otherwise(
            rounded_down
        )

    return F.when(pivot_receives, transfer_words(pivot, candidate)).otherwise(
        transfer_words(candidate, pivot)
    )


def _round_level(candidates: DataFrame, level: int, fan_in: int) -> DataFrame:
    """Reduce one tree level, returning each node's rounded-up units (``filled``) and its unresolved ``entrant``."""
    num_nodes = F.ceil(F.col("entrant.rivals") / fan_in)
    grouped = candidates.groupBy(
        "stratum", F.pmod(F.xxhash64(F.lit(level), "entrant.draw"), num_nodes)
    ).agg(
        F.sort_array(F.collect_list("entrant")).alias("entrants"),
        F.max(num_nodes).alias("nodes"),
    )
    indexed = F.transform(
        "entrants", lambda x, i: x.dropFields("unit", "rivals").withField("seat", i)
    )
    grouped = with_column_once(grouped, "seated", indexed)
    initial_state = F.struct(
        F.col("seated")[0].alias("open"), F.array().cast("array<int>").alias("filled")
    )
    rest = F.slice("seated", 2, F.size("seated"))
    reduced = with_column_once(
        grouped,
        "result",
        F.aggregate(
            rest,
            initial_state,
            lambda acc, x: _apply_pivotal_step(acc, x, F.lit(level)),
        ),
    )
    pivot = F.col("entrants")[F.col("result.open.seat")]
    return reduced.select(
        "stratum",
        pivot.withField("words", F.col("result.open.words"))
        .withField("rivals", F.col("nodes"))
        .alias("entrant"),
        F.transform("result.filled", lambda i: F.col("entrants")[i]["unit"]).alias(
            "filled"
        ),
    )


def _select_rounded_up_units(
    candidates: DataFrame, max_stratum_rows: int, fan_in: int
) -> DataFrame:
    """Return the ``unit`` of each candidate that is rounded up. The fraction left at the root is rounded half up."""
    rounded_up, level = [], 0
    while max_stratum_rows > 1:
        candidates = materialize(_round_level(candidates, level, fan_in))
        rounded_up.append(candidates.select(F.explode("filled").alias("unit")))
        max_stratum_rows = -(-max_stratum_rows // fan_in)
        level = level + 1
    roots = candidates.filter(
        F.col("entrant.words") * 2 >= F.col("entrant.size")
    ).select("entrant.unit")
    return reduce(DataFrame.union, rounded_up, roots)


def _plan_units(
    documents: DataFrame, unit_key: Column, config: MixConfig, fan_in: int
) -> DataFrame:
    """Compute each ``unit``'s number of ``rows``, ``whole`` copies per row, and rows that get an ``extra`` copy."""
    stratum = F.struct(F.col("source").cast("string").alias("source"))
    doc_sizes = documents.select(
        unit_key.alias("unit"),
        stratum.alias("stratum"),
        word_count("text").alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    sources = units.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.sum("rows").alias("rivals"),
    )
    targets = _compute_targets(sources, config)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    unit_rates = lookup_join(
        units,
        targets.withColumns({"whole": F.floor(rate), "fraction": rate % 1}),
        "stratum",
    )

    random_key = F.xxhash64(F.lit(config.seed), "unit", "copy").alias("draw")
    candidate = F.struct(
        random_key,
        "size",
        (F.col("size") * F.col("fraction")).alias("words"),
        "unit",
        "rivals",
    )
    fractional = repeat_rows(
        unit_rates.filter("fraction > 0 AND size > 0"), F.col("rows"), "copy"
    )
    max_rows = targets.select(F.max("rivals")).first()[0] or 0
    extras = _select_rounded_up_units(
        fractional.select("stratum", candidate.alias("entrant")), max_rows, fan_in
    )
    return unit_rates.join(
        extras.groupBy("unit").agg(F.count("*").alias("extra")), "unit", "left"
    ).fillna(0, "extra")


def _unit_key() -> Column:
    """Build the deduplication key. Rows with the same id, source and text are interchangeable."""
    return F.struct(
        "doc_id",
        F.xxhash64(F.isnull("source"), "source", F.isnull("text"), "text").alias(
            "content"
        ),
    )


def plan_mix(
    documents: DataFrame, config: MixConfig = MixConfig(), fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``size`` in words and the number of ``copies`` in the mix for each ``(doc_id, source, text)`` row.

    ``source_size`` and ``target`` are per-source values. A null source is treated as a separate source, and null
    or empty text has zero words. Duplicate rows and rows with a null id are rounded like any other, and documents
    are never truncated. Sampling depends only on the rows and the seed, so it is deterministic under any
    partitioning. Other columns are ignored, and empty input returns no rows.
    """
    rows = repeat_rows(
        _plan_units(documents, _unit_key(), config, fan_in), F.col("rows"), "copy"
    )
    copies = F.col("whole") + (F.col("copy") < F.col("extra")).cast("long")
    return rows.select(
        "unit.doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_documents(
    documents: DataFrame, config: MixConfig = MixConfig(), fan_in: int = FAN_IN
) -> DataFrame:
    """Repeat each document, with all its columns, as many times as :func:`plan_mix` specifies.

    When rows share an id, source and text, an arbitrary one supplies the other columns for all their copies.
    """
    copies = (F.col("whole") * F.col("rows") + F.col("extra")).alias("copies")
    plan = materialize(
        _plan_units(documents, _unit_key(), config, fan_in)
        .select("unit", copies)
        .filter("copies > 0")
    )
    # Match the stored join key type exactly, since a cast in the join would shuffle the texts a second time.
    join_key = _unit_key().cast(plan.schema["unit"].dataType)
    deduplicated = documents.select(
        join_key.alias("unit"), F.struct("*").alias("row")
    ).dropDuplicates(["unit"])
    return lookup_join(
        repeat_rows(plan, F.col("copies"), "copy"), deduplicated, "unit"
    ).select("row.*")
