"""Test that source mixing meets independently computed targets without sampling bias."""

import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import documents, with_clashing_columns
from tracklake.llm import queries
from tracklake.llm.mixing import MixConfig, mix_documents, plan_mix
from tracklake.llm.tables import read_table


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, word_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: word_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source], word_budget = (
                2 * sizes[source],
                word_budget - 2 * sizes[source],
            )
            del weights[source]


def check_plan(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows, sampling_rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in rows
        )
        assert all(
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


@pytest.fixture
def odd_rows(spark):
    rng = Random(0)
    sources = rng.choices(["B", "a", "é", "😀", "", None], [10, 9, 1, 6, 30, 5], k=600)
    rows = [
        (doc_id, "w " * rng.randint(1, 30), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (700, None, None, "a"),
        (701, " \t", None, "hollow"),
        (None, "a b\x0bc", None, "a"),
    ]
    rows += [(702, "w " * 5, None, "B")] * 300 + [(703, "w " * 9000, None, "long")]
    return with_clashing_columns(documents(spark, rows))


@pytest.mark.usefixtures("without_broadcast")
def test_edge_case_plan_meets_targets_and_is_partition_independent(odd_rows):
    plan = plan_mix(odd_rows, fan_in=8)
    check_plan(plan)
    assert (
        plan.count() == odd_rows.count()
        and plan.filter("doc_id IS NULL").first().size == 2
    )
    assert_rows(plan_mix(odd_rows.repartition(5), fan_in=8), rows_of(plan))


def test_mixed_documents_match_planned_copy_counts(odd_rows):
    mixed = mix_documents(odd_rows)
    expected = Counter(
        row.doc_id for row in plan_mix(odd_rows).collect() for _ in range(row.copies)
    )
    assert Counter(row[0] for row in rows_of(mixed)) == expected and set(
        rows_of(mixed)
    ) <= set(rows_of(odd_rows))


def test_sampling_rate_is_independent_of_document_length(spark):
    text = F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 1).otherwise(40))
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("one").alias("source")
    )
    sampling_rates = (
        plan_mix(docs, MixConfig(budget=0.3)).groupBy("size").agg(F.avg("copies"))
    )
    assert dict(sampling_rates.collect()) == pytest.approx({1: 0.3, 40: 0.3}, abs=0.02)


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(documents(spark, [])).collect() == []


def test_source_mix_meets_targets_on_full_table(spark, medium_dir):
    result = queries.source_mix(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert all(row.size == len(row.text.split()) for row in result.collect())
    check_plan(result.withColumn("copies", F.col("taken") / F.col("size")))
