"""Tests that each pipeline stage is applied to the previous stage's output. The injected PII is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import rows_of
from tests.llm.corpus import documents, with_clashing_columns
from tracklake.llm.pii import PiiDetector
from tracklake.llm.tables import read_table
from tracklake.sources.scratch import materialize


@pytest.fixture(scope="module")
def stages(spark, medium_dir):
    """Return the pipeline input and each stage's output for a table with edge-case rows and extra columns."""
    clean_text = " ".join(f"w{index}x" for index in range(30_000))
    edge_cases = [
        (5000, f"{clean_text} ann@example.org"),
        (5001, f"{clean_text} more"),
        (5002, None),
        (5002, None),
        (5003, ""),
    ]
    docs = read_table(spark, medium_dir, "documents").union(
        documents(spark, [*edge_cases, (None, "has no id")])
    )
    results = {"input": (docs := with_clashing_columns(docs))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, medium_dir))
    return results


def ids(df):
    return Counter(doc_id for (doc_id,) in rows_of(df.select("doc_id")))


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_toxicity_stage_drops_toxic_documents_and_keeps_clean_ones(
    spark, medium_dir, stages
):
    labels = read_table(spark, medium_dir, "labels")
    output = ids(stages["toxicity"])
    clean, toxic = (ids(labels.filter(f"toxic = {label}")) for label in range(2))
    assert (
        len(toxic & output) < 0.2 * len(toxic)
        and len(clean & output) >= 0.99 * len(clean)
        and output[5002] == 2
    )


def test_near_dedup_keeps_one_document_per_duplicate_group(stages):
    output = ids(stages["near_dedup"])
    assert [output[doc_id] for doc_id in (5000, 5001, 5002, 5003, None)] == [
        1,
        0,
        1,
        0,
        1,
    ]
    assert (
        output <= ids(stages["toxicity"])
        and stages["near_dedup"].select("text").distinct().count() == output.total()
    )


def test_pii_stage_only_modifies_texts_containing_pii(stages):
    detect = PiiDetector()
    before = dict(rows_of(stages["near_dedup"].select("doc_id", "text")))
    assert ids(stages["pii"]) == ids(stages["near_dedup"])
    for doc_id, text, n_chars in rows_of(
        stages["pii"].select("doc_id", "text", "n_chars").dropna(subset="text")
    ):
        assert (
            not detect(text)
            and n_chars == len(text)
            and (text != before[doc_id]) == bool(detect(before[doc_id]))
        )


def test_mixing_resamples_documents_and_every_copy_is_packed(stages):
    copy_counts = ids(stages["mixing"])
    assert {copy_counts[doc_id] for doc_id in ids(stages["pii"])} == {0, 1, 2}
    assert ids(stages["packing"].filter("start = 0")) == copy_counts


def test_empty_input_produces_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .select("sequence_id", "token_ids")
        .collect()
        == []
    )
