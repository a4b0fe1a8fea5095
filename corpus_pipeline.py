"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are
materialized as Parquet in the shared scratch directory, so losing an executor only requires recomputing its
partitions of one stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.mixing import mix_documents
from tracklake.llm.near_duplicates import drop_near_duplicates
from tracklake.llm.packing import assemble_sequences, pack_documents
from tracklake.llm.pii import mask_pii
from tracklake.llm.queries import with_checksums
from tracklake.llm.tables import read_table
from tracklake.llm.tokens import default_tokenizer_file
from tracklake.llm.toxicity import drop_toxic, train_toxicity_model
from tracklake.session import build_session
from tracklake.sources.scratch import materialize, working_space


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``labels`` table.

    Documents without words are kept. If there are no labels, all documents are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for non-null texts. No rows are dropped."""
    return mask_pii(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated rows keep their ``doc_id``."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return chunks with their positions in 2048-token sequences."""
    return with_checksums(pack_documents(docs, default_tokenizer_file()))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Extra columns are preserved until packing. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write a corpus folder's padded training sequences as Parquet, and leave no working files behind."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    with working_space(spark):
        assemble_sequences(run(spark, args.corpus)).write.parquet(args.out)


if __name__ == "__main__":
    main()
