"""Queries that run each operator with default settings on its full input table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import (
    language,
    mixing,
    neighbours,
    packing,
    pii,
    secret_scan,
    toxicity,
    warc,
)
from tracklake.llm.sampling import in_fold
from tracklake.llm.spans import build_span_report
from tracklake.llm.tables import read_table
from tracklake.llm.tokens import default_tokenizer_file
from tracklake.sources.scratch import scratch_folder


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of emails, IP addresses, cards and phone numbers."""
    return build_span_report(
        pii.find_personal_data(read_table(spark, sf_dir, "documents")), pii.BASE_KINDS
    )


def secrets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of assignments, access keys and hexadecimal strings."""
    return build_span_report(
        secret_scan.find_secrets(read_table(spark, sf_dir, "documents")),
        secret_scan.BASE_KINDS,
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, read them back and return a page inventory."""
    archives = warc.write_archives(
        read_table(spark, sf_dir, "pages"), scratch_folder(spark, "archives")
    )
    return warc.build_page_inventory(warc.read_archives(archives))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    identified = language.identify_language(
        documents, language.train_language_model(documents.filter(~held_out))
    )
    predicted = F.col("language.code").alias("lang_pred")
    return identified.select(
        "doc_id", held_out.alias("held_out"), predicted, "language.score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents' labels are held out of training for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    score = F.col("toxicity")
    predicted = (score >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, among all vectors, for each vector with an id divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces, a CRC-32 checksum that readers can use to verify the token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, sf_dir, "documents"), default_tokenizer_file()
    )
    return with_checksums(pieces).drop("token_ids")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, sf_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )
