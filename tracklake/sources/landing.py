"""Write snapshots as date-partitioned Parquet landing files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.functions.times import (
    LANDING_PREFIX,
    format_timestamp_token,
    landing_key,
    parse_timestamp_token,
    extract_date_partitions,
)
from tracklake.operators.joins import sort_for_shuffle
from tracklake.schemas import LANDING_FILE, STRING, build_schema
from tracklake.sources import files
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import SORT_TASK_BYTES, scratch_folder, small_scans
from tracklake.sources.tables import COMPACT_PARQUET

log = logging.getLogger(__name__)

# Spark controls part file names, so the timestamp token goes in a partition directory name.
LANDING_FOLDERS = build_schema(year=STRING, month=STRING, day=STRING, snapshot=STRING)


def write_snapshots(tracks_df: DataFrame, output_dir: str) -> None:
    """Write rows with a non-null ``loaded_at`` to ``year=/month=/day=/snapshot=`` partitions.

    Rewriting a snapshot overwrites only its partition. A small snapshot produces one file, while a large one
    is split across tasks. Rows are clustered by track to improve compression in the shuffle and on disk.
    """
    landing_df = tracks_df.filter(F.col("loaded_at").isNotNull()).select(
        *(F.col(field.name).cast(field.dataType) for field in LANDING_FILE),
        format_timestamp_token(F.col("loaded_at")).alias("snapshot"),
    )
    with small_scans(tracks_df.sparkSession, SORT_TASK_BYTES):
        (
            sort_for_shuffle(landing_df, ["track_id"])
            .hint("rebalance", "snapshot")
            .withColumns(extract_date_partitions(F.col("snapshot")))
            .sortWithinPartitions(*LANDING_FOLDERS.names, "track_id")
            .write.options(partitionOverwriteMode="dynamic", **COMPACT_PARQUET)
            .parquet(output_dir, mode="overwrite", partitionBy=LANDING_FOLDERS.names)
        )


def export_snapshots(
    tracks_df: DataFrame, stage: str, prefix: str = LANDING_PREFIX
) -> int:
    """Populate or restore a stage from stored tracks. Returns the number of rows skipped for a null ``loaded_at``."""
    write_snapshots(tracks_df, files.join_path(stage, prefix))
    skipped_count = tracks_df.filter(F.col("loaded_at").isNull()).count()
    if skipped_count:
        log.warning("%d rows have no loaded_at and were not written.", skipped_count)
    return skipped_count


def read_manifest(
    spark: SparkSession, stage: str, prefix: str = LANDING_PREFIX
) -> DataFrame:
    """Return one manifest row per exported snapshot, with counts computed from the staged files."""
    schema = StructType([*LANDING_FILE, *LANDING_FOLDERS])
    token = F.col("snapshot")
    return (
        spark.read.schema(schema)
        .parquet(files.literal(files.join_path(stage, prefix)))
        .groupBy(token)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("listener_id").alias("listeners"),
        )
        .withColumns(
            {
                "snapshot_at": parse_timestamp_token(token),
                "landing_key": landing_key(token, prefix),
            }
        )
        .select("snapshot_at", "landing_key", "row_count", "listeners")
    )


def dated_parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all stored snapshots to a new stage and return its manifest."""
    stage = scratch_folder(spark, "stage")
    export_snapshots(read_source(spark, sf_dir, "top_tracks"), stage)
    return read_manifest(spark, stage)


def snapshot_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landing key that identifies each stored snapshot in a stage."""
    snapshots_df = (
        read_source(spark, sf_dir, "top_tracks").select("loaded_at").dropna().distinct()
    )
    return snapshots_df.withColumn(
        "landing_key", landing_key(format_timestamp_token(F.col("loaded_at")))
    )
