"""Read CSV files as text lines, so each file can be parsed using its own header."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.schemas import FEATURE_CSV_LINES
from tracklake.sources import files
from tracklake.sources.named_files import read_named_files
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import create_empty_df


def scan_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all lines as ``(file_name, split, row_id, line)``, and the first ``line`` of each ``file_name``.

    Large files are read in multiple splits, and row IDs are consecutive within a split.
    """
    root = files.qualify_path(spark, folder)
    reader = partial(spark.read.text, recursiveFileLookup=True)
    text_df, uri_lookup = read_named_files(
        spark, reader, {files.join_path(root, name): name for name in file_names}
    )
    names_df = spark.createDataFrame(uri_lookup).toDF("uri", "file_name")
    split_start = F.col("_metadata.file_block_start")

    def add_position(df: DataFrame) -> DataFrame:
        columns = (
            "_metadata.file_path",
            split_start,
            F.monotonically_increasing_id(),
            "value",
        )
        return df.select(*columns).toDF("uri", "split", "row_id", "line")

    headers_df = (
        add_position(text_df.filter(split_start == 0))
        .groupBy("uri")
        .agg(F.min_by("line", "row_id").alias("line"))
    )
    return add_position(text_df).join(names_df, "uri").drop("uri"), headers_df.join(
        names_df, "uri"
    ).drop("uri")


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file. The input must be materialized, with a row per :func:`scan_lines` line.

    Each number is the offset within the split plus the line count of preceding splits, so no task sorts a whole file.
    """
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("lines")
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("lines"))
        .select(
            "file_name",
            "split",
            (preceding_line_count + 1 - F.col("first_id")).alias("shift"),
        )
    )
    joined_df = lines_df.join(materialize(offsets_df), ["file_name", "split"])
    return joined_df.withColumn("line_no", F.col("row_id") + F.col("shift")).drop(
        "split", "row_id", "shift"
    )


def read_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the given files in a directory as ``(file_name, line_no, line)`` rows."""
    lines_df, _ = scan_lines(spark, folder, file_names)
    return add_line_numbers(materialize(lines_df)).select(FEATURE_CSV_LINES.names)


def read_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read numbered lines from every file under a directory, regardless of file name."""
    file_names = files.list_relative_paths(spark, folder)
    return (
        read_lines(spark, folder, file_names)
        if file_names
        else create_empty_df(spark, FEATURE_CSV_LINES)
    )
