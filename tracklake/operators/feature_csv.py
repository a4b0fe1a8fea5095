"""Parse the fallback CSV files using their headers, validate the records and match them to tracks.

The input is raw lines with the schema ``(file_name, line_no, line)``, where line 1 of each file is its header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.csv_cells import parse_numeric_cell, split_cells
from tracklake.functions.text import ARTIST_SEPARATOR
from tracklake.operators.columns import with_column_once
from tracklake.operators.features import track_ids
from tracklake.operators.gaps import summarise_feature_diffs
from tracklake.operators.joins import lookup_join
from tracklake.operators.names import NAME, normalise_names, distinct_track_names
from tracklake.operators.ranking import max_row_per_key
from tracklake.operators.responses import accepted, parse_features
from tracklake.schemas import FEATURE_TYPES, FEATURES, UNIT_FEATURES
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize

TEXT_COLUMNS = ("track_id", "track_name", "artists")
CSV_ARTIST_SEPARATOR = ";"


def _parse_headers(header_lines: DataFrame) -> DataFrame:
    """Return each file's expected cell count and the index of each known column (-1 if missing)."""
    headers = header_lines.select(
        "file_name", split_cells(F.col("line")).alias("names")
    )
    indexes = [
        (F.array_position("names", name) - 1).cast("int").alias(name)
        for name in (*TEXT_COLUMNS, *FEATURES)
    ]
    return headers.select(
        "file_name",
        F.array_size("names").alias("width"),
        F.struct(*indexes).alias("index"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Separate headers from data lines and parse the data lines with :func:`parse_records`."""
    is_header = F.col("line_no") == 1
    return parse_records(lines.filter(~is_header), lines.filter(is_header))


def parse_records(lines: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Parse each line into text columns, typed features and a ``fault`` column holding any parse error.

    ``fault`` is ``malformed``, ``not_a_number`` or null. Empty cells and missing columns become null.
    """
    records = lookup_join(
        lines, materialize(_parse_headers(header_lines)), "file_name", "left"
    )
    well_formed = F.coalesce(F.array_size("cells") == F.col("width"), F.lit(False))
    cells = with_column_once(records, "cells", split_cells(F.col("line"))).select(
        *lines.columns,
        well_formed.alias("well_formed"),
        *(
            F.when(
                well_formed, F.nullif(F.get("cells", F.col("index")[name]), F.lit(""))
            ).alias(name)
            for name in (*TEXT_COLUMNS, *FEATURES)
        ),
    )
    numbers = F.struct(
        *(
            parse_numeric_cell(F.col(name), data_type).alias(name)
            for name, data_type in FEATURE_TYPES.items()
        )
    )
    has_invalid_number = F.greatest(
        *(
            F.col(name).isNotNull() & F.col("numbers")[name].isNull()
            for name in FEATURES
        )
    )
    parse_error = F.when(~F.col("well_formed"), "malformed").when(
        has_invalid_number, "not_a_number"
    )
    typed = with_column_once(cells, "numbers", numbers)
    return typed.select(
        *lines.columns, parse_error.alias("fault"), *TEXT_COLUMNS, "numbers.*"
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Return typed records for the lines that parse without errors."""
    return parse_lines(lines).filter(F.col("fault").isNull()).drop("fault", "line")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each invalid record with its first ``problem``, either a parse error or a failed data quality check."""
    out_of_range = F.greatest(*(~F.col(name).between(0, 1) for name in UNIT_FEATURES))
    problem = F.coalesce(
        "fault",
        F.when(F.col("track_id").isNull(), "missing_id").when(
            out_of_range, "out_of_range"
        ),
    )
    validated = materialize(
        parse_lines(lines).select(
            "file_name", "line_no", problem.alias("problem"), "track_id"
        )
    )
    position = F.struct("file_name", "line_no")
    duplicate_ids = (
        validated.filter(F.col("problem").isNull())
        .groupBy("track_id")
        .agg(F.min(position).alias("first_place"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    return (
        lookup_join(validated, duplicate_ids, "track_id", "left")
        .withColumn(
            "problem",
            F.coalesce(
                "problem", F.when(position > F.col("first_place"), "repeated_id")
            ),
        )
        .dropna(subset="problem")
        .select(validated.columns)
    )


def match_by_name(tracks: DataFrame, lines: DataFrame) -> DataFrame:
    """Match tracks whose id is not in the CSV by title and artists, returning the match count and first match."""
    artists_name = F.replace(
        "artists", F.lit(CSV_ARTIST_SEPARATOR), F.lit(ARTIST_SEPARATOR)
    ).alias("artists_name")
    records = materialize(
        accepted_lines(lines).select(
            "file_name", "line_no", "track_id", "track_name", artists_name
        )
    )
    line_ref = F.struct("file_name", "line_no", F.col("track_id").alias("csv_track_id"))
    lines_by_name = (
        normalise_names(records)
        .groupBy(*NAME)
        .agg(F.count("*").alias("lines"), F.min(line_ref).alias("first"))
    )
    unmatched_tracks = lookup_join(
        distinct_track_names(tracks), track_ids(records), "track_id", "left_anti"
    )
    unmatched_names = materialize(normalise_names(unmatched_tracks).distinct())
    return (
        lookup_join(unmatched_names, lines_by_name, NAME)
        .groupBy("track_id")
        .agg(F.sum("lines").alias("candidates"), F.min("first").alias("first"))
        .select("track_id", "candidates", "first.*")
    )


def compare_with_stored(features: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarise, per feature, how often and by how much CSV values differ from the same track's stored values."""
    return summarise_feature_diffs(accepted_lines(lines), features)


def resolve_features(
    tracks: DataFrame, responses: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each track's features from its latest valid API response, falling back to its last CSV line, then null."""
    api_features = accepted(parse_features(responses)).select(
        "track_id", F.lit("api").alias("source"), "fetched_at", "response_id", *FEATURES
    )
    csv_features = accepted_lines(lines).select(
        "track_id", F.lit("csv").alias("source"), "file_name", "line_no", *FEATURES
    )
    # CSV rows have a null fetched_at, which sorts lowest, so API responses always take precedence.
    order_by = [
        "fetched_at",
        "response_id",
        "file_name",
        "line_no",
        "source",
        *FEATURES,
    ]
    preferred = max_row_per_key(
        api_features.unionByName(csv_features, allowMissingColumns=True),
        ["track_id"],
        order_by,
    )
    resolved = track_ids(tracks).join(preferred, "track_id", "left")
    return resolved.select(
        "track_id", F.coalesce("source", F.lit("none")).alias("source"), *FEATURES
    )


def csv_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report invalid lines in the fallback CSV files so they can be fixed before loading."""
    return validate_lines(read_source(spark, sf_dir, "feature_csv_lines"))


def csv_name_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fallback CSV lines that match a top track by name but have a different or missing id."""
    return match_by_name(
        read_source(spark, sf_dir, "top_tracks"),
        read_source(spark, sf_dir, "feature_csv_lines"),
    )


def csv_feature_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report differences between the fallback CSV files and the stored features."""
    features = read_source(spark, sf_dir, "audio_features")
    return compare_with_stored(
        features, read_source(spark, sf_dir, "feature_csv_lines")
    )


def features_with_csv_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return features for every top track, from the API where available and otherwise from the CSV files."""
    return resolve_features(
        read_source(spark, sf_dir, "top_tracks"),
        read_source(spark, sf_dir, "feature_responses"),
        read_source(spark, sf_dir, "feature_csv_lines"),
    )
