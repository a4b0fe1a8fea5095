"""Read the staging area: Parquet files in nested folders, with snapshot timestamps in their paths.

A staged file is either a file whose name ends in ``.parquet`` or a folder with that suffix containing a distributed
writer's ``part-`` files. Only the temporary folders of uncommitted writes are skipped.

Writers that infer types per file store ``popularity`` as an integer in one file and as a double in the next, and
one Spark scan cannot read both. The footers are therefore read first, and each distinct schema is scanned separately.
"""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType

from tracklake.functions.numbers import round_to_long
from tracklake.functions.times import extract_timestamp_token, parse_timestamp_token
from tracklake.operators.joins import lookup_join, repartition_by_keys
from tracklake.schemas import INT, LANDING_FILE, LONG, STRING, TIME, build_schema
from tracklake.sources import files
from tracklake.sources.named_files import read_named_files
from tracklake.sources.tables import create_empty_df

STAGED_SUFFIX = ".parquet"

# An empty file with this name marks a top-level stage folder as containing audio features rather than tracks.
FEATURES_MARKER = "_FEATURES"

# Maximum number of files per load batch. Also the threshold for broadcasting file paths.
FILES_PER_INSTALMENT = 50_000

# The footers of up to this many files are read on the driver, which is faster than launching a Spark job.
MAX_DIRECT_FOOTERS = 256

STAGE_SCAN = build_schema(
    file_path=STRING,
    snapshot_token=STRING,
    snapshot_at=TIME,
    track_name=STRING,
    track_id=STRING,
    artists_name=STRING,
    popularity=LONG,
    listener_id=LONG,
    list_rank=INT,
)

_PART_FILE_PATTERN = r"(?<=\.parquet)/part-([^/.]*|[^/]*\.parquet)\Z"
_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "parts": pa.list_(pa.string())})
_FOOTERS_SCHEMA = pa.schema(
    [*_LISTING_SCHEMA, ("layouts", pa.list_(pa.string())), ("error", pa.string())]
)


def list_staged_files(
    spark: SparkSession, stage: str, prefix: str | None = None
) -> pa.Table:
    """List each staged file's ``file_path`` relative to the stage, and the full paths of its ``parts``.

    If ``prefix`` is given, only that folder of the stage is listed.
    """
    root = files.qualify_path(spark, stage)
    parts = defaultdict(list)
    folder = f"{prefix}/" if prefix else ""
    for path in files.list_relative_paths(spark, files.join_path(stage, folder)):
        if (file_path := re.sub(_PART_FILE_PATTERN, "", path)).endswith(STAGED_SUFFIX):
            parts[folder + file_path].append(files.join_path(root, folder + path))
    return pa.table(
        {"file_path": list(parts), "parts": list(parts.values())}, _LISTING_SCHEMA
    )


def list_feature_prefixes(spark: SparkSession, stage: str) -> set[str]:
    """Return the top-level stage folders marked as containing audio features."""
    return {
        marker.split("/")[-2]
        for marker in files.glob_paths(spark, stage, f"*/{FEATURES_MARKER}")
    }


def list_track_files(
    spark: SparkSession, stage: str, prefix: str | None = None
) -> pa.Table:
    """Like :func:`list_staged_files`, but exclude the audio feature folders."""
    listing = list_staged_files(spark, stage, prefix)
    feature_prefixes = list_feature_prefixes(spark, stage)
    track_mask = [
        path.partition("/")[0] not in feature_prefixes
        for path in listing["file_path"].to_pylist()
    ]
    return (
        listing.filter(pa.array(track_mask, pa.bool_()))
        if any(track_mask)
        else _LISTING_SCHEMA.empty_table()
    )


def list_all_part_files(spark: SparkSession, stage: str) -> pa.Table:
    """Like :func:`list_staged_files`, but accept any extension and list each part separately by its full path."""
    root = files.qualify_path(spark, stage)
    paths = [
        files.join_path(root, path) for path in files.list_relative_paths(spark, stage)
    ]
    paths = [
        path
        for path in paths
        if not path.endswith("/_SUCCESS") and not path.endswith(f"/{FEATURES_MARKER}")
    ]
    return pa.table(
        {"file_path": paths, "parts": [[path] for path in paths]}, _LISTING_SCHEMA
    )


def with_snapshot_time(paths_df: DataFrame) -> DataFrame:
    """Extract ``snapshot_token`` from each ``file_path`` and parse it into ``snapshot_at``."""
    token = extract_timestamp_token(F.col("file_path"))
    return paths_df.withColumns(
        {"snapshot_token": token, "snapshot_at": parse_timestamp_token(token)}
    )


def has_invalid_snapshot_time() -> Column:
    """Return whether a path has an unparseable timestamp token. A path without a token is undated, not invalid."""
    return F.col("snapshot_token").isNotNull() & F.col("snapshot_at").isNull()


def cast_landing_columns(
    df: DataFrame, content: StructType = LANDING_FILE
) -> list[Column]:
    """Return the landing columns, resolved by name and cast to their declared types. Missing columns are null."""

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None).cast(field.dataType)
        if field.name == "popularity" and not isinstance(
            df.schema[field.name].dataType, IntegralType
        ):
            return round_to_long(F.col(field.name).try_cast("double"))
        return F.col(field.name).try_cast(field.dataType)

    return [cast_field(field).alias(field.name) for field in content]


def _inspect_footer(content: StructType, part: str) -> tuple[str | None, str | None]:
    """Return ``(schema signature, None)`` for a part file, or ``(None, error)`` if it is unreadable."""
    fs, path = files.resolve_arrow_path(part)
    try:
        fields = [
            field
            for field in pq.read_schema(path, filesystem=fs)
            if field.name in content.names
        ]
    except (pa.ArrowInvalid, OSError):
        return None, "not a readable Parquet file"
    if not fields or any(pa.types.is_nested(field.type) for field in fields):
        return None, "the track columns are missing or nested"
    return ",".join(sorted(f"{field.name} {field.type}" for field in fields)), None


def _with_footers(
    content: StructType, listed: pa.Table | pa.RecordBatch
) -> pa.RecordBatch:
    def inspect_file(file: dict) -> dict:
        schemas, errors = zip(*map(partial(_inspect_footer, content), file["parts"]))
        return file | {"layouts": schemas, "error": next(filter(None, errors), None)}

    # Footer reads are I/O-bound.
    with ThreadPoolExecutor(8) as pool:
        return pa.RecordBatch.from_pylist(
            list(pool.map(inspect_file, listed.to_pylist())), _FOOTERS_SCHEMA
        )


def inspect_files(
    spark: SparkSession,
    listed: pa.Table,
    max_direct: int = MAX_DIRECT_FOOTERS,
    content: StructType = LANDING_FILE,
) -> DataFrame:
    """Add each listed file's part schemas (``layouts``), read ``error`` if any, and snapshot time."""
    listed = listed.select(_LISTING_SCHEMA.names)
    with_footers = partial(_with_footers, content)
    if listed.num_rows <= max_direct:
        return with_snapshot_time(spark.createDataFrame(pa.table(with_footers(listed))))
    partitioned_df = repartition_by_keys(spark.createDataFrame(listed), ["file_path"])
    return with_snapshot_time(
        partitioned_df.mapInArrow(
            partial(map, with_footers), from_arrow_schema(_FOOTERS_SCHEMA)
        )
    )


def read_files(
    spark: SparkSession, manifest: pa.Table, content: StructType = LANDING_FILE
) -> DataFrame:
    """Load a manifest of readable files from :func:`inspect_files` as typed rows with file path and snapshot time.

    Paths are parsed once per file and then joined to the rows.
    """
    parts_by_schema = defaultdict(dict)
    for file in manifest.select(["file_path", "parts", "layouts"]).to_pylist():
        for part, schema in zip(file["parts"], file["layouts"]):
            parts_by_schema[schema][part] = file["file_path"]

    def read_parts(paths: list[str]) -> DataFrame:
        # Recursive lookup also disables partition discovery on name=value folders.
        df = spark.read.parquet(*paths, recursiveFileLookup=True)
        return df.select(
            F.col("_metadata.file_path").alias("uri"),
            *cast_landing_columns(df, content),
        )

    scans, path_lookup = zip(
        *(
            read_named_files(spark, read_parts, parts)
            for parts in parts_by_schema.values()
        )
    )
    df = reduce(DataFrame.unionByName, scans)
    path_lookup = pa.concat_tables(path_lookup)
    file_metadata_df = with_snapshot_time(
        spark.createDataFrame(path_lookup).withColumnRenamed("name", "file_path")
    )
    if path_lookup.num_rows <= FILES_PER_INSTALMENT:
        return df.join(F.broadcast(file_metadata_df), "uri", "left").drop("uri")
    return lookup_join(df, file_metadata_df, "uri", "left").drop("uri")


def failed_files(manifest: pa.Table) -> dict[str, str]:
    """Map the path of each failed file in a manifest to its error."""
    return {
        file["file_path"]: file["error"]
        for file in manifest.filter(manifest["error"].is_valid()).to_pylist()
    }


def scan_stage(spark: SparkSession, stage: str, prefix: str | None = None) -> DataFrame:
    """Read the staged track files, optionally under a prefix, as one typed DataFrame. Raise if any is unreadable."""
    if not (listing := list_track_files(spark, stage, prefix)).num_rows:
        return create_empty_df(spark, STAGE_SCAN)
    manifest = inspect_files(spark, listing).toArrow()
    if unreadable := failed_files(manifest):
        raise ValueError(
            f"{len(unreadable)} staged files cannot be read, among them {min(unreadable)}."
        )
    return read_files(spark, manifest).select(STAGE_SCAN.names)


def parse_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and the typed landing columns for the staged rows that came from Parquet files."""
    parquet_df = staged_df.where(F.col("file_path").endswith(STAGED_SUFFIX))
    return parquet_df.select("file_path", *cast_landing_columns(parquet_df))
