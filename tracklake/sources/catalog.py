"""Resolve logical source names to raw tables.

A source directory (``sf_dir`` throughout the library) stores each table as ``NAME.parquet``. A lake root is
also accepted, so every report can run on the tables that the jobs maintain.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklake.schemas import get_source_schema
from tracklake.sources import files
from tracklake.sources.lake import Lake

Sources = Callable[[str], DataFrame]
"""Resolves a logical source name such as ``top_tracks`` to a DataFrame."""


def source_path(sf_dir: str, name: str) -> str:
    """Return a source table's ``NAME.parquet`` path, which may be a file or a directory."""
    return files.join_path(sf_dir, f"{name}.parquet")


def read_source(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from a source directory with its declared schema. Raises if the table does not exist."""
    if files.exists(spark, path := source_path(sf_dir, name)):
        return spark.read.schema(get_source_schema(name)).parquet(files.literal(path))
    if Lake.lies_at(spark, sf_dir):
        return Lake(spark, sf_dir).source(name)
    raise FileNotFoundError(
        f"{sf_dir} has no {name}.parquet and is not the root of a lake."
    )


def folder_sources(spark: SparkSession, sf_dir: str) -> Sources:
    """Return a resolver that reads tables from a source directory."""
    return partial(read_source, spark, sf_dir)


def catalog_sources(
    spark: SparkSession, tables: Mapping[str, str], fallback: Sources | None = None
) -> Sources:
    """Return a resolver for catalog tables, e.g. ``{"top_tracks": "raw.top_tracks"}``. Other names use ``fallback``."""
    return lambda name: (
        fallback(name) if fallback and name not in tables else spark.table(tables[name])
    )


def read_tracks_and_features(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw ``top_tracks`` and ``audio_features`` tables from a source directory."""
    return read_source(spark, sf_dir, "top_tracks"), read_source(
        spark, sf_dir, "audio_features"
    )


def source_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the full raw tracks table by its logical name."""
    return read_source(spark, sf_dir, "top_tracks")
