"""Analyst-facing model tables: two staging tables and the snapshot profile.

Each model is fully refreshed from the raw tables, independently of the others. The new version is written
alongside the old one, and the catalog location is updated once the write completes. The lake itself tracks
the current version, so later sessions can find it without a persistent catalog.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.operators.features import build_feature_history
from tracklake.operators.profiles import profile_by_snapshot
from tracklake.plans.steps import run_concurrently
from tracklake.schemas import AUDIO_FEATURES
from tracklake.sources import files
from tracklake.sources.catalog import Sources, folder_sources, read_source
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import Table

STAGED_TRACKS = "stg_top_tracks"
STAGED_FEATURES = "stg_audio_features"
PROFILE_MODEL = "inter_top_weekly_audio_features"

AUDIT_PHASES = ["before", "after"]


@dataclass(frozen=True)
class Model:
    """A model's target database and build function."""

    database: str
    build: Callable[[Sources], DataFrame]


def _build_staged_tracks(source: Sources) -> DataFrame:
    return source("top_tracks").select(
        "track_id", "track_name", "artists_name", "popularity", "loaded_at"
    )


def _build_staged_features(source: Sources) -> DataFrame:
    return source("audio_features").select(AUDIO_FEATURES.names)


def _build_profile(source: Sources) -> DataFrame:
    return profile_by_snapshot(source("top_tracks"), source("audio_features"))


MODELS = {
    STAGED_TRACKS: Model("staging", _build_staged_tracks),
    STAGED_FEATURES: Model("staging", _build_staged_features),
    PROFILE_MODEL: Model("inter", _build_profile),
}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _register_table(lake: Lake, database: str, name: str, location: str) -> str:
    """Create a catalog table or update its location, and return its qualified name."""
    spark = lake.spark
    catalog_database = lake.database(database)
    full_name = f"`{catalog_database}`.`{name}`"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{catalog_database}` LOCATION {_quote_sql_string(lake.path(database))}"
    )
    if spark.catalog.tableExists(full_name):
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION {_quote_sql_string(location)}")
        spark.catalog.refreshTable(full_name)
    else:
        spark.catalog.createTable(full_name, location, "parquet")
    return f"{catalog_database}.{name}"


def publish_table(lake: Lake, database: str, name: str, df: DataFrame) -> DataFrame:
    """Overwrite ``database.name`` and return the written rows. Scratch lakes skip catalog registration."""
    table = Table(lake.spark, lake.path(database, name), df.schema)
    change = table.replace(df)
    if not lake.is_scratch:
        _register_table(lake, database, name, change.path)
    return table.rows_of(change)


def _get_current_model_paths(lake: Lake) -> dict[str, str]:
    tables = {
        name: Table(lake.spark, lake.path(model.database, name), StructType())
        for name, model in MODELS.items()
    }
    return {
        name: path for name, table in tables.items() for path in table.live_folders()
    }


def register_models(lake: Lake) -> dict[str, str]:
    """Register each materialized model's current version in the session catalog and return the qualified names."""
    return {
        name: _register_table(lake, MODELS[name].database, name, path)
        for name, path in _get_current_model_paths(lake).items()
    }


def read_model(lake: Lake, name: str) -> DataFrame:
    """Read the current version of a materialized model, bypassing the catalog."""
    if not (path := _get_current_model_paths(lake).get(name)):
        raise FileNotFoundError(f"{lake.root} has no stored model {name}.")
    return lake.spark.read.parquet(files.literal(path))


def refresh(
    lake: Lake, select: Iterable[str] | None = None, sources: Sources | None = None
) -> dict[str, DataFrame]:
    """Rebuild the selected models (default: all) from ``sources`` (default: the lake's raw tables)."""
    names = list(MODELS if select is None else dict.fromkeys(select))
    if unknown := [name for name in names if name not in MODELS]:
        raise ValueError(
            f"Unknown models {unknown}; the models are {', '.join(MODELS)}."
        )

    def rebuild(name: str) -> DataFrame:
        return publish_table(
            lake,
            MODELS[name].database,
            name,
            MODELS[name].build(sources or lake.source),
        )

    return dict(
        zip(
            names,
            run_concurrently(lake.spark, *(partial(rebuild, name) for name in names)),
        )
    )


def describe_models(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each model's row count, column count and load timestamps."""
    summaries = [
        df.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_distinct("loaded_at").alias("load_times"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        for name, df in model_dfs.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def read_snapshot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count and mean popularity per model and load timestamp, using only the lake's root path."""
    lake = Lake(spark, root)
    popularity_cols = {
        STAGED_TRACKS: F.col("popularity"),
        STAGED_FEATURES: F.lit(None).cast("double"),
        PROFILE_MODEL: F.col("avg_popularity"),
    }
    summaries = [
        read_model(lake, name)
        .groupBy(F.lit(name).alias("model"), "loaded_at")
        .agg(F.count("*").alias("rows"), F.avg(popularity_col).alias("popularity"))
        for name, popularity_col in popularity_cols.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def refresh_with_audit(lake: Lake, sources: Sources | None = None) -> DataFrame:
    """Rebuild all models and compare their statistics before and after, per model and load timestamp.

    A load timestamp missing from one phase gets a row count of 0 for that phase. Raises if a model was never built.
    """
    before_df = materialize(read_snapshot_stats(lake.spark, lake.root)).withColumn(
        "reading", F.lit("before")
    )
    refresh(lake, sources=sources)
    after_df = read_snapshot_stats(lake.spark, lake.root).withColumn(
        "reading", F.lit("after")
    )
    return (
        before_df.unionByName(after_df)
        .groupBy("model", "loaded_at")
        .pivot("reading", AUDIT_PHASES)
        .agg(F.max("rows").alias("rows"), F.max("popularity").alias("popularity"))
        .select(
            "model",
            "loaded_at",
            *(
                F.coalesce(f"{phase}_rows", F.lit(0)).alias(f"rows_{phase}")
                for phase in AUDIT_PHASES
            ),
            *(
                F.col(f"{phase}_popularity").alias(f"popularity_{phase}")
                for phase in AUDIT_PHASES
            ),
        )
    )


def _rebuild_model(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return refresh(Lake.scratch(spark), [name], folder_sources(spark, sf_dir))[name]


def stg_top_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the tracks staging table: the five modelled columns of every raw row."""
    return _rebuild_model(spark, sf_dir, STAGED_TRACKS)


def stg_audio_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the features staging table: the track ID, 13 features and load timestamp of every raw row."""
    return _rebuild_model(spark, sf_dir, STAGED_FEATURES)


def snapshot_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the profile model: the average audio features of each top-tracks snapshot."""
    return _rebuild_model(spark, sf_dir, PROFILE_MODEL)


def materialize_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the profile, register it in a scratch lake's own ``inter`` database and read it back by table name."""
    lake = Lake.scratch(spark)
    refresh(lake, [PROFILE_MODEL], folder_sources(spark, sf_dir))
    return spark.table(register_models(lake)[PROFILE_MODEL])


def refresh_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all three models and return a summary of each."""
    return describe_models(
        refresh(Lake.scratch(spark), sources=folder_sources(spark, sf_dir))
    )


def feature_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the SCD Type 2 history of each track's features, with one validity period per version."""
    history_df = build_feature_history(read_source(spark, sf_dir, "audio_features"))
    return publish_table(Lake.scratch(spark), "inter", "feature_versions", history_df)
