"""Dimension tables with one current row per track, maintained by batch upserts.

Each merge keeps the maximum of the existing and incoming rows under a total ordering. Merges are therefore
idempotent and independent of batch boundaries and order, and an interrupted merge can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.operators.feature_csv import accepted_lines
from tracklake.operators.lists import lookback_cutoff
from tracklake.operators.profiles import profile_by_snapshot
from tracklake.operators.ranking import max_row_per_key
from tracklake.operators.responses import accepted, parse_features
from tracklake.schemas import AUDIO_FEATURES, FEATURES, LONG, STRING, TIME, build_schema
from tracklake.sources.catalog import folder_sources, read_source
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import KeyedTable

CURRENT_FEATURES_SCHEMA = StructType(
    [*AUDIO_FEATURES, *build_schema(source=STRING, response_id=LONG)]
)
TRACK_DIMENSION_SCHEMA = build_schema(
    track_id=STRING,
    track_name=STRING,
    artists_name=STRING,
    popularity=LONG,
    first_loaded_at=TIME,
    last_loaded_at=TIME,
)


def current_features(lake: Lake) -> KeyedTable:
    """Return the table of each track's latest features."""
    return KeyedTable(
        lake.spark,
        lake.path("dimensions/features"),
        CURRENT_FEATURES_SCHEMA,
        ["track_id"],
    )


def track_dimension(lake: Lake) -> KeyedTable:
    """Return the table of each track's latest title, artists and popularity."""
    return KeyedTable(
        lake.spark, lake.path("dimensions/tracks"), TRACK_DIMENSION_SCHEMA, ["track_id"]
    )


def _latest_features(candidates: DataFrame) -> DataFrame:
    # Raw table rows have a null response_id, which sorts lowest, so API responses win ties on loaded_at.
    return max_row_per_key(
        candidates, ["track_id"], ["loaded_at", "response_id", *FEATURES, "source"]
    )


def _stored_candidates(features: DataFrame) -> DataFrame:
    lineage_columns = {
        "source": F.lit("table"),
        "response_id": F.lit(None).cast("long"),
    }
    return features.dropna(subset="track_id").withColumns(lineage_columns)


def _fetched_candidates(responses: DataFrame) -> DataFrame:
    valid_responses = accepted(parse_features(responses)).withColumnRenamed(
        "fetched_at", "loaded_at"
    )
    return valid_responses.withColumn("source", F.lit("api")).select(
        CURRENT_FEATURES_SCHEMA.names
    )


def merge_feature_rows(table: KeyedTable, features: DataFrame, label: str = "") -> None:
    """Upsert rows from the raw features table."""
    table.merge(_stored_candidates(features), _latest_features, label)


def merge_feature_responses(
    table: KeyedTable, responses: DataFrame, label: str = ""
) -> None:
    """Upsert features from valid API responses, ignoring failed ones."""
    table.merge(_fetched_candidates(responses), _latest_features, label)


def best_available_features(
    features: DataFrame, responses: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each track's latest features from the raw table or the API, falling back to its last CSV line."""
    primary = _stored_candidates(features).unionByName(_fetched_candidates(responses))
    fallback = (
        accepted_lines(lines)
        .dropna(subset="track_id")
        .select("track_id", "file_name", "line_no", *FEATURES)
    )
    is_primary = F.col("source").isNotNull().alias("is_known")
    order_by = [
        is_primary,
        "loaded_at",
        "response_id",
        "file_name",
        "line_no",
        *FEATURES,
    ]
    best_features = max_row_per_key(
        primary.unionByName(fallback, allowMissingColumns=True), ["track_id"], order_by
    )
    return best_features.select("track_id", *FEATURES)


def _latest_tracks(candidates: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("last_loaded_at", "popularity", "track_name", "artists_name")
    ).alias("latest")
    merged = candidates.groupBy("track_id").agg(
        F.min("first_loaded_at").alias("first_loaded_at"), latest
    )
    return merged.select("track_id", "first_loaded_at", "latest.*")


def merge_tracks(table: KeyedTable, tracks: DataFrame, label: str = "") -> None:
    """Upsert track rows. A late-arriving snapshot can move ``first_loaded_at`` back but never overwrites newer data."""
    # Selecting the latest row requires a sort. Hash-aggregating first reduces its input to a few variants per track.
    variants = tracks.dropna(subset="track_id").groupBy(
        "track_id", "track_name", "artists_name", "popularity"
    )
    aggregated = variants.agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    table.merge(aggregated, _latest_tracks, label)


def build_track_dimension(
    table: KeyedTable, tracks: DataFrame, recent_days: int = 14
) -> None:
    """Backfill the full history, merging recent days first so the table is usable sooner."""
    cutoff = lookback_cutoff(tracks, recent_days)
    merge_tracks(table, tracks.filter(F.col("loaded_at") > cutoff))
    merge_tracks(
        table,
        tracks.filter((F.col("loaded_at") <= cutoff) | F.col("loaded_at").isNull()),
    )


def update_dimensions(lake: Lake) -> int:
    """Incrementally merge new raw table commits into both dimensions and return the number of commits merged."""
    feeds = (
        ("tracks", lake.top_tracks, track_dimension(lake), merge_tracks),
        ("features", lake.audio_features, current_features(lake), merge_feature_rows),
        (
            "responses",
            lake.feature_responses,
            current_features(lake),
            merge_feature_responses,
        ),
    )
    merged_count = 0
    for name, raw_table, table, merge_fn in feeds:
        # Each merge's label records the last raw table version it processed.
        watermark = max(
            (
                int(change.label.removeprefix(f"{name}-"))
                for change in table.changes(f"{name}-*")
            ),
            default=0,
        )
        if (latest_version := raw_table.last_number()) > watermark:
            merge_fn(table, raw_table.read_after(watermark), f"{name}-{latest_version}")
            merged_count += latest_version - watermark
    return merged_count


def features_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest feature row per track from the raw table and the logged lookups."""
    table = current_features(Lake.scratch(spark))
    merge_feature_rows(table, read_source(spark, sf_dir, "audio_features"))
    merge_feature_responses(table, read_source(spark, sf_dir, "feature_responses"))
    return table.read().drop("response_id")


def track_dimension_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per track with its latest title, artists and popularity, and its first and last load times."""
    table = track_dimension(Lake.scratch(spark))
    build_track_dimension(table, read_source(spark, sf_dir, "top_tracks"))
    return table.read()


def enriched_snapshot_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the snapshot profile enriched with API lookups and CSV fallbacks, counting each listed track once."""
    source = folder_sources(spark, sf_dir)
    features = best_available_features(
        source("audio_features"),
        source("feature_responses"),
        source("feature_csv_lines"),
    )
    return profile_by_snapshot(source("top_tracks"), materialize(features))
