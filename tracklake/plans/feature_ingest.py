"""Write fetched audio features to landing files and load them into the features table.

Only tracks without a feature row are landed, since a duplicate row would double a track's weight in the profiles.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.functions.times import (
    format_timestamp_token,
    landing_key,
    timestamp_literal,
)
from tracklake.operators.features import exclude_matching_tracks
from tracklake.operators.ranking import max_row_per_key
from tracklake.operators.responses import accepted, parse_features
from tracklake.operators.stage_state import loaded_paths
from tracklake.plans.ingest import failed_lookups, quarantine
from tracklake.plans.load import REPLAY_LOAD_TIME, LoadReport, StageLoad
from tracklake.plans.steps import run_concurrently
from tracklake.schemas import (
    AUDIO_FEATURES,
    FEATURE_TYPES,
    FEATURES,
    LANDING_FILE,
    STRING,
    build_schema,
)
from tracklake.sources import files, stage
from tracklake.sources.catalog import read_source
from tracklake.sources.lake import Lake, validate_prefix, get_committed_entries
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import Table

log = logging.getLogger(__name__)

FEATURES_PREFIX = "audio-features"

# Schema of a landing file. The load time is encoded only in the file path.
FEATURE_FILE_SCHEMA = build_schema(track_id=STRING, **FEATURE_TYPES)
FEATURES_WITH_LINEAGE_SCHEMA = StructType(
    [*AUDIO_FEATURES, *build_schema(landing_key=STRING)]
)

_TRACK_ONLY_SCHEMA = StructType(
    [field for field in LANDING_FILE if field.name not in FEATURE_FILE_SCHEMA.names]
)


@dataclass(frozen=True)
class FeatureIngestReport:
    """A run's landed row count, the total number of quarantined lookups, and the load report."""

    landed: int
    unusable: int
    load: LoadReport


def features_with_lineage(lake: Lake) -> Table:
    """Return the features table with its ``landing_key`` column, which is null for rows from other sources."""
    return Table(lake.spark, lake.audio_features.path, FEATURES_WITH_LINEAGE_SCHEMA)


def _mark_feature_prefix(lake: Lake, prefix: str) -> None:
    """Mark a stage prefix as containing feature files so that track loads skip it."""
    if validate_prefix(prefix) in stage.list_feature_prefixes(lake.spark, lake.stage):
        return
    if prefix == lake.prefix or _contains_track_files(lake, prefix):
        raise ValueError(f"The landing prefix {prefix!r} is used for tracks.")
    files.touch(lake.spark, files.join_path(lake.stage, prefix, stage.FEATURES_MARKER))


def _contains_track_files(lake: Lake, prefix: str) -> bool:
    if not (
        listing := stage.list_staged_files(lake.spark, lake.stage, prefix)
    ).num_rows:
        return False
    return (
        not stage.inspect_files(lake.spark, listing, content=_TRACK_ONLY_SCHEMA)
        .filter("error IS NULL")
        .isEmpty()
    )


def _loaded_feature_paths(lake: Lake) -> DataFrame:
    return loaded_paths(
        get_committed_entries(lake.feature_history, lake.audio_features)
    )


def _unique_landing_path(lake: Lake, run_at: datetime, prefix: str) -> str:
    """Return a run's landing path. Files are tracked by path, so a unique subfolder is added on collision."""
    key = (
        lake.spark.sql("SELECT 1")
        .select(landing_key(format_timestamp_token(timestamp_literal(run_at)), prefix))
        .first()[0]
    )
    path = files.join_path(lake.stage, key)
    if (
        not files.exists(lake.spark, path)
        and _loaded_feature_paths(lake).filter(F.col("file_path") == key).isEmpty()
    ):
        return path
    folder, _, file_name = path.rpartition("/")
    return files.join_path(folder, f"delivery={uuid.uuid4().hex}", file_name)


def land_features(
    lake: Lake, parsed: DataFrame, run_at: datetime, prefix: str = FEATURES_PREFIX
) -> int:
    """Land the latest valid parsed response for each track without features and return the row count.

    The highest ``response_id`` breaks ties on ``fetched_at``. No file is written if there are no rows.
    """
    latest = max_row_per_key(
        accepted(parsed), ["track_id"], ["fetched_at", "response_id", *FEATURES]
    )
    new_features = materialize(
        exclude_matching_tracks(latest, lake.audio_features.read()).select(
            FEATURE_FILE_SCHEMA.names
        )
    )
    if row_count := new_features.count():
        _mark_feature_prefix(lake, prefix)
        new_features.write.parquet(_unique_landing_path(lake, run_at, prefix))
    return row_count


def load_features(lake: Lake, prefix: str = FEATURES_PREFIX) -> LoadReport:
    """Append pending files under the prefix to the features table, deriving ``loaded_at`` from each file path."""
    if not (
        listing := stage.list_staged_files(
            lake.spark, lake.stage, validate_prefix(prefix)
        )
    ).num_rows:
        return LoadReport()
    _mark_feature_prefix(lake, prefix)
    key_col = F.regexp_replace("file_path", "/delivery=[0-9a-f]{32}/", "/")
    loader = StageLoad(
        FEATURE_FILE_SCHEMA,
        features_with_lineage(lake),
        lake.feature_history,
        derived={"landing_key": key_col},
    )
    return loader.run(
        lake.spark.createDataFrame(listing).join(
            _loaded_feature_paths(lake), "file_path", "left_anti"
        )
    )


def ingest_features(
    lake: Lake, responses: DataFrame, run_at: datetime, prefix: str = FEATURES_PREFIX
) -> FeatureIngestReport:
    """Land and load missing features, and quarantine each invalid response with its track ID.

    Files from an interrupted run, even a partial landing, are loaded first so those tracks are not landed again.
    """
    recovery_report = load_features(lake, prefix)
    rejected_body = F.when(F.col("reason").isNotNull(), F.col("body"))
    parsed = materialize(parse_features(responses).withColumn("body", rejected_body))
    landed_count, quarantined_count = run_concurrently(
        lake.spark,
        lambda: land_features(lake, parsed, run_at, prefix),
        lambda: quarantine(lake, failed_lookups(parsed))
        .filter(F.col("endpoint") == "features")
        .count(),
    )
    if quarantined_count:
        log.warning(
            "%d lookups are unusable; their track ids are in the quarantine of %s.",
            quarantined_count,
            lake.root,
        )
    return FeatureIngestReport(
        landed_count,
        quarantined_count,
        (
            recovery_report + load_features(lake, prefix)
            if landed_count
            else recovery_report
        ),
    )


def ingest_audio_features(
    spark: SparkSession,
    sf_dir: str,
    prefix: str = FEATURES_PREFIX,
    run_at: datetime = REPLAY_LOAD_TIME,
) -> DataFrame:
    """Ingest the logged lookups into a copy of the features table and return it with each new row's landing key."""
    lake = Lake.scratch(spark)
    lake.audio_features.replace(read_source(spark, sf_dir, "audio_features"))
    ingest_features(
        lake, read_source(spark, sf_dir, "feature_responses"), run_at, prefix
    )
    return features_with_lineage(lake).read()
