"""The two scheduled pipelines that ingest fetched responses and rebuild the models.

Each step derives its pending work from the stored tables, so a run needs no checkpoint of its own and
can simply be restarted after an interruption.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans.ingest import IngestReport, ingest, land_responses
from tracklake.plans.load import (
    REPLAY_LOAD_TIME,
    LoadReport,
    load_feature_csv,
    load_stage,
)
from tracklake.plans.models import STAGED_TRACKS, refresh
from tracklake.plans.steps import run_with_retries, run_concurrently
from tracklake.sources.catalog import read_source
from tracklake.sources.lake import Lake


@dataclass(frozen=True)
class DailyReport:
    """Result of a daily run: a load report for each raw table and the rebuilt models."""

    tracks: IngestReport
    features: LoadReport
    models: dict[str, DataFrame]


def run_daily(
    lake: Lake, responses: DataFrame, csv_dir: str, load_time: datetime
) -> DailyReport:
    """Ingest responses and pending files, backfill missing features from CSV files, and rebuild the models."""
    tracks_report, features_report = run_concurrently(
        lake.spark,
        lambda: ingest(lake, responses),
        lambda: load_feature_csv(lake, csv_dir, load_time, only_missing=True),
    )
    return DailyReport(tracks_report, features_report, refresh(lake))


def run_orchestrated(
    lake: Lake, responses: DataFrame, load_time: datetime, retries: int = 1
) -> DataFrame:
    """Land the responses, load all pending files as one snapshot, and return the rebuilt tracks staging table.

    Failed tasks are retried. Once retries are exhausted, the error is raised and downstream tasks do not run.
    """
    run_with_retries("land", lambda: land_responses(lake, responses), retries)
    run_with_retries("load", lambda: load_stage(lake, load_time), retries)
    return run_with_retries("refresh", lambda: refresh(lake, [STAGED_TRACKS]), retries)[
        STAGED_TRACKS
    ]


def orchestrated_ingest_run(
    spark: SparkSession, sf_dir: str, load_time: datetime = REPLAY_LOAD_TIME
) -> DataFrame:
    """Run the orchestrated pipeline on a copy of the stored tracks and return the tracks staging table."""
    lake = Lake.scratch(spark)
    lake.top_tracks.replace(read_source(spark, sf_dir, "top_tracks"))
    return run_orchestrated(
        lake, read_source(spark, sf_dir, "list_responses"), load_time
    )
