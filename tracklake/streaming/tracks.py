"""Streaming jobs that maintain tables derived from track rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.features import track_ids
from tracklake.operators.profiles import (
    MEAN_TYPES,
    TOTAL_TYPES,
    merge_totals_exprs,
    feature_totals,
    profile_means,
    profile_totals,
)
from tracklake.schemas import INT, LONG, STRING, TIME, build_schema
from tracklake.sources.catalog import read_source
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import cached, materialize
from tracklake.sources.tables import KeyedTable, filter_by_keys
from tracklake.streaming.jobs import StreamJob, replay_source

LIVE_PROFILE = build_schema(loaded_at=TIME, **TOTAL_TYPES, **MEAN_TYPES)
ENRICHMENT_QUEUE = build_schema(
    track_id=STRING, first_loaded_at=TIME, last_loaded_at=TIME, sightings=LONG
)
CURRENT_LISTS = build_schema(
    listener_id=LONG, track_id=STRING, loaded_at=TIME, list_rank=INT, popularity=LONG
)


def _with_means(totals: DataFrame) -> DataFrame:
    return totals.select("*", *profile_means())


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return _with_means(totals.groupBy("loaded_at").agg(*merge_totals_exprs()))


def profile_job(lake: Lake, tracks: DataFrame, features: DataFrame) -> StreamJob:
    """Build a job that maintains the snapshot profile, storing sums and counts to update the means incrementally."""
    table = KeyedTable(
        lake.spark, lake.path("live/snapshot_profile"), LIVE_PROFILE, ["loaded_at"]
    )
    totals_by_track = materialize(feature_totals(features))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(
            _with_means(profile_totals(batch_df, totals_by_track, ["loaded_at"])),
            _aggregate_totals,
            label,
        )

    return StreamJob(
        tracks.select("track_id", "popularity", "loaded_at"), table, write_batch
    )


def enrichment_queue_job(
    lake: Lake, tracks: DataFrame, features: DataFrame
) -> StreamJob:
    """Build a job that queues tracks missing features, including late arrivals, with their occurrence counts.

    Tracks are aggregated before the feature join, so even a hot key contributes only one row.
    """
    table = KeyedTable(
        lake.spark, lake.path("live/enrichment_queue"), ENRICHMENT_QUEUE, ["track_id"]
    )
    track_stats = (
        tracks.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count("*").alias("sightings"),
        )
    )
    enriched_ids = materialize(track_ids(features).orderBy("track_id"))

    def write_batch(df: DataFrame, label: str) -> None:
        with cached(df):
            table.upsert(
                df.join(
                    filter_by_keys(enriched_ids, df.select("track_id")),
                    "track_id",
                    "left_anti",
                ),
                label,
            )

    return StreamJob(track_stats, table, write_batch, "update")


def _get_latest_lists(rows: DataFrame) -> DataFrame:
    entries = rows.groupBy("listener_id", "loaded_at", "track_id").agg(
        F.min("list_rank").alias("list_rank"), F.max("popularity").alias("popularity")
    )
    latest_loads = rows.groupBy("listener_id").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    return entries.join(latest_loads, ["listener_id", "loaded_at"], "left_semi")


def current_lists_job(lake: Lake, tracks: DataFrame) -> StreamJob:
    """Build a job that replaces each listener's entire list with the latest one, ignoring late-arriving older lists."""
    table = KeyedTable(
        lake.spark, lake.path("live/current_lists"), CURRENT_LISTS, ["listener_id"]
    )
    valid_entries = tracks.dropna(subset=["track_id", "loaded_at"]).select(
        CURRENT_LISTS.names
    )
    return StreamJob(
        valid_entries,
        table,
        lambda batch_df, label: table.merge(batch_df, _get_latest_lists, label),
    )


def stream_snapshot_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all track rows and return the live snapshot profile."""
    tracks = replay_source(
        spark, sf_dir, "top_tracks", ["track_id", "popularity", "loaded_at"]
    )
    job = profile_job(
        Lake.scratch(spark), tracks, read_source(spark, sf_dir, "audio_features")
    )
    return job.catch_up().select("loaded_at", "paired_rows", *MEAN_TYPES)


def stream_enrichment_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all track rows and return the enrichment queue."""
    tracks = replay_source(spark, sf_dir, "top_tracks", ["track_id", "loaded_at"])
    return enrichment_queue_job(
        Lake.scratch(spark), tracks, read_source(spark, sf_dir, "audio_features")
    ).catch_up()


def stream_current_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all track rows and return each listener's current list."""
    tracks = replay_source(spark, sf_dir, "top_tracks", CURRENT_LISTS.names)
    return current_lists_job(Lake.scratch(spark), tracks).catch_up()
