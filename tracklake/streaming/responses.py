"""Streaming jobs over the request and response logs, where rows can be duplicated or arrive days late."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tracklake.functions.calls import DENIED_STATUSES, THROTTLED_STATUS, call_failed
from tracklake.functions.times import truncate_to_day
from tracklake.operators.responses import rejected, track_rows, trim_lists
from tracklake.schemas import (
    DOUBLE,
    INT,
    LIST_RESPONSES,
    LONG,
    STRING,
    TIME,
    build_schema,
)
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import cached
from tracklake.sources.tables import KeyedTable, Table
from tracklake.streaming.jobs import StreamJob, deduplicate_stream, replay_source

# Maximum gap between consecutive failures in the same episode. Set to 36 hours so that failures from
# successive nightly runs are grouped together.
EPISODE_GAP = timedelta(hours=36)

STREAMED_TRACKS = build_schema(
    request_id=LONG,
    list_rank=INT,
    listener_id=LONG,
    time_range=STRING,
    loaded_at=TIME,
    track_id=STRING,
    track_name=STRING,
    artists_name=STRING,
    popularity=LONG,
)
STREAMED_REJECTS = StructType([*LIST_RESPONSES, *build_schema(reason=STRING)])
ERROR_WINDOWS = build_schema(
    window_start=TIME,
    window_end=TIME,
    calls=LONG,
    failures=LONG,
    throttled=LONG,
    failure_rate=DOUBLE,
    alert=BooleanType(),
)
FAILURE_EPISODES = build_schema(
    listener_id=LONG,
    first_failed_at=TIME,
    last_failed_at=TIME,
    failures=LONG,
    denied=LONG,
)
REQUEST_OUTCOMES = build_schema(
    request_id=LONG,
    listener_id=LONG,
    sent_at=TIME,
    outcome=STRING,
    status=INT,
    latency_ms=LONG,
)


def get_quarantine_table(lake: Lake) -> Table:
    """Return the quarantine table for responses rejected during streaming ingestion."""
    return Table(
        lake.spark, lake.path("quarantine/streamed_responses"), STREAMED_REJECTS
    )


def ingest_job(lake: Lake, responses: DataFrame) -> StreamJob:
    """Build a job that deduplicates list responses, appends tracks from valid ones and quarantines the rest."""
    table = Table(lake.spark, lake.path("live/tracks"), STREAMED_TRACKS)
    quarantine = get_quarantine_table(lake)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            if quarantine.last_label() != label:
                quarantine.append(rejected(batch_df), label)
            table.append(track_rows(batch_df), label)
        quarantine.fold()
        table.fold()

    return StreamJob(
        deduplicate_stream(trim_lists(responses), "request_id"), table, write_batch
    )


def error_windows_job(
    lake: Lake,
    responses: DataFrame,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    alert_above: float = 0.5,
) -> StreamJob:
    """Build a job that counts feature lookups per sliding window and flags failure rates above ``alert_above``."""
    table = KeyedTable(
        lake.spark, lake.path("live/error_windows"), ERROR_WINDOWS, ["window_start"]
    )
    failure_rate = F.col("failures") / F.col("calls")
    calls = responses.select(
        "response_id", "fetched_at", "status", call_failed().alias("failed")
    )
    window_stats = (
        deduplicate_stream(calls, "response_id")
        .groupBy(F.window("fetched_at", length, slide))
        .agg(
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failures"),
            F.count_if(F.col("status") == THROTTLED_STATUS).alias("throttled"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "failure_rate": failure_rate,
                "alert": failure_rate > alert_above,
            }
        )
    )
    return StreamJob(window_stats, table, table.upsert, "update")


def _merge_episodes(episodes: DataFrame, group_col: str) -> DataFrame:
    merged_episodes = episodes.groupBy("listener_id", group_col).agg(
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failures").alias("failures"),
        F.sum("denied").alias("denied"),
    )
    return merged_episodes.drop(group_col)


def join_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each listener's episodes that overlap or are at most ``EPISODE_GAP`` apart.

    Episodes that start on the same day always merge. Pre-aggregating them map-side limits the window input to
    one row per listener per day, even for a listener whose calls fail in a tight loop.
    """
    daily_episodes = _merge_episodes(
        episodes.withColumn("day", truncate_to_day("first_failed_at")), "day"
    )
    listener_window = Window.partitionBy("listener_id").orderBy("first_failed_at")
    previous_end = F.max("last_failed_at").over(
        listener_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = daily_episodes.withColumn(
        "starts", F.col("first_failed_at") - previous_end > F.lit(EPISODE_GAP)
    )
    return _merge_episodes(
        flagged_df.withColumn("episode", F.count_if("starts").over(listener_window)),
        "episode",
    )


def failure_episodes_job(lake: Lake, responses: DataFrame) -> StreamJob:
    """Build a job that sessionizes failed list fetches per listener. A late failure can merge two stored episodes."""
    table = KeyedTable(
        lake.spark,
        lake.path("live/failure_episodes"),
        FAILURE_EPISODES,
        ["listener_id"],
    )
    failed_responses = responses.filter(call_failed()).select(
        "request_id", "listener_id", "fetched_at", "status"
    )
    initial_episodes = deduplicate_stream(failed_responses, "request_id").select(
        "listener_id",
        F.col("fetched_at").alias("first_failed_at"),
        F.col("fetched_at").alias("last_failed_at"),
        F.lit(1).alias("failures"),
        F.when(F.col("status").isin(*DENIED_STATUSES), 1).otherwise(0).alias("denied"),
    )
    return StreamJob(
        initial_episodes,
        table,
        lambda batch_df, label: table.merge(batch_df, join_episodes, label),
    )


def request_match_job(
    lake: Lake,
    requests: DataFrame,
    responses: DataFrame,
    timely: timedelta = timedelta(seconds=10),
) -> StreamJob:
    """Build a job that upserts each request's outcome and latency.

    An ``overdue`` outcome is corrected if a response fetched within ``timely`` is delivered later.
    A stream-stream outer join requires a watermark. Aggregating the union by request ID avoids that, handles
    either side arriving first, and is idempotent under duplicate delivery.
    """
    table = KeyedTable(
        lake.spark, lake.path("live/request_outcomes"), REQUEST_OUTCOMES, ["request_id"]
    )
    events = requests.select("request_id", "listener_id", "sent_at").unionByName(
        responses.select("request_id", "fetched_at", "status"), allowMissingColumns=True
    )
    latency = F.col("fetched_at") - F.col("sent_at")
    is_on_time = latency.between(F.lit(timedelta(0)), F.lit(timely))
    outcomes = (
        events.groupBy("request_id")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("listener_id", "sent_at", "fetched_at", "status")
            )
        )
        .filter(F.col("sent_at").isNotNull())
        .select(
            "request_id",
            "listener_id",
            "sent_at",
            F.when(is_on_time, "answered").otherwise("overdue").alias("outcome"),
            F.when(is_on_time, F.col("status")).alias("status"),
            F.when(
                is_on_time, F.floor(latency.cast("decimal(18,6)") * 1000).cast("long")
            ).alias("latency_ms"),
        )
    )
    return StreamJob(outcomes, table, table.upsert, "update")


def stream_response_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the list response log and return the tracks ingested from valid responses."""
    return ingest_job(
        Lake.scratch(spark), replay_source(spark, sf_dir, "list_responses")
    ).catch_up()


def stream_fetch_error_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feature response log and return error metrics and alerts per ten-minute window."""
    responses = replay_source(
        spark,
        sf_dir,
        "feature_responses",
        ["response_id", "fetched_at", "status", "error"],
    )
    return error_windows_job(Lake.scratch(spark), responses).catch_up()


def stream_failure_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the list response log and return each listener's failure episodes."""
    columns = ["request_id", "listener_id", "fetched_at", "status", "error"]
    return failure_episodes_job(
        Lake.scratch(spark), replay_source(spark, sf_dir, "list_responses", columns)
    ).catch_up()


def stream_request_response_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the request and response logs and return whether each request was answered on time."""
    requests = replay_source(
        spark, sf_dir, "list_requests", ["request_id", "listener_id", "sent_at"]
    )
    responses = replay_source(
        spark, sf_dir, "list_responses", ["request_id", "fetched_at", "status"]
    )
    return request_match_job(Lake.scratch(spark), requests, responses).catch_up()
