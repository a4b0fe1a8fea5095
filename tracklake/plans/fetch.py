"""Jobs that call the API. Responses are persisted before use, so downstream steps never repeat a call."""

import logging
import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.calls import NO_RESPONSE, THROTTLED_STATUS
from tracklake.functions.times import timestamp_literal
from tracklake.operators.days import prune_days_before
from tracklake.operators.features import exclude_matching_tracks, track_ids
from tracklake.operators.instalments import split_into_batches
from tracklake.operators.joins import lookup_join
from tracklake.operators.pending import find_pending_loads
from tracklake.operators.ranking import max_row_per_key, add_row_index
from tracklake.operators.responses import (
    DAILY_TIME_RANGE,
    LIST_LIMIT,
    LONGER_TIME_RANGES,
    MAX_LIST_LIMIT,
    accepted,
    parse_features,
    parse_lists,
    rejected,
    track_rows,
)
from tracklake.schemas import AUDIO_FEATURES, INT, STRING, build_schema
from tracklake.sources.catalog import read_source, read_tracks_and_features
from tracklake.sources.lake import Lake
from tracklake.sources.scratch import materialize
from tracklake.sources.service import URL_VARIABLE, ServiceLimits, ServiceClient
from tracklake.sources.tables import create_empty_df
from tracklake.sources.transports import ReplayTransport

log = logging.getLogger(__name__)

FAILED_LOOKUPS_SCHEMA = build_schema(
    track_id=STRING, reason=STRING, status=INT, error=STRING
)


@dataclass(frozen=True)
class EnrichmentReport:
    """The result of an enrichment. ``status`` is ``ok``, ``partial``, ``failed`` or ``nothing_pending``."""

    status: str
    features: DataFrame
    failures: DataFrame


def plan_requests(
    lake: Lake,
    listeners: DataFrame,
    run_at: datetime,
    time_range: str = DAILY_TIME_RANGE,
    limit: int = LIST_LIMIT,
) -> DataFrame:
    """Build a list request with a new ID for each listener whose call for this run is missing or was throttled."""
    if (
        time_range not in (DAILY_TIME_RANGE, *LONGER_TIME_RANGES)
        or not 1 <= limit <= MAX_LIST_LIMIT
    ):
        raise ValueError(f"The service has no {time_range!r} list of {limit} tracks.")
    responses = lake.list_responses.read()
    params = {
        "time_range": F.lit(time_range),
        "list_limit": F.lit(limit),
        "run_at": timestamp_literal(run_at),
    }
    completed = responses.filter(
        (F.col("run_at") == params["run_at"]) & (F.col("time_range") == time_range)
    )
    completed = completed.filter(~F.col("status").eqNullSafe(THROTTLED_STATUS))
    pending = materialize(listeners.select("listener_id").distinct()).join(
        completed, "listener_id", "left_anti"
    )
    first_id = (responses.agg(F.max("request_id")).first()[0] or 0) + 1
    indexed = add_row_index(pending, ["listener_id"], "place")
    return indexed.select(
        (F.col("place") + first_id).alias("request_id"), "listener_id"
    ).withColumns(params)


def fetch_lists(lake: Lake, requests: DataFrame, client: ServiceClient) -> DataFrame:
    """Send the requests that have no stored result yet and return their persisted results."""
    table = lake.list_responses
    pending = requests.drop("sent_at").join(table.read(), "request_id", "left_anti")
    batches = split_into_batches(pending, "request_id", client.limits.calls_per_write)
    return table.rows_of(
        *(table.append(client.fetch_lists(batch)) for batch in batches)
    )


def fetch_features(lake: Lake, tracks: DataFrame, client: ServiceClient) -> DataFrame:
    """Look up each distinct track once and return the persisted results. Response IDs increase across fetches."""
    table, commits = lake.feature_responses, []
    last_id, latest_responses = 0, table.read()
    for batch in split_into_batches(
        track_ids(tracks), "track_id", client.limits.calls_per_write
    ):
        last_id = latest_responses.agg(F.max("response_id")).first()[0] or last_id
        response_id = F.monotonically_increasing_id() + last_id + 1
        commits.append(
            table.append(
                client.fetch_features(batch).withColumn("response_id", response_id)
            )
        )
        latest_responses = table.rows_of(commits[-1])
    return table.rows_of(*commits)


def look_up_features(lake: Lake, tracks: DataFrame, client: ServiceClient) -> DataFrame:
    """Return one parsed result per distinct ``track_id``, calling the API only if no valid response is cached.

    A stored response is reused if it was fetched at or after the track's ``since``, or if ``since`` is null.
    """
    table = lake.feature_responses
    if not table.last_number():
        return parse_features(fetch_features(lake, tracks, client))
    valid_responses = accepted(
        parse_features(lookup_join(table.read(), tracks, "track_id"))
    )
    fresh = valid_responses.filter(
        F.col("since").isNull() | (F.col("fetched_at") >= F.col("since"))
    )
    cached = materialize(
        max_row_per_key(
            fresh,
            ["track_id"],
            ["fetched_at", "response_id", "status", "body", "error"],
        )
    )
    return parse_features(
        fetch_features(
            lake, exclude_matching_tracks(tracks, cached), client
        ).unionByName(cached)
    )


def backfill_features(
    lake: Lake, tracks: DataFrame, features: DataFrame, client: ServiceClient
) -> DataFrame:
    """Look up every listed track without a feature row and classify each ``outcome``. Reruns retry only failures."""
    reason = F.col("reason")
    outcome = (
        F.when(F.col("fetched_at").isNull(), NO_RESPONSE)
        .when(reason.isin("bad_body", "empty"), "unusable_body")
        .otherwise(F.coalesce(reason, F.lit("ok")))
    )
    missing = exclude_matching_tracks(track_ids(tracks), features).withColumn(
        "since", F.lit(None).cast("timestamp_ntz")
    )
    responses = look_up_features(lake, missing, client)
    body = F.when(reason.isNull(), F.col("body"))
    return responses.select(
        "track_id", outcome.alias("outcome"), "status", body.alias("body")
    )


def enrich_pending(
    lake: Lake, tracks: DataFrame, features: DataFrame, client: ServiceClient
) -> EnrichmentReport:
    """Fetch features for pending track loads, making one call per track and returning one row per load.

    A valid stored response is reused if it is at least as recent as the track's latest load. The rows are
    returned rather than appended, since duplicate feature rows would overweight tracks in the profile.
    """
    pending = materialize(
        find_pending_loads(tracks, features).dropna(subset="track_id")
    )
    if pending.isEmpty():
        spark = lake.spark
        return EnrichmentReport(
            "nothing_pending",
            create_empty_df(spark, AUDIO_FEATURES),
            create_empty_df(spark, FAILED_LOOKUPS_SCHEMA),
        )
    responses = look_up_features(
        lake, pending.groupBy("track_id").agg(F.max("loaded_at").alias("since")), client
    )
    lookup_count, failed_count = responses.agg(F.count("*"), F.count("reason")).first()
    if failed_count:
        log.warning(
            "%d of %d lookups failed; their track ids are in %s.",
            failed_count,
            lookup_count,
            lake.feature_responses.path,
        )
    return EnrichmentReport(
        (
            "ok"
            if not failed_count
            else "partial" if failed_count < lookup_count else "failed"
        ),
        pending.join(accepted(responses), "track_id").select(AUDIO_FEATURES.names),
        rejected(responses).select(FAILED_LOOKUPS_SCHEMA.names),
    )


def _stored_outcomes(lake: Lake, requests: DataFrame) -> DataFrame:
    """Return the stored results for the given requests, pruning earlier days to avoid reading their bodies."""
    responses = lake.list_responses.read_dated()
    first_run = requests.agg(F.min("run_at")).first()[0]
    return (prune_days_before(responses, first_run) if first_run else responses).join(
        requests, "request_id", "left_semi"
    )


def fetch_lists_and_features(
    lake: Lake, requests: DataFrame, client: ServiceClient
) -> DataFrame:
    """Fetch the requested lists, then the features of their tracks, and return one row per API call.

    Requests with a stored result and tracks with a valid stored response are skipped, so an interrupted fetch
    resumes where it left off.
    """
    lists = parse_lists(fetch_lists(lake, requests, client))
    tracks = track_rows(parse_lists(_stored_outcomes(lake, requests)))
    cached = accepted(parse_features(lake.feature_responses.read()))
    lookups = parse_features(
        fetch_features(lake, exclude_matching_tracks(track_ids(tracks), cached), client)
    )
    outcome_columns = [
        "fetched_at",
        "status",
        F.coalesce("reason", F.lit("ok")).alias("outcome"),
    ]
    list_calls = lists.select(
        F.lit("list").alias("endpoint"), "request_id", "listener_id", *outcome_columns
    )
    feature_calls = lookups.select(
        F.lit("features").alias("endpoint"), "track_id", *outcome_columns
    )
    return list_calls.unionByName(feature_calls, allowMissingColumns=True)


def replay_client(spark: SparkSession, sf_dir: str) -> ServiceClient:
    """Create a client that replays a source folder's response logs, limited only by cluster parallelism."""
    logs = read_source(spark, sf_dir, "list_responses"), read_source(
        spark, sf_dir, "feature_responses"
    )
    return ServiceClient(
        ReplayTransport(*logs),
        ServiceLimits(max_in_flight=spark.sparkContext.defaultParallelism),
    )


def ranked_api_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the result of every list request, replayed from the response log."""
    return fetch_lists(
        Lake.scratch(spark),
        read_source(spark, sf_dir, "list_requests"),
        replay_client(spark, sf_dir),
    )


def keyed_api_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lookup result for every listed track without features, replayed from the response log."""
    return backfill_features(
        Lake.scratch(spark),
        *read_tracks_and_features(spark, sf_dir),
        replay_client(spark, sf_dir),
    )


def enrich_audio_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return features for every pending track load that has a valid response in the response log."""
    tracks, features = read_tracks_and_features(spark, sf_dir)
    return enrich_pending(
        Lake.scratch(spark), tracks, features, replay_client(spark, sf_dir)
    ).features


def live_api_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every call of a full fetch, using the live API if its URL is set and replaying the logs otherwise."""
    client = (
        ServiceClient.from_environment()
        if URL_VARIABLE in os.environ
        else replay_client(spark, sf_dir)
    )
    return fetch_lists_and_features(
        Lake.scratch(spark), read_source(spark, sf_dir, "list_requests"), client
    )
