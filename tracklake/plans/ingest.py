"""Write fetched list responses to landing files and load them into the tracks table."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.times import timestamp_literal
from tracklake.operators.days import prune_days_before
from tracklake.operators.responses import (
    LIST_LIMIT,
    filter_daily_responses,
    prepare_lists_for_storage,
    parse_features,
    parse_lists,
    rejected,
    track_rows,
)
from tracklake.plans.load import LoadReport, load_stage
from tracklake.schemas import RESPONSE_TYPES, LONG, STRING, build_schema
from tracklake.sources.catalog import read_source
from tracklake.sources.lake import Lake
from tracklake.sources.landing import write_snapshots
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import Table, create_empty_df

log = logging.getLogger(__name__)

REJECTED_RESPONSES_SCHEMA = build_schema(
    endpoint=STRING,
    call_id=LONG,
    listener_id=LONG,
    time_range=STRING,
    track_id=STRING,
    reason=STRING,
    **RESPONSE_TYPES
)


@dataclass(frozen=True)
class LandingReport:
    """Counts of new responses, rejected responses and rows written for one landing."""

    responses: int
    rejected: int
    records: int


@dataclass(frozen=True)
class IngestReport:
    """The result of an ingest. ``status`` is ``ok`` if rows were landed or loaded, otherwise ``no_tracks``."""

    status: str
    landing: LandingReport
    load: LoadReport


def _find_pending_runs(
    responses: DataFrame, ingest_log: Table
) -> tuple[DataFrame, DataFrame]:
    """Return responses and log entries since the earliest run with a new response, found without reading bodies."""
    log_entries = ingest_log.read_dated()
    if not ingest_log.last_number():
        return responses, log_entries
    requests = responses.select("request_id", "run_at").distinct()
    cutoff = (
        requests.join(log_entries, "request_id", "left_anti")
        .agg(F.min("run_at"))
        .first()[0]
    )
    if cutoff is None:
        return responses.limit(0), log_entries
    in_range = F.col("run_at") >= timestamp_literal(cutoff)
    return prune_days_before(responses, cutoff).filter(in_range), prune_days_before(
        log_entries, cutoff
    ).filter(in_range)


def land_responses(
    lake: Lake, responses: DataFrame, limit: int = LIST_LIMIT
) -> LandingReport:
    """Write the tracks from unprocessed daily lists to the stage, one snapshot per run.

    Responses are tracked by ``request_id``, so a late-arriving response is still added to its run. Each landing
    writes to its own folder to avoid overwriting pending files, and is committed once its responses are in
    the ingest log. The log also stores the reason and body of each rejected response.
    """
    recent_responses, log_entries = _find_pending_runs(
        filter_daily_responses(responses), lake.ingest_log
    )
    new_responses = materialize(
        prepare_lists_for_storage(recent_responses, limit)
        .join(log_entries, "request_id", "left_anti")
        .withColumn("records", F.coalesce(F.array_size("items"), F.lit(0)))
    )
    report = LandingReport(
        *new_responses.agg(
            F.count("*"), F.count("reason"), F.coalesce(F.sum("records"), F.lit(0))
        ).first()
    )
    delivery_id = uuid.uuid4().hex
    if report.records:
        write_snapshots(
            track_rows(new_responses, limit), lake.delivery_folder(delivery_id)
        )
    if report.responses:
        lake.ingest_log.append(new_responses, delivery_id)
    if report.rejected:
        log.warning(
            "%d responses gave no rows; their request ids are in %s.",
            report.rejected,
            lake.ingest_log.path,
        )
    return report


def ingest(lake: Lake, responses: DataFrame) -> IngestReport:
    """Land new responses, then load all pending files, including any left by an interrupted run."""
    landing_report = land_responses(lake, responses)
    load_report = load_stage(lake)
    return IngestReport(
        "ok" if landing_report.records or load_report.rows else "no_tracks",
        landing_report,
        load_report,
    )


def failed_lookups(parsed: DataFrame) -> DataFrame:
    """Select the rejected responses from parsed feature lookups and format them as quarantine rows."""
    return (
        rejected(parsed)
        .withColumnRenamed("response_id", "call_id")
        .withColumn("endpoint", F.lit("features"))
    )


def quarantine(lake: Lake, rejects: DataFrame) -> DataFrame:
    """Append rejected responses that are not already quarantined and return the full quarantine table."""
    key_columns = ["endpoint", "call_id"]
    table = Table(
        lake.spark, lake.path("quarantine/responses"), REJECTED_RESPONSES_SCHEMA
    )
    aligned = create_empty_df(lake.spark, REJECTED_RESPONSES_SCHEMA).unionByName(
        rejects, allowMissingColumns=True
    )
    table.append(
        aligned.dropDuplicates(key_columns).join(table.read(), key_columns, "left_anti")
    )
    return table.read()


def quarantine_responses(
    lake: Lake, list_responses: DataFrame, feature_responses: DataFrame
) -> DataFrame:
    """Quarantine every response that yields no data, along with the request parameters needed to retry it."""
    lists = rejected(parse_lists(list_responses)).withColumnRenamed(
        "request_id", "call_id"
    )
    lookups = failed_lookups(parse_features(feature_responses))
    return quarantine(
        lake,
        lists.withColumn("endpoint", F.lit("list")).unionByName(
            lookups, allowMissingColumns=True
        ),
    )


def ingest_top_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the logged responses into a new lake and return its tracks table."""
    lake = Lake.scratch(spark)
    ingest(lake, read_source(spark, sf_dir, "list_responses"))
    return lake.top_tracks.read()


def response_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every logged response that yields no data, with its rejection reason."""
    logs = read_source(spark, sf_dir, "list_responses"), read_source(
        spark, sf_dir, "feature_responses"
    )
    quarantined = quarantine_responses(Lake.scratch(spark), *logs)
    return quarantined.select("endpoint", "call_id", "fetched_at", "status", "reason")
