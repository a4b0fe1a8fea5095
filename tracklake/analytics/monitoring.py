"""Music service API monitoring: call outcomes, payload schema drift and overdue lists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.calls import (
    DENIED_STATUSES,
    NO_RESPONSE,
    THROTTLED_STATUS,
    TOKEN_REFUSED,
    transport_failed,
)
from tracklake.functions.json_bodies import UNTYPED_LIST_BODY_SCHEMA
from tracklake.functions.times import truncate_to_day
from tracklake.operators.responses import decode_responses, parse_lists
from tracklake.sources.catalog import read_source
from tracklake.sources.scratch import materialize

CALL_OUTCOMES = (
    "succeeded",
    "transport_errors",
    "throttled",
    "denied",
    "server_errors",
    "other_errors",
)


def _classify_calls(responses: DataFrame, endpoint: str, call_id_col: str) -> DataFrame:
    status = F.col("status")
    outcome = (
        F.when(transport_failed(), "transport_errors")
        .when(status == THROTTLED_STATUS, "throttled")
        .when(status.isin(*DENIED_STATUSES), "denied")
        .when(status >= 500, "server_errors")
        .when(status >= 400, "other_errors")
        .otherwise("succeeded")
    )
    calls = responses.select(
        F.lit(endpoint), call_id_col, truncate_to_day("fetched_at"), outcome
    )
    return calls.toDF("endpoint", "call_id", "day", "outcome")


def count_calls(list_responses: DataFrame, feature_responses: DataFrame) -> DataFrame:
    """Return call counts by outcome and the failure rate for each endpoint and day."""
    return (
        _classify_calls(list_responses, "list", "request_id")
        .unionByName(_classify_calls(feature_responses, "features", "response_id"))
        .distinct()
        .groupBy("endpoint", "day")
        .agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in CALL_OUTCOMES
            )
        )
        .withColumn(
            "failure_rate", (F.col("calls") - F.col("succeeded")) / F.col("calls")
        )
    )


def count_item_keys(responses: DataFrame) -> DataFrame:
    """For each day and each item key ever observed, count the items that have the key and those where it is null."""
    items = F.array_compact("document.items")
    shapes = F.transform(
        items,
        lambda item: F.map_entries(
            F.transform_values(item, lambda _, value: value.isNull())
        ),
    )
    # There are few distinct item shapes (keys and null flags), so aggregate by shape before exploding into keys.
    shape_counts = materialize(
        decode_responses(responses, UNTYPED_LIST_BODY_SCHEMA)
        .select(
            "request_id", truncate_to_day("run_at").alias("day"), shapes.alias("shapes")
        )
        .dropDuplicates(["request_id"])
        .select("day", F.explode("shapes").alias("shape"))
        .groupBy("day", "shape")
        .count()
    )
    key_counts = (
        shape_counts.select(
            "day", "count", F.inline("shape").alias("item_key", "is_null")
        )
        .groupBy("day", "item_key")
        .agg(
            F.sum("count").alias("with_key"),
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("with_null"),
        )
    )
    daily_counts = shape_counts.groupBy("day").agg(F.sum("count").alias("item_count"))
    all_days = daily_counts.agg(F.collect_list(F.struct("day", "item_count"))).scalar()
    key_days = (
        shape_counts.select(F.explode("shape.key").alias("item_key"))
        .distinct()
        .withColumn("days", all_days)
    )
    return (
        key_days.select("item_key", F.inline("days"))
        .join(key_counts, ["day", "item_key"], "left")
        .fillna(0, ["with_key", "with_null"])
    )


def find_lists_to_refetch(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each listener and time range whose latest run produced no loadable list, with a suggested ``action``.

    ``missed_runs`` counts the runs that requested the list since the last successful one. ``reason`` and
    ``list_limit`` come from the latest call. If that call was denied, retries will fail until the listener's
    access is renewed.
    """
    is_denied = F.col("status").isin(*DENIED_STATUSES) | (
        F.col("error") == TOKEN_REFUSED
    )
    outcome = F.coalesce("reason", F.lit("ok")).alias("reason")
    request_outcomes = (
        parse_lists(responses)
        .select("request_id", outcome, is_denied.alias("denied"))
        .distinct()
    )
    keys = ["listener_id", "time_range"]
    run_at = F.col("run_at")
    call = F.struct("run_at", "sent_at", "request_id", "list_limit", "reason", "denied")
    # Aggregate first so the window processes one row per run, regardless of the number of requests.
    runs = (
        requests.join(request_outcomes, "request_id", "left")
        .fillna(NO_RESPONSE, "reason")
        .groupBy(*keys, "run_at")
        .agg(
            F.bool_or(F.col("reason") == "ok").alias("served"),
            F.max(call).alias("last"),
        )
        .withColumn(
            "last_served_at",
            F.max(F.when(F.col("served"), run_at)).over(Window.partitionBy(keys)),
        )
    )
    action = (
        F.when(F.col("last.denied"), "renew_access").otherwise("retry").alias("action")
    )
    return (
        runs.filter(
            F.col("last_served_at").isNull() | (run_at > F.col("last_served_at"))
        )
        .groupBy(*keys, "last_served_at")
        .agg(F.count("*").alias("missed_runs"), F.max("last").alias("last"))
        .select(
            *keys,
            "last.list_limit",
            "missed_runs",
            "last_served_at",
            "last.reason",
            action
        )
    )


def api_health_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily health metrics for both API endpoints."""
    return count_calls(
        read_source(spark, sf_dir, "list_responses"),
        read_source(spark, sf_dir, "feature_responses"),
    )


def payload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily schema drift in response items: keys that are added, removed or become null."""
    return count_item_keys(read_source(spark, sf_dir, "list_responses"))


def list_refetch_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the lists still missing after the latest run, and whether to retry or renew access first."""
    return find_lists_to_refetch(
        read_source(spark, sf_dir, "list_requests"),
        read_source(spark, sf_dir, "list_responses"),
    )
