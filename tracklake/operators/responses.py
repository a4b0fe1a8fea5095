"""Parse raw API responses into typed rows, with a rejection reason for each response that yields none.

The response logs may contain duplicates. Bodies are parsed before deduplication, so only the few fields
a query uses are shuffled instead of the raw text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions import json_bodies
from tracklake.functions.calls import call_failed, classify_call_error
from tracklake.functions.text import join_artists
from tracklake.operators.columns import with_column_once
from tracklake.operators.ranking import max_row_per_key
from tracklake.schemas import FEATURES
from tracklake.sources.catalog import read_source

# Time range and maximum number of tracks per list stored by the daily run.
DAILY_TIME_RANGE = "short_term"
LIST_LIMIT = 25

# Other time ranges and the maximum list size supported by the API.
LONGER_TIME_RANGES = ("medium_term", "long_term")
MAX_LIST_LIMIT = 50

FAILED_REASONS = ("transport_error", "http_error", "bad_body")


def decode_responses(responses: DataFrame, schema: str) -> DataFrame:
    """Parse the body into ``document`` using ``schema``; null if the call failed or the body is not a JSON object."""
    document = F.when(~call_failed(), json_bodies.decode_body(F.col("body"), schema))
    return with_column_once(responses, "document", document)


def decode_lists(responses: DataFrame) -> DataFrame:
    """Add typed ``items`` to each list response: the full, unvalidated list, or null if there is none."""
    return decode_responses(responses, json_bodies.LIST_BODY_SCHEMA).withColumn(
        "items", F.col("document.items")
    )


def parse_lists(responses: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Add typed ``items`` and a rejection ``reason`` (null if valid) to each list response.

    Only the first ``limit`` items are validated. If any of them is invalid, the whole list is rejected.
    """
    items = F.col("items")
    reason = (
        classify_call_error()
        .when(F.col("document").isNull(), "bad_body")
        .when(
            items.isNull() & F.array_contains(F.json_object_keys("body"), "items"),
            "bad_items",
        )
        .when(items.isNull() | (F.array_size(items) == 0), "empty")
        .when(json_bodies.has_invalid_item(F.col("body"), items, limit), "bad_items")
    )
    return with_column_once(decode_lists(responses), "reason", reason).drop("document")


def trim_lists(responses: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Keep the first ``limit`` items of valid list responses, and the reason and body of rejected ones."""
    is_valid = F.col("reason").isNull()
    trimmed_cols = {
        "items": F.when(is_valid, F.slice("items", 1, limit)),
        "body": F.when(~is_valid, F.col("body")),
    }
    return parse_lists(responses, limit).withColumns(trimmed_cols)


def prepare_lists_for_storage(
    responses: DataFrame, limit: int = LIST_LIMIT
) -> DataFrame:
    """Apply :func:`trim_lists` and deduplicate by ``request_id``."""
    return trim_lists(responses, limit).dropDuplicates(["request_id"])


def parse_features(responses: DataFrame) -> DataFrame:
    """Add the 13 feature columns and a rejection ``reason`` (null if valid) to each feature response."""
    is_empty = json_bodies.is_empty_object(F.col("body"))
    reason = (
        classify_call_error()
        .when(F.col("document").isNull(), "bad_body")
        .when(is_empty, "empty")
    )
    decoded = decode_responses(responses, json_bodies.FEATURE_BODY_SCHEMA)
    return decoded.select(
        *responses.columns,
        reason.alias("reason"),
        *(f"document.{name}" for name in FEATURES),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that passed validation."""
    return parsed.filter(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that have a rejection reason."""
    return parsed.filter(F.col("reason").isNotNull())


def filter_daily_responses(responses: DataFrame) -> DataFrame:
    """Filter responses to the time range stored by the daily run."""
    return responses.filter(F.col("time_range") == DAILY_TIME_RANGE)


def explode_list_items(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per item, with the given response columns and a 1-based ``list_rank``."""
    # posexplode_outer stops Spark from evaluating the array a second time to filter out empty arrays.
    exploded = parsed.select(
        *columns, F.posexplode_outer("items").alias("index", "item")
    )
    return exploded.filter(F.col("index").isNotNull()).select(
        *columns,
        (F.col("index") + 1).alias("list_rank"),
        F.col("item.id").alias("track_id"),
        F.col("item.name").alias("track_name"),
        F.col("item.popularity"),
        F.col("item.artists.name").alias("artists"),
    )


def track_rows(parsed: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Return the first ``limit`` tracks of each accepted list, using ``run_at`` as ``loaded_at``."""
    lists = accepted(parsed).withColumn("items", F.slice("items", 1, limit))
    return explode_list_items(
        lists, "request_id", "listener_id", "time_range", "run_at"
    ).select(
        "request_id",
        "list_rank",
        "listener_id",
        "time_range",
        F.col("run_at").alias("loaded_at"),
        "track_id",
        "track_name",
        join_artists(F.col("artists")).alias("artists_name"),
        "popularity",
    )


def flatten_items(responses: DataFrame) -> DataFrame:
    """Flatten all lists to one row per item, with no limit or validation, keeping artists as an array."""
    lists = decode_lists(responses).dropDuplicates(["request_id"])
    return explode_list_items(
        lists, "request_id", "listener_id", "time_range", "run_at"
    ).select(
        "request_id",
        "list_rank",
        "listener_id",
        "time_range",
        "run_at",
        "track_id",
        "track_name",
        "popularity",
        F.array_compact("artists").alias("artists"),
        join_artists(F.col("artists")).alias("artists_name"),
    )


def extract_artist_credits(responses: DataFrame) -> DataFrame:
    """Return one row per named artist of each track, from the track's most recently fetched item."""
    items = explode_list_items(
        decode_lists(responses), "fetched_at", "request_id"
    ).dropna(subset=["track_id", "artists"])
    order_by = [
        "fetched_at",
        "request_id",
        (-F.col("list_rank")).alias("earliness"),
        "artists",
    ]
    return (
        max_row_per_key(items, ["track_id"], order_by)
        .withColumn("credit_count", F.array_size(F.array_compact("artists")))
        .select(
            "track_id",
            "credit_count",
            F.posexplode("artists").alias("index", "artist_name"),
        )
        .dropna(subset="artist_name")
        .select(
            "track_id",
            (F.col("index") + 1).alias("credit_position"),
            "artist_name",
            "credit_count",
        )
    )


def summarise_runs(responses: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """Return each run's status, track row count and response counts by outcome."""
    reason = F.col("reason")
    record_count = F.when(
        reason.isNull(), F.least(F.array_size("items"), F.lit(limit))
    ).otherwise(0)
    return (
        parse_lists(responses, limit)
        .select("request_id", "run_at", "reason", record_count.alias("records"))
        .distinct()
        .groupBy("run_at")
        .agg(
            F.when(F.sum("records") > 0, "ok").otherwise("no_tracks").alias("status"),
            F.sum("records").alias("records"),
            F.count("*").alias("responses"),
            F.count_if(reason.isNull()).alias("accepted"),
            F.count_if(reason.isin(*FAILED_REASONS)).alias("failed"),
            F.count_if(reason == "empty").alias("empty"),
            F.count_if(reason == "bad_items").alias("rejected"),
        )
    )


def parse_json_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid feature response with its body parsed into the 13 typed feature columns."""
    valid_responses = accepted(
        parse_features(read_source(spark, sf_dir, "feature_responses"))
    )
    return valid_responses.drop("status", "body", "error", "reason").dropDuplicates(
        ["response_id"]
    )


def drop_failed_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid feature responses, deduplicated and with their raw bodies."""
    valid_responses = accepted(
        parse_features(read_source(spark, sf_dir, "feature_responses"))
    )
    return valid_responses.select(
        "response_id", "track_id", "fetched_at", "status", "body"
    ).distinct()


def explode_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the track ID at each rank of every fetched list."""
    return flatten_list_items(spark, sf_dir).select(
        "request_id", "list_rank", "track_id"
    )


def project_track_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the four stored fields for the first 25 tracks of each valid list."""
    tracks = track_rows(
        prepare_lists_for_storage(read_source(spark, sf_dir, "list_responses"))
    )
    return tracks.select(
        "request_id",
        "list_rank",
        "artists_name",
        "track_name",
        "track_id",
        "popularity",
    )


def join_artist_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each track's distinct artist credits in their stored, concatenated form, with the artist count."""
    items = explode_list_items(
        decode_lists(read_source(spark, sf_dir, "list_responses"))
    ).dropna(subset="artists")
    names = F.array_compact("artists")
    credits = items.select(
        "track_id",
        join_artists(names).alias("artists_name"),
        F.array_size(names).alias("artists"),
    )
    return credits.distinct()


def flatten_list_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return typed item rows for all fetched lists."""
    return flatten_items(read_source(spark, sf_dir, "list_responses"))


def artist_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the track-to-artist bridge table from raw responses, where names containing commas are unambiguous."""
    return extract_artist_credits(read_source(spark, sf_dir, "list_responses"))


def ingest_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status and record count of each daily run."""
    return summarise_runs(
        filter_daily_responses(read_source(spark, sf_dir, "list_responses"))
    )


def batch_count_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single row reporting whether the fetched responses contain records to land, and how many."""
    record_count = F.coalesce(F.sum("records"), F.lit(0))
    return ingest_run_report(spark, sf_dir).agg(
        F.when(record_count > 0, "ok").otherwise("no_tracks").alias("status"),
        record_count.alias("records"),
        F.count_if(F.col("records") > 0).alias("runs_to_land"),
        F.count_if(F.col("records") == 0).alias("empty_runs"),
    )
