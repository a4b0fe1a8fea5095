"""Call the music service API from the executors, one request per row.

Spark resends requests whenever it recomputes a task, so write out the result of a fetch before using it.
"""

import os
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tracklake.functions.calls import THROTTLED_STATUS, TOKEN_REFUSED
from tracklake.functions.times import utc_now
from tracklake.schemas import RESPONSE_TYPES, build_schema
from tracklake.sources.tokens import (
    RefreshingTokenProvider,
    AccessTokenError,
    TokenProvider,
    environment_token,
)
from tracklake.sources.transports import (
    ApiResponse,
    ApiRequest,
    HttpTransport,
    Transport,
)

URL_VARIABLE = "TRACKLAKE_SERVICE_URL"
TOKEN_URL_VARIABLE = "TRACKLAKE_TOKEN_URL"
RATE_VARIABLE = "TRACKLAKE_CALLS_PER_SECOND"
IN_FLIGHT_VARIABLE = "TRACKLAKE_CALLS_IN_FLIGHT"

# A live fetch writes its responses about this often, so that an interruption or executor loss repeats few requests.
SECONDS_PER_WRITE = 900

# API endpoints, relative to the base URL.
LIST_PATH = "me/top/tracks"
FEATURES_PATH = "audio-features"

_ROWS_PER_BATCH = 500
_ANSWER_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)

Endpoint = Callable[[Mapping], tuple[str, dict]]


@dataclass(frozen=True)
class ServiceLimits:
    """API rate and concurrency limits. ``calls_per_second`` is split evenly across the ``max_in_flight`` tasks.

    If ``calls_per_write`` is set, a long fetch is written in batches of that size, otherwise once at the end.
    """

    max_in_flight: int = 8
    timeout: float = 10.0
    calls_per_second: float | None = None
    throttle_retries: int = 0
    calls_per_write: int | None = None


class RateLimitedSender:
    """Rate-limits one task's requests and retries throttled ones, using Retry-After or exponential backoff."""

    def __init__(
        self, send: Callable[[ApiRequest], ApiResponse], limits: ServiceLimits
    ):
        self.send = send
        self.limits = limits
        self.interval = (
            limits.max_in_flight / limits.calls_per_second
            if limits.calls_per_second
            else 0.0
        )
        self.not_before = 0.0

    def __call__(self, request: ApiRequest) -> ApiResponse:
        for attempt in range(self.limits.throttle_retries + 1):
            if (wait_seconds := self.not_before - time.monotonic()) > 0:
                time.sleep(wait_seconds)
            self.not_before = time.monotonic() + self.interval
            response = self.send(request)
            if response.status != THROTTLED_STATUS:
                break
            backoff = 2.0**attempt if attempt < self.limits.throttle_retries else 0.0
            retry_delay = (
                backoff if response.retry_after is None else response.retry_after
            )
            self.not_before = max(self.not_before, time.monotonic() + retry_delay)
        return response


def _list_endpoint(row: Mapping) -> tuple[str, dict]:
    return LIST_PATH, {"time_range": row["time_range"], "limit": row["list_limit"]}


def _features_endpoint(row: Mapping) -> tuple[str, dict]:
    return f"{FEATURES_PATH}/{quote(row['track_id'], safe='')}", {}


def _fetch_batches(
    batches: Iterator[pa.RecordBatch],
    send: RateLimitedSender,
    endpoint: Endpoint,
    tokens: TokenProvider,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    def send_request(row: Mapping) -> ApiResponse:
        try:
            return send(
                ApiRequest(
                    *endpoint(row),
                    send.limits.timeout,
                    tokens(row.get("listener_id")),
                    row,
                )
            )
        except AccessTokenError:
            return ApiResponse(utc_now(), error=TOKEN_REFUSED)

    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            responses = pa.RecordBatch.from_pylist(
                [vars(send_request(row)) for row in rows.to_pylist()], _ANSWER_SCHEMA
            )
            yield pa.record_batch(
                rows.select(columns).columns + responses.columns,
                columns + _ANSWER_SCHEMA.names,
            )


@dataclass(frozen=True)
class ServiceClient:
    """Adds ``fetched_at``, ``status``, ``body`` and ``error`` to request rows. Failed requests do not fail the job."""

    transport: Transport
    limits: ServiceLimits = ServiceLimits()
    tokens: TokenProvider = environment_token

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "ServiceClient":
        """Create a rate-limited client for the live service that backs off when throttled.

        If a token URL is set, the executors' tokens are refresh tokens and are exchanged there for access tokens.
        """
        if URL_VARIABLE not in environment:
            raise ValueError(f"Set {URL_VARIABLE} to the service's base URL.")
        rate = float(environment.get(RATE_VARIABLE, 10))
        limits = ServiceLimits(
            max_in_flight=int(
                environment.get(IN_FLIGHT_VARIABLE, ServiceLimits.max_in_flight)
            ),
            calls_per_second=rate,
            throttle_retries=3,
            calls_per_write=round(rate * SECONDS_PER_WRITE),
        )
        token_url = environment.get(TOKEN_URL_VARIABLE)
        tokens = RefreshingTokenProvider(token_url) if token_url else environment_token
        return cls(HttpTransport(environment[URL_VARIABLE]), limits, tokens)

    def fetch_lists(self, requests: DataFrame) -> DataFrame:
        """Fetch the top tracks for each request, using its ``time_range``, ``list_limit`` and listener's token."""
        return self._fetch(requests, _list_endpoint, "request_id")

    def fetch_features(self, tracks: DataFrame) -> DataFrame:
        """Fetch the audio features for each row's ``track_id``."""
        return self._fetch(tracks, _features_endpoint, "track_id")

    def _fetch(self, calls: DataFrame, endpoint: Endpoint, key: str) -> DataFrame:
        send = RateLimitedSender(self.transport.sender(), self.limits)
        fetch_partition = partial(
            _fetch_batches,
            send=send,
            endpoint=endpoint,
            tokens=self.tokens,
            columns=calls.columns,
        )
        # Each task sends one request at a time, so the partition count caps concurrency.
        partitioned_df = self.transport.prepare(calls).repartition(
            self.limits.max_in_flight, key
        )
        return partitioned_df.mapInArrow(
            fetch_partition,
            StructType([*calls.schema, *build_schema(**RESPONSE_TYPES)]),
        )
