"""Transports for the music service API: live HTTP, or replay from a log of recorded responses."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Protocol

import requests
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.calls import NO_RESPONSE
from tracklake.functions.times import utc_now
from tracklake.operators.ranking import max_row_per_key
from tracklake.schemas import RESPONSE_TYPES


@dataclass(frozen=True)
class ApiRequest:
    """A single GET request. ``row`` is the input row it was built from."""

    path: str
    params: Mapping[str, object]
    timeout: float
    token: str | None = field(repr=False)
    row: Mapping[str, object] = field(repr=False)


@dataclass(frozen=True)
class ApiResponse:
    """The result of a request. Failures are responses too, with an ``error`` or a status of 400 or above."""

    fetched_at: datetime | None = None
    status: int | None = None
    body: str | None = None
    error: str | None = None
    retry_after: float | None = None


class Transport(Protocol):
    """The pluggable transport layer of a service client."""

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        """Add any extra columns that the sender needs to the request rows."""

    def sender(self) -> Callable[[ApiRequest], ApiResponse]:
        """Return the function that sends one request. Each task gets its own copy."""


def _get(session: requests.Session, base_url: str, call: ApiRequest) -> ApiResponse:
    headers = {"Authorization": f"Bearer {call.token}"} if call.token else {}
    try:
        response = session.get(
            f"{base_url}/{call.path}",
            params=call.params,
            headers=headers,
            timeout=call.timeout,
        )
    except requests.RequestException as exc:
        # The message may include the request headers, so record only the exception type.
        return ApiResponse(utc_now(), error=type(exc).__name__)
    retry_after = response.headers.get("Retry-After", "")
    body = response.content.decode("utf-8", errors="replace")
    return ApiResponse(
        utc_now(),
        response.status_code,
        body,
        retry_after=float(retry_after) if retry_after.isdecimal() else None,
    )


@dataclass(frozen=True)
class HttpTransport:
    """Calls the live service. Each task reuses one connection for all of its requests."""

    base_url: str
    session: requests.Session = field(default_factory=requests.Session)

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        """Return the rows unchanged, as live requests need no extra columns."""
        return requests_df

    def sender(self) -> Callable[[ApiRequest], ApiResponse]:
        """Return a function that sends a GET with the request's bearer token and timeout."""
        return partial(_get, self.session, self.base_url.rstrip("/"))


def _get_recorded_response(call: ApiRequest) -> ApiResponse:
    return (
        ApiResponse(**call.row["recorded"])
        if call.row["recorded"]
        else ApiResponse(error=NO_RESPONSE)
    )


@dataclass(frozen=True)
class ReplayTransport:
    """Replays logged responses to reproduce a run without network access.

    The logs can be of any size, because each response is joined to its request row and reaches the task with it.
    """

    list_responses: DataFrame | None = None
    feature_responses: DataFrame | None = None

    def prepare(self, requests_df: DataFrame) -> DataFrame:
        """Join each list request to its recorded response, or each track to its latest features response."""
        recorded = F.struct(*RESPONSE_TYPES).alias("recorded")
        if "request_id" in requests_df.columns:
            responses_df = self.list_responses.dropDuplicates(["request_id"]).select(
                "request_id", recorded
            )
            return requests_df.join(responses_df, "request_id", "left")
        latest_df = max_row_per_key(
            self.feature_responses,
            ["track_id"],
            ["fetched_at", "response_id", recorded],
        )
        return requests_df.join(
            latest_df.select("track_id", "recorded"), "track_id", "left"
        )

    def sender(self) -> Callable[[ApiRequest], ApiResponse]:
        """Return a function that replays the joined response, or a ``no_response`` error if there is none."""
        return _get_recorded_response
