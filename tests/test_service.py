"""Tests for API calls. Stub adapters replace the network, so no connections are opened. All tokens are fake."""

import json
import time
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import parse_qsl

import pytest
import requests

from tests.building import (
    T1,
    T2,
    T3,
    Stopped,
    make_feature_response,
    frame,
    item,
    track,
    write_rows,
)
from tests.comparing import assert_rows, rows_of
from tracklake import cli
from tracklake.plans import fetch
from tracklake.sources import service, tokens
from tracklake.sources.service import ServiceLimits, RateLimitedSender, ServiceClient
from tracklake.sources.transports import (
    ApiResponse,
    ApiRequest,
    HttpTransport,
    ReplayTransport,
)

BASE_URL = "https://music.invalid/v1"
TOKEN_URL = "https://accounts.invalid/token"
CALL = ApiRequest("path", {}, 10.0, "made-up-token", {})


@dataclass
class RecordingAdapter(requests.adapters.BaseAdapter):
    """Stub the API and log each request to a file so that calls from any worker process are recorded."""

    log: Path

    def send(self, request, timeout=None, **_):
        started_at = time.time()
        time.sleep(0.01)
        record = {
            "url": request.url,
            "token": request.headers.get("Authorization"),
            "timeout": timeout,
        }
        with self.log.open("a") as log:
            log.write(
                json.dumps(record | {"started": started_at, "ended": time.time()})
                + "\n"
            )
        if request.url.endswith("slow"):
            raise requests.ReadTimeout(f"no answer for {request.headers}")
        response = requests.Response()
        response.status_code = 404 if request.url.endswith("gone") else 200
        body = (
            {"items": [item("é/1"), item("gone"), item("slow")]}
            if "top" in request.url
            else {"energy": 0.5}
        )
        response._content = json.dumps(body, ensure_ascii=False).encode()
        return response

    def calls(self) -> list[dict]:
        return (
            [json.loads(line) for line in self.log.read_text().splitlines()]
            if self.log.exists()
            else []
        )


class TokenEndpointAdapter(requests.adapters.BaseAdapter):
    """Stub the token endpoint, treating listener 1's refresh token as revoked."""

    def __init__(self):
        self.forms = []

    def send(self, request, **_):
        self.forms.append(dict(parse_qsl(request.body)))
        refresh_token = self.forms[-1]["refresh_token"]
        token_payload = {"access_token": f"{refresh_token}-access", "expires_in": 3600}
        response = requests.Response()
        response.status_code = 400 if refresh_token == "made-up-1" else 200
        response._content = json.dumps(
            token_payload if response.ok else {"error": "invalid_grant"}
        ).encode()
        return response


def make_token_provider(
    token_adapter: TokenEndpointAdapter,
) -> tokens.RefreshingTokenProvider:
    session = requests.Session()
    session.mount(TOKEN_URL, token_adapter)
    return tokens.RefreshingTokenProvider(TOKEN_URL, "made-up-{}".format, session)


@pytest.fixture
def adapter(tmp_path):
    return RecordingAdapter(tmp_path / "calls.jsonl")


@pytest.fixture
def client(adapter):
    session = requests.Session()
    session.mount(BASE_URL, adapter)
    return ServiceClient(
        HttpTransport(BASE_URL, session),
        ServiceLimits(max_in_flight=2),
        "made-up-{}".format,
    )


def list_requests(spark, count):
    common_fields = {"time_range": "long_term", "list_limit": 50, "run_at": T1}
    return frame(
        spark,
        "list_requests",
        [{"request_id": n, "listener_id": n, **common_fields} for n in range(count)],
    )


def test_each_request_is_sent_once_with_its_listener_token(
    spark, lake, client, adapter
):
    responses_df = fetch.fetch_lists(lake, list_requests(spark, 3), client)
    assert responses_df.count() == 3 and "made-up" not in str(rows_of(responses_df))
    assert sorted(
        (call["url"], call["token"], call["timeout"]) for call in adapter.calls()
    ) == [
        (
            f"{BASE_URL}/me/top/tracks?time_range=long_term&limit=50",
            f"Bearer made-up-{listener}",
            10,
        )
        for listener in range(3)
    ]


def test_concurrent_requests_do_not_exceed_max_in_flight(spark, lake, client, adapter):
    fetch.fetch_lists(lake, list_requests(spark, 40), client)
    calls = adapter.calls()
    assert (
        max(
            sum(other["started"] <= call["started"] < other["ended"] for other in calls)
            for call in calls
        )
        <= 2
    )


def test_full_fetch_continues_after_errors_and_rerun_retries_only_failures(
    spark, lake, client, adapter
):
    run_fetch = partial(
        fetch.fetch_lists_and_features, lake, list_requests(spark, 2), client
    )
    failures = [("gone", "http_error"), ("slow", "transport_error")]
    assert_rows(
        run_fetch().select("track_id", "outcome"),
        [(None, "ok"), (None, "ok"), ("é/1", "ok"), *failures],
    )
    assert f"{BASE_URL}/audio-features/%C3%A9%2F1" in [
        call["url"] for call in adapter.calls()
    ]
    assert_rows(run_fetch().select("track_id", "outcome"), failures)
    assert len(adapter.calls()) == 7

    responses_df = lake.feature_responses.read()
    assert responses_df.select("response_id").distinct().count() == 5
    assert_rows(responses_df.select("error").dropna().distinct(), [("ReadTimeout",)])


def test_enrichment_fetches_once_per_track_and_returns_one_row_per_load(
    spark, lake, client, adapter
):
    rows = [
        track("a", T2),
        track("a", T3),
        track("gone", T3),
        track(None, T3),
        track("old"),
    ]
    tracks = frame(spark, "top_tracks", rows)
    result = fetch.enrich_pending(
        lake, tracks, frame(spark, "audio_features", [{"loaded_at": T1}]), client
    )
    assert result.status == "partial"
    assert_rows(
        result.features.select("track_id", "energy", "loaded_at"),
        [("a", 0.5, T2), ("a", 0.5, T3)],
    )
    assert_rows(result.failures, [("gone", "http_error", 404, None)])
    assert len(adapter.calls()) == 2 and not lake.audio_features.changes()


def test_enrichment_sends_no_requests_when_nothing_is_pending(
    spark, lake, client, adapter
):
    tracks = frame(spark, "top_tracks", [track("a", T1)])
    features = frame(spark, "audio_features", [{"loaded_at": T1}])
    assert (
        fetch.enrich_pending(lake, tracks, features, client).status == "nothing_pending"
    )
    assert not adapter.calls()


def test_replay_returns_latest_response_even_if_it_failed(spark, lake):
    log = [
        make_feature_response(1, "a", {"energy": 1}),
        make_feature_response(2, "a", {}),
        make_feature_response(3, "b", {"x": 1}),
    ]
    client = ServiceClient(
        ReplayTransport(feature_responses=frame(spark, "feature_responses", log))
    )
    tracks = frame(spark, "top_tracks", [track("a"), track("b"), track("c")])
    assert_rows(
        fetch.backfill_features(
            lake, tracks, frame(spark, "audio_features", []), client
        ),
        [
            ("a", "unusable_body", 200, None),
            ("b", "ok", 200, '{"x": 1}'),
            ("c", "no_response", None, None),
        ],
    )


@pytest.fixture
def waits():
    """Record the sender's sleep durations, using a fake clock that advances only on sleep."""
    durations = []
    with mock.patch.object(
        service,
        "time",
        mock.Mock(sleep=durations.append, monotonic=lambda: sum(durations)),
    ):
        yield durations


def test_tasks_share_the_rate_limit(waits):
    send = RateLimitedSender(
        lambda request: ApiResponse(status=200),
        ServiceLimits(max_in_flight=4, calls_per_second=8),
    )
    for _ in range(3):
        send(CALL)
    assert waits == [0.5, 0.5]


def test_throttled_request_respects_retry_after_and_stops_at_retry_limit(waits):
    responses = [
        ApiResponse(status=429, retry_after=7),
        ApiResponse(status=429),
        ApiResponse(status=429, retry_after=9999),
    ]
    responses += [ApiResponse(status=429, retry_after=600), ApiResponse(status=200)]
    send = RateLimitedSender(
        mock.Mock(side_effect=responses), ServiceLimits(throttle_retries=3)
    )
    assert send(CALL).status == 429 and waits == [7, 2, 9999]
    assert send(CALL).status == 200 and waits[-1] == 600


def test_throttled_request_adds_no_backoff_without_retries_or_retry_after(waits):
    send = RateLimitedSender(lambda request: ApiResponse(status=429), ServiceLimits())
    assert [send(CALL).status for _ in range(2)] == [429, 429] and not waits


def test_request_is_replanned_for_throttled_listener(spark, lake):
    common_fields = {"time_range": "short_term", "run_at": T1}
    responses = [
        {"request_id": n, "listener_id": n, "status": status, **common_fields}
        for n, status in enumerate([200, 429])
    ]
    lake.list_responses.append(
        frame(spark, "list_responses", responses).to(lake.list_responses.schema)
    )
    assert_rows(
        fetch.plan_requests(lake, list_requests(spark, 2), T1).select("listener_id"),
        [(1,)],
    )


def test_tokens_are_read_from_environment_and_excluded_from_repr(monkeypatch, tmp_path):
    (tmp_path / "7").write_text("made-up-seven\n")
    monkeypatch.setenv(tokens.TOKEN_VARIABLE, "made-up-shared")
    assert tokens.environment_token(7) == "made-up-shared"
    monkeypatch.setenv(tokens.TOKEN_FOLDER_VARIABLE, str(tmp_path))
    assert list(map(tokens.environment_token, (7, 8, None))) == [
        "made-up-seven",
        None,
        "made-up-shared",
    ]
    assert "made-up" not in repr(CALL)


def test_access_token_is_cached_until_shortly_before_expiry(monkeypatch):
    monkeypatch.setenv(tokens.CLIENT_VARIABLES["client_id"], "made-up-client")
    token_adapter = TokenEndpointAdapter()
    token_provider = make_token_provider(token_adapter)
    for now, expected_refreshes in ((0, 1), (3500, 1), (3550, 2)):
        with mock.patch.object(
            tokens, "time", mock.Mock(monotonic=mock.Mock(return_value=now))
        ):
            assert (
                token_provider(7) == "made-up-7-access"
                and len(token_adapter.forms) == expected_refreshes
            )
    expected_form = {
        "grant_type": "refresh_token",
        "refresh_token": "made-up-7",
        "client_id": "made-up-client",
    }
    assert token_adapter.forms[0] == expected_form and "made-up-7" not in repr(
        token_provider
    )


def test_revoked_token_fails_only_its_listener(spark, lake, client, adapter):
    refreshing_client = replace(
        client, tokens=make_token_provider(TokenEndpointAdapter())
    )
    responses_df = fetch.fetch_lists(
        lake, list_requests(spark, 3), refreshing_client
    ).select("listener_id", "status", "error")
    assert_rows(
        responses_df, [(0, 200, None), (1, None, "token_refused"), (2, 200, None)]
    )
    assert {call["token"] for call in adapter.calls()} == {
        "Bearer made-up-0-access",
        "Bearer made-up-2-access",
    }


def test_live_client_reads_settings_from_environment():
    environment = {
        service.URL_VARIABLE: BASE_URL,
        service.TOKEN_URL_VARIABLE: TOKEN_URL,
        service.RATE_VARIABLE: "2",
    }
    live_client = ServiceClient.from_environment(environment)
    assert (
        live_client.tokens.url,
        live_client.limits.calls_per_second,
        live_client.limits.calls_per_write,
    ) == (TOKEN_URL, 2, 1800)
    with pytest.raises(ValueError, match=service.URL_VARIABLE):
        ServiceClient.from_environment({})


def test_resumed_run_fetches_only_remaining_listeners(spark, lake, client, adapter):
    client = replace(client, limits=ServiceLimits(max_in_flight=2, calls_per_write=10))
    listeners = frame(
        spark, "top_tracks", [track("a", listener_id=i % 20) for i in range(30)]
    )

    def run_fetch(run_at):
        return fetch.fetch_lists(
            lake, fetch.plan_requests(lake, listeners, run_at), client
        )

    succeed_then_fail = [mock.DEFAULT, Stopped]
    with mock.patch.object(
        lake.list_responses, "append", wraps=lake.list_responses.append
    ) as mock_append:
        mock_append.side_effect = succeed_then_fail
        with pytest.raises(Stopped):
            run_fetch(T1)
    assert 0 < len(adapter.calls()) < 20
    run_fetch(T1)
    assert len(adapter.calls()) == 20 and run_fetch(T1).isEmpty()
    assert {call["url"] for call in adapter.calls()} == {
        f"{BASE_URL}/me/top/tracks?time_range=short_term&limit=25"
    }
    assert (
        run_fetch(T2).count() == 20
        and lake.list_responses.read().select("request_id").distinct().count() == 40
    )


def test_cli_fetch_run_is_idempotent(spark, client, adapter, tmp_path, capsys):
    write_rows(
        tmp_path / "listeners.parquet", "top_tracks", [track("a", listener_id=7)]
    )
    argv = [
        "fetch-run",
        "--lake",
        str(tmp_path / "lake"),
        "--listeners",
        str(tmp_path / "listeners.parquet"),
    ]
    with mock.patch.object(ServiceClient, "from_environment", return_value=client):
        for expected_calls in (1, 0):
            cli.main([*argv, "--run-at", T1.isoformat(), "--time-range", "medium_term"])
            assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
                "calls": expected_calls
            }
    assert [call["url"] for call in adapter.calls()] == [
        f"{BASE_URL}/me/top/tracks?time_range=medium_term&limit=25"
    ]


def test_feature_response_ids_are_unique_across_batches(spark, lake, client):
    tracks = frame(spark, "top_tracks", [track(f"t{i}") for i in range(12)])
    responses_df = fetch.fetch_features(
        lake,
        tracks,
        replace(client, limits=ServiceLimits(max_in_flight=2, calls_per_write=4)),
    )
    assert (
        len(lake.feature_responses.changes()) == 3
        and responses_df.select("response_id").distinct().count() == 12
    )


@pytest.mark.parametrize(
    ("time_range", "limit"), [("weekly", 25), ("long_term", 51), ("short_term", 0)]
)
def test_plan_requests_rejects_unsupported_time_range_or_limit(
    spark, lake, time_range, limit
):
    with pytest.raises(ValueError, match=time_range):
        fetch.plan_requests(lake, list_requests(spark, 1), T1, time_range, limit)


def test_resumed_backfill_does_not_repeat_successful_requests(
    spark, lake, client, adapter
):
    client = replace(client, limits=ServiceLimits(max_in_flight=2, calls_per_write=2))
    tracks = frame(spark, "top_tracks", map(track, ["a", "b", "c", "gone"]))
    features = frame(spark, "audio_features", [])
    with mock.patch.object(
        lake.feature_responses, "append", wraps=lake.feature_responses.append
    ) as mock_append:
        mock_append.side_effect = [mock.DEFAULT, Stopped]
        with pytest.raises(Stopped):
            fetch.backfill_features(lake, tracks, features, client)
    for _ in range(2):
        outcomes = fetch.backfill_features(lake, tracks, features, client).select(
            "track_id", "outcome"
        )
        assert_rows(
            outcomes, [("a", "ok"), ("b", "ok"), ("c", "ok"), ("gone", "http_error")]
        )
    assert sorted(call["url"].rpartition("/")[2] for call in adapter.calls()) == [
        "a",
        "b",
        "c",
        "gone",
        "gone",
    ]


def test_enrichment_refetches_only_when_load_is_newer_than_stored_response(
    spark, lake, client, adapter
):
    features = frame(spark, "audio_features", [{"loaded_at": T1}])
    for loaded_at, expected_calls in ((T2, 1), (T2, 1), (T2.replace(year=2999), 2)):
        result = fetch.enrich_pending(
            lake, frame(spark, "top_tracks", [track("a", loaded_at)]), features, client
        )
        assert_rows(result.features.select("energy", "loaded_at"), [(0.5, loaded_at)])
        assert len(adapter.calls()) == expected_calls
