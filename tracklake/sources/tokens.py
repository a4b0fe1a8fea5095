"""API access tokens. They are resolved on the executors, so they never appear in rows, query plans or logs."""

import os
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import requests

TOKEN_VARIABLE = "TRACKLAKE_TOKEN"
TOKEN_FOLDER_VARIABLE = "TRACKLAKE_TOKEN_FOLDER"
CLIENT_VARIABLES = {
    "client_id": "TRACKLAKE_CLIENT_ID",
    "client_secret": "TRACKLAKE_CLIENT_SECRET",
}

# Refresh a token this many seconds early, so that it does not expire mid-request.
RENEWAL_MARGIN = 60

TokenProvider = Callable[[int | None], str | None]
"""Returns a listener's token, or the application token for ``None``."""


class AccessTokenError(Exception):
    """Raised when an access token cannot be obtained for a request."""


def environment_token(listener_id: int | None) -> str | None:
    """Return a token from the executor's environment.

    If a token folder is set, a listener's token is read from the file named after their ID. The file is read on
    every request, so tokens can be rotated without a restart. Otherwise all requests share one token.
    """
    folder = os.environ.get(TOKEN_FOLDER_VARIABLE)
    if folder is None or listener_id is None:
        return os.environ.get(TOKEN_VARIABLE)
    token_file = Path(folder, str(listener_id))
    return token_file.read_text().strip() if token_file.exists() else None


@dataclass(frozen=True)
class _Grant:
    refresh_token: str = field(repr=False)
    access_token: str = field(repr=False)
    renew_at: float


@dataclass
class RefreshingTokenProvider:
    """Exchanges long-lived refresh tokens for short-lived access tokens on demand (RFC 6749, section 6).

    Each task caches its latest grant, so consecutive requests with the same token need one exchange per lifetime.
    """

    url: str
    refresh_tokens: TokenProvider = environment_token
    session: requests.Session = field(default_factory=requests.Session)
    timeout: float = 10.0
    _grant: _Grant | None = field(default=None, init=False)

    def __call__(self, listener_id: int | None) -> str:
        refresh_token = self.refresh_tokens(listener_id)
        grant = self._grant
        if refresh_token is None:
            raise AccessTokenError
        if (
            grant is None
            or grant.refresh_token != refresh_token
            or time.monotonic() >= grant.renew_at
        ):
            self._grant = grant = self._trade(refresh_token)
        return grant.access_token

    def _trade(self, refresh_token: str) -> _Grant:
        credentials = {
            name: os.environ.get(variable)
            for name, variable in CLIENT_VARIABLES.items()
        }
        form = {
            "grant_type": "refresh_token",
            "refresh_token": refresh_token,
            **credentials,
        }
        try:
            token_response = self.session.post(
                self.url, form, timeout=self.timeout
            ).json()
            access_token = token_response["access_token"]
            expires_in = float(token_response.get("expires_in", 0))
        except (requests.RequestException, KeyError, TypeError, ValueError):
            # Suppress the original exception, which may include the request and its secrets.
            raise AccessTokenError from None
        return _Grant(
            refresh_token, access_token, time.monotonic() + expires_in - RENEWAL_MARGIN
        )
