"""Classify API call failures from a response's ``status`` and ``error`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THROTTLED_STATUS = 429
DENIED_STATUSES = (401, 403)

# Error codes for a replayed call with no recorded response, and for a call skipped because no token was available.
NO_RESPONSE = "no_response"
TOKEN_REFUSED = "token_refused"


def transport_failed() -> Column:
    """Return true if no complete response was received. An error counts as a failure even with status 200."""
    return F.col("error").isNotNull() | F.col("status").isNull()


def call_failed() -> Column:
    """Return true if the call failed with a transport or HTTP error. The result is never null."""
    return transport_failed() | (F.col("status") >= 400)


def classify_call_error() -> Column:
    """Return ``transport_error``, ``http_error`` or null. Callers can chain additional ``when`` branches."""
    return F.when(transport_failed(), "transport_error").when(
        F.col("status") >= 400, "http_error"
    )
