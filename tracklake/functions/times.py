"""Date truncation helpers and timestamp tokens for landing file paths.

``date_format`` and ``date_trunc`` convert ``timestamp_ntz`` values through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. The expressions here avoid both functions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the snapshot timestamp in a file path: yyyyMMdd_HHmmss.
TIMESTAMP_TOKEN_PATTERN = "[0-9]{8}_[0-9]{6}"

# Top-level folder and file name prefix for landing files.
LANDING_PREFIX = "top-tracks"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is constant across rows and task retries. Aware datetimes are converted to UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.col(column).cast("date")


def truncate_to_week(column: str) -> Column:
    """Truncate a timestamp column to the Monday that starts its week."""
    return F.trunc(truncate_to_day(column), "week")


def format_timestamp_token(timestamp: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss, truncating fractional seconds."""
    day = timestamp.cast("date")
    date_digits = F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)
    time_digits = (
        F.hour(timestamp) * 10_000 + F.minute(timestamp) * 100 + F.second(timestamp)
    )
    return F.concat(
        F.lpad(date_digits.cast("string"), 8, "0"),
        F.lit("_"),
        F.lpad(time_digits.cast("string"), 6, "0"),
    )


def extract_timestamp_token(path: Column) -> Column:
    """Return the first timestamp token in a path, or null if there is none."""
    return F.regexp_substr(path, F.lit(TIMESTAMP_TOKEN_PATTERN))


def parse_timestamp_token(token: Column) -> Column:
    """Parse a token into a timestamp. Return null for an invalid date or time, such as 30 February."""
    text = F.regexp_replace(token, "^(....)(..)(..)_(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")
    return text.try_cast("timestamp_ntz")


def extract_date_partitions(token: Column) -> dict[str, Column]:
    """Extract zero-padded year, month and day partition values from a token."""
    return {
        "year": token.substr(1, 4),
        "month": token.substr(5, 2),
        "day": token.substr(7, 2),
    }


def landing_key(token: Column, prefix: str = LANDING_PREFIX) -> Column:
    """Return a snapshot's logical key, ``prefix/yyyy/MM/dd/prefix_yyyyMMdd_HHmmss.parquet``, or null for a null token."""
    folder = F.concat_ws("/", F.lit(prefix), *extract_date_partitions(token).values())
    return F.concat(folder, F.lit(f"/{prefix}_"), token, F.lit(".parquet"))
