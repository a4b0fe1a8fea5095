"""Schemas and strict parsing for the service's JSON response bodies."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.schemas import FEATURE_TYPES

# Keys required on every list item in addition to ``artists``. Their values may be null.
REQUIRED_KEYS = ("id", "name", "popularity")

LIST_BODY_SCHEMA = "items array<struct<id string, name string, popularity bigint, artists array<struct<name string>>>>"
FEATURE_BODY_SCHEMA = ", ".join(
    f"{name} {data_type.simpleString()}" for name, data_type in FEATURE_TYPES.items()
)

# Parses list items as maps to preserve their original keys.
UNTYPED_LIST_BODY_SCHEMA = "items array<map<string, string>>"

_SENTINEL_FIELD = "end_of_wrapped_body"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced multiple times."""
    return F.transform(F.array(value), func)[0]


def decode_body(body: Column, schema: str) -> Column:
    """Parse a body into a struct with the given schema. Return null unless it is exactly one JSON object.

    Spark's parsers ignore anything after the first value, so the body is wrapped in an array with a sentinel
    as the second element, which turns trailing text into a parse error. ``from_json`` is fast but fails on a
    type mismatch; those bodies fall back to variant parsing, which nulls only the mismatched value.
    """
    wrapped = F.concat(
        F.lit('{"parts":['), body, F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    parts_type = f"array<struct<{schema}, {_SENTINEL_FIELD} boolean>>"
    strict_result = F.from_json(
        wrapped, f"parts {parts_type}, corrupt string", _STRICT_JSON_OPTIONS
    )
    parsed_parts = F.coalesce(
        _evaluate_once(
            strict_result,
            lambda parsed: F.when(parsed["corrupt"].isNull(), parsed["parts"]),
        ),
        F.try_variant_get(F.try_parse_json(wrapped), "$.parts", parts_type),
    )
    return _evaluate_once(
        parsed_parts, lambda parts: F.when(F.get(parts, 1)[_SENTINEL_FIELD], parts[0])
    )


def is_empty_object(body: Column) -> Column:
    """Check whether a body has no keys, assuming it is a valid JSON object."""
    return body.rlike(r"\A\s*\{\s*\}")


def has_invalid_item(body: Column, items: Column, limit: int) -> Column:
    """Check whether any of the first ``limit`` items is missing a required key, its artists array or an artist name.

    Structs cannot distinguish a missing key from a null value, so the body is reparsed only if a required field is null.
    """

    def has_missing_artist(item: Column) -> Column:
        return item["artists"].isNull() | F.exists(
            item["artists"], lambda artist: artist["name"].isNull()
        )

    def has_null_field(item: Column) -> Column:
        return F.greatest(*(item[key].isNull() for key in REQUIRED_KEYS))

    def has_missing_key(item: Column) -> Column:
        return ~F.least(*(F.map_contains_key(item, key) for key in REQUIRED_KEYS))

    typed_items = F.slice(items, 1, limit)
    raw_items = F.slice(decode_body(body, UNTYPED_LIST_BODY_SCHEMA)["items"], 1, limit)
    return F.exists(typed_items, has_missing_artist) | (
        F.exists(typed_items, has_null_field) & F.exists(raw_items, has_missing_key)
    )
