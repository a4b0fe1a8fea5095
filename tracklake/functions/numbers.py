"""Helpers for numeric columns that may be NaN, infinite or out of range."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when((value > -math.inf) & (value < math.inf), value)


def in_range_or_null(value: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive range with null."""
    return F.when(value.between(low, high), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp values to the inclusive range, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_to_long(value: Column) -> Column:
    """Round half away from zero and cast to long. Return null if the value is not finite or overflows 64 bits."""
    return F.when(
        (value >= -(2.0**63)) & (value < 2.0**63), F.round(value).cast("long")
    )


def seconds_from_ms(milliseconds: Column) -> Column:
    """Convert milliseconds to seconds without rounding."""
    return milliseconds / 1000.0
