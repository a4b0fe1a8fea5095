"""Partition pruning for tables partitioned by day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.times import timestamp_literal
from tracklake.schemas import DAY_COLUMN


def prune_days_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Prune partitions before the cutoff's date. A DataFrame without the day partition column is returned unchanged."""
    return (
        df.filter(F.col(DAY_COLUMN) >= timestamp_literal(cutoff).cast("date"))
        if DAY_COLUMN in df.columns
        else df
    )
