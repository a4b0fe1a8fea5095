"""Split work items, such as API calls or files, into batches that are processed and persisted sequentially.

Every item is processed. Batching only limits memory usage and the progress lost if the job is interrupted.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.ranking import add_row_index


def split_into_batches(
    df: DataFrame, key: str, batch_size: int | None
) -> list[DataFrame]:
    """Split ``df`` into batches of at most ``batch_size`` rows, in order of the unique column ``key``.

    Returns a single batch if ``batch_size`` is None or 0.
    """
    if not batch_size:
        return [df]
    indexed = add_row_index(df, [key], "place")
    offsets = range(0, indexed.count(), batch_size)
    return [
        indexed.filter(F.col("place").between(offset, offset + batch_size - 1)).drop(
            "place"
        )
        for offset in offsets
    ]


def collect_batches(df: DataFrame, key: str, batch_size: int) -> Iterator[pa.Table]:
    """Lazily collect each batch from :func:`split_into_batches`. Input that fits in one batch is not sorted."""
    head = df.limit(batch_size + 1).toArrow()
    if head.num_rows > batch_size:
        yield from (
            batch.toArrow() for batch in split_into_batches(df, key, batch_size)
        )
    elif head.num_rows:
        yield head
