"""Streaming source readers and exactly-once writes to stored tables.

Rows can arrive weeks late and must not be dropped, so the streams have no watermarks. State therefore
grows with the number of keys and is stored in RocksDB or in the target table instead of on the heap.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracklake.schemas import get_source_schema
from tracklake.sources import files
from tracklake.sources.catalog import read_source, source_path
from tracklake.sources.scratch import is_local, scratch_folder
from tracklake.sources.tables import Table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, source_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``source_name``."""
    # By default, the file source skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(get_source_schema(source_name)).parquet(str(path))


def replay_source(
    spark: SparkSession,
    sf_dir: str,
    source_name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in roughly ``num_batches`` micro-batches to backfill a streaming table.

    Micro-batches consume whole files, so a table with fewer files than batches is first rewritten as
    smaller files. Only the requested columns are copied.
    """
    source_df = read_source(spark, sf_dir, source_name).select(*columns)
    path = source_path(sf_dir, source_name)
    file_count = len(source_df.inputFiles())
    if file_count < num_batches or not files.exists(spark, path):
        path = scratch_folder(spark, source_name)
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        ).parquet(path)
        file_count = len(files.glob_paths(spark, path, "*.parquet"))
    return read_stream(
        spark, path, source_name, math.ceil(file_count / num_batches)
    ).select(*columns)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer ID column ``key``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all rows with the same key to one task, so each Arrow batch is first
    deduplicated locally to limit skew. That step runs in Python, so filter rows and prune columns beforehand.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings. Each shuffle partition has its own store, so local mode uses one per core."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_SETTINGS | local_settings if is_local(spark) else STATE_SETTINGS


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by an input stream, a target table and a micro-batch writer.

    ``write`` receives a batch and a label, and must finish by committing to ``table`` under that label. A batch
    replayed after a restart is detected by its label and not written twice. The checkpoint is stored in the
    table's directory, so it cannot be paired with another job's table.
    """

    rows: DataFrame
    table: Table
    write: Callable[[DataFrame, str], object]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. It triggers every ``interval`` (e.g. ``"1 minute"``) or, if unset, stops once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_once)
            .trigger(**trigger)
        )
        spark = self.rows.sparkSession
        with _temporary_session_defaults(spark, _get_state_store_settings(spark)):
            return writer.start(
                checkpointLocation=files.join_path(self.table.path, "_checkpoint")
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the contents of the target table."""
        self.start().awaitTermination()
        return self.table.read()

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.table.last_label() == label:
            # The batch is already committed, but it must still be evaluated to update the streaming state.
            batch_df.write.save(format="noop", mode="append")
        else:
            self.write(batch_df, label)
