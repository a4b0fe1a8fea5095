"""Scratch space on storage shared by all executors, so that it survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tracklake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.tracklake.runFolder"
_RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCAN_SETTING = "spark.sql.files.maxPartitionBytes"

# Rows take at least ten times their Parquet size in task memory.
TASK_BYTES = 16 << 20

# A task that only sorts for a shuffle can handle more input, and larger partitions have more repeated values.
SORT_TASK_BYTES = 64 << 20

# For each session with active small_scans blocks: its original setting and the active limits.
_scan_limits: dict[SparkSession, tuple[str, list[int]]] = {}
_scan_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new scratch folder."""
    parent = spark.conf.get(_RUN_FOLDER_SETTING, None) or get_checkpoint_dir(spark)
    return files.join_path(parent, f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Put the block's scratch files in one temporary folder that is deleted on exit.

    A report's DataFrame may read these files, so write or show it inside the block.
    """
    if spark.conf.get(_RUN_FOLDER_SETTING, None):
        raise RuntimeError("The session already has a working space.")
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        spark.conf.set(_RUN_FOLDER_SETTING, folder)
        try:
            yield
        finally:
            spark.conf.unset(_RUN_FOLDER_SETTING)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage.

    Using Parquet gives later joins accurate size statistics and lets them read only the data they need.
    """
    folder = scratch_folder(frame.sparkSession, "frame")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(files.literal(folder))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each query in the block finishes."""
    original_setting = spark.conf.get(_RELEASE_SETTING)
    spark.conf.set(_RELEASE_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SETTING, original_setting)


@contextmanager
def small_scans(spark: SparkSession, task_bytes: int | None = None) -> Iterator[None]:
    """Cap input partitions at ``task_bytes`` within the block, so that tasks can sort or aggregate in memory.

    Defaults to ``TASK_BYTES``. When blocks are nested or run concurrently, the smallest limit applies.
    """
    limit = task_bytes or TASK_BYTES
    with _scan_lock:
        original_setting, limits = _scan_limits.setdefault(
            spark, (spark.conf.get(_SCAN_SETTING), [])
        )
        if not limits:
            limits.append(
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
        limits.append(limit)
        spark.conf.set(_SCAN_SETTING, min(limits))
    try:
        yield
    finally:
        with _scan_lock:
            limits.remove(limit)
            if is_last := len(limits) == 1:
                del _scan_limits[spark]
            spark.conf.set(_SCAN_SETTING, original_setting if is_last else min(limits))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed from its lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
