"""Read an explicit list of files, including hidden ones, and track the source file of each row."""

import re
from collections.abc import Callable, Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import copy_files
from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.joins import repartition_by_keys
from tracklake.sources import files
from tracklake.sources.scratch import scratch_folder

# Spark readers skip these file names even when the paths are passed explicitly.
_SKIPPED_NAME = r"/[_.][^/]*\Z|\._COPYING_\Z"


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            (source_fs, source_path), (target_fs, target_path) = (
                files.resolve_arrow_path(pair["source"]),
                files.resolve_arrow_path(pair["copy"]),
            )
            target_fs.create_dir(target_path.rpartition("/")[0])
            copy_files(source_path, target_path, source_fs, target_fs)
        yield batch


def _ensure_readable_paths(
    spark: SparkSession, names_by_path: Mapping[str, str]
) -> dict[str, str]:
    """Copy files that Spark would skip to the shared scratch directory, and return the names keyed by readable path."""
    skipped_paths = [path for path in names_by_path if re.search(_SKIPPED_NAME, path)]
    if not skipped_paths:
        return dict(names_by_path)
    scratch_dir = files.qualify_path(spark, scratch_folder(spark, "copies"))
    target_paths = {
        path: files.join_path(scratch_dir, str(index))
        for index, path in enumerate(skipped_paths)
    }
    pairs_df = spark.createDataFrame(
        pa.table({"source": skipped_paths, "copy": list(target_paths.values())})
    )
    repartition_by_keys(pairs_df, ["source"]).mapInArrow(
        _copy_files, pairs_df.schema
    ).write.save(format="noop", mode="append")
    return {target_paths.get(path, path): name for path, name in names_by_path.items()}


def read_named_files(
    spark: SparkSession,
    reader: Callable[[list[str]], DataFrame],
    names_by_path: Mapping[str, str],
) -> tuple[DataFrame, pa.Table]:
    """Read the files whose qualified paths are the keys of ``names_by_path``.

    Returns the DataFrame and a lookup table mapping each ``uri`` in ``_metadata.file_path`` to its file's ``name``.
    """
    names_by_path = _ensure_readable_paths(spark, names_by_path)
    df = reader([files.literal(path) for path in names_by_path])
    uris = [uri.replace(":///", ":/", 1) for uri in df.inputFiles()]
    columns = {"uri": uris, "name": [names_by_path[unquote(uri)] for uri in uris]}
    return df, pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
