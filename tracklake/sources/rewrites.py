"""Delete rows from Parquet files in place, preserving their paths.

Spark cannot write to a given file name, so a task streams each file through pyarrow into a temporary file, which
then atomically replaces the original. Columns, types and the order of the remaining rows are preserved. Rows are
identified by key rather than position, so task retries are idempotent.
"""

import struct
import uuid
import zlib

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tracklake.operators.joins import repartition_by_keys
from tracklake.schemas import LONG, STRING, build_schema
from tracklake.sources import files
from tracklake.sources.scratch import materialize

REWRITE_RESULTS = build_schema(file_path=STRING, rows_left=LONG)

ROWS_PER_BATCH = 2048
ROW_GROUP_BYTES = 64 << 20

# Format of the .crc sidecar file that Hadoop writes for each file on a local filesystem.
_CHECKSUM_MAGIC = b"crc\0"
_BYTES_PER_CHECKSUM = 512


def _write_filtered_file(
    fs: FileSystem, path: str, temp_path: str, key: str, keys_to_drop: pa.Array
) -> int:
    """Copy the rows whose ``key`` is not in ``keys_to_drop`` to ``temp_path`` and return their count."""
    row_count, batches, buffered_bytes = 0, [], 0
    with (
        pq.ParquetFile(
            path, filesystem=fs, buffer_size=1 << 20, coerce_int96_timestamp_unit="us"
        ) as source,
        pq.ParquetWriter(
            temp_path, source.schema_arrow, filesystem=fs, compression="zstd"
        ) as writer,
    ):
        for batch in source.iter_batches(ROWS_PER_BATCH, use_threads=False):
            batches.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= ROW_GROUP_BYTES:
                row_count += _write_filtered_row_group(
                    writer, pa.Table.from_batches(batches), key, keys_to_drop
                )
                batches, buffered_bytes = [], 0
        return row_count + _write_filtered_row_group(
            writer,
            pa.Table.from_batches(batches, source.schema_arrow),
            key,
            keys_to_drop,
        )


def _write_filtered_row_group(
    writer: pq.ParquetWriter, row_group: pa.Table, key: str, keys_to_drop: pa.Array
) -> int:
    filtered = row_group.filter(
        pc.invert(
            pc.is_in(row_group[key].cast(keys_to_drop.type, safe=False), keys_to_drop)
        )
    )
    if filtered.num_rows:
        writer.write_table(filtered)
    return filtered.num_rows


def _write_checksums(fs: FileSystem, path: str, checksum_path: str) -> None:
    with (
        fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as data_file,
        fs.open_output_stream(
            checksum_path, compression=None, buffer_size=1 << 20
        ) as checksum_file,
    ):
        checksum_file.write(_CHECKSUM_MAGIC + struct.pack(">i", _BYTES_PER_CHECKSUM))
        while chunk := data_file.read(_BYTES_PER_CHECKSUM):
            checksum_file.write(struct.pack(">I", zlib.crc32(chunk)))


def _replace_file(fs: FileSystem, temp_path: str, path: str) -> None:
    folder, _, name = path.rpartition("/")
    checksum_path = f"{folder}/.{name}.crc"
    if not fs.get_file_info(checksum_path).is_file:
        fs.move(temp_path, path)
        return
    _write_checksums(fs, temp_path, f"{temp_path}.crc")
    # Hadoop ignores an empty checksum file, so the data stays readable if any of these three steps is interrupted.
    fs.open_output_stream(checksum_path).close()
    fs.move(temp_path, path)
    fs.move(f"{temp_path}.crc", checksum_path)


def _rewrite_file(temp_dir: str, key: str, matches: pa.Table) -> pa.Table:
    (fs, path), (_, folder) = files.resolve_arrow_path(
        matches["file_path"][0].as_py()
    ), files.resolve_arrow_path(temp_dir)
    temp_path = files.join_path(folder, uuid.uuid4().hex)
    rows_left = _write_filtered_file(
        fs, path, temp_path, key, matches[key].combine_chunks()
    )
    _replace_file(fs, temp_path, path)
    return matches.select(["file_path"])[:1].append_column("rows_left", [[rows_left]])


def drop_keys_from_files(matches_df: DataFrame, key: str, root: str) -> DataFrame:
    """Rewrite each ``file_path`` in ``matches_df`` without the keys listed for it, and return its ``rows_left``.

    The files must be under ``root``. A task holds one row group and one file's keys in memory. If all rows of a
    file are deleted, it remains as an empty Parquet file.
    """
    spark = matches_df.sparkSession
    with files.temporary_folder(
        spark, files.join_path(files.qualify_path(spark, root), "_temporary")
    ) as temp_dir:
        by_file = repartition_by_keys(
            matches_df.select("file_path", key), ["file_path"]
        ).groupBy("file_path")
        return materialize(
            by_file.applyInArrow(
                lambda matches: _rewrite_file(temp_dir, key, matches), REWRITE_RESULTS
            )
        )
