"""Write web pages to Zstandard WARC archives and read them back, one stream per task.

Tasks access files through pyarrow, which needs its own access to the underlying storage.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tracklake.llm.warc_format import (
    CorruptArchiveError,
    compress_records,
    format_record,
    format_digest,
    read_records,
)
from tracklake.operators.joins import lookup_join, task_count
from tracklake.sources import files
from tracklake.sources.scratch import materialize

REVISIT_MIN_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
ARCHIVE_BYTES = 64 << 20
BATCH_BYTES = 4 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def _batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield batches of consecutive items, closing each batch once its size reaches or exceeds ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can derive its response's id without cross-task coordination."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, date))).urn}>"


def _format_page_record(row: dict, date: str) -> bytes:
    page, response = row["page"], row["response"]
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _record_id(page, row["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(row["digest"])),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if response:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(response, row["digest"], date),
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    return format_record(fields, http_headers.encode() + (row["payload"] or b""))


def _deduplicate_payloads(pages: DataFrame, revisit_min_bytes: int) -> DataFrame:
    """Replace duplicate payloads of at least ``revisit_min_bytes`` with a reference to the page that stores them."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.struct("page_id", F.make_valid_utf8("url").alias("url")).alias("page"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("bytes"),
    )
    duplicates = (
        payloads.where(F.col("bytes") >= revisit_min_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("response"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    is_revisit = F.col("response") != F.col("page")
    return lookup_join(
        payloads, materialize(duplicates.drop("pages")), "digest", "left"
    ).withColumns(
        {
            "response": F.when(is_revisit, F.col("response")),
            "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
        }
    )


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return a ``(path, records)`` manifest of the archives.

    Among identical payloads of at least ``revisit_min_bytes``, the page with the largest id, then URL, is stored as
    a response and the others as revisits of it; exact duplicates of that row are also responses. Null ids sort
    lowest, null HTML becomes an empty payload and a null URL becomes ``about:blank``. Other columns are ignored,
    and empty input writes no archive. Each task buffers one archive of about ``archive_bytes``, or one larger page.

    Failed or retried tasks may leave orphan files, so read from the manifest instead of listing the directory.
    """
    date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    directory = files.qualify_path(pages.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(row, date)
            for batch in batches
            for row in batch.to_pylist()
        )
        for archive in _batch_by_size(records, len, archive_bytes):
            file_name = f"{uuid.uuid4().hex}.warc.zst"
            fs, fs_path = files.resolve_arrow_path(directory)
            fs.create_dir(fs_path)
            with fs.open_output_stream(
                f"{fs_path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                stream.writelines(compress_records(archive))
            yield pa.record_batch(
                {"path": [f"{directory}/{file_name}"], "records": [len(archive)]}
            )

    return materialize(
        _deduplicate_payloads(pages, revisit_min_bytes).mapInArrow(
            write_partition, "path string, records long"
        )
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` of every ``*.warc.zst`` file under a directory."""
    archive_files = files.list_files(spark, directory).where(
        F.col("file_path").endswith(".warc.zst")
    )
    return archive_files.select(
        F.concat(F.lit(f"{files.qualify_path(spark, directory)}/"), "file_path").alias(
            "path"
        )
    )


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives in the ``path`` column into ``(path, offset, fields, payload, error)`` rows.

    ``fields`` maps lower-case header names to values, and ``payload`` is the block without HTTP headers. A
    corrupt record fails the job if ``strict`` is set, and otherwise becomes a row with an ``error``. Duplicate
    paths are read once; null paths, empty files and other columns are ignored. Files are streamed, so memory
    use depends on the largest record rather than on the archive size.
    """

    def read_archive(path: str) -> Iterator[dict]:
        fs, fs_path = files.resolve_arrow_path(path)
        with fs.open_input_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in read_records(stream):
                if strict and record.error:
                    raise CorruptArchiveError(
                        f"{path}, byte {record.offset}: {record.error}"
                    )
                yield {"path": path, **record._asdict()}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_archive(path)
        )
        for row_batch in _batch_by_size(
            rows, lambda row: 1024 + len(row["payload"] or b""), BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(row_batch, RECORD_SCHEMA)

    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(task_count(archives.sparkSession))
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Summarise each page record written by :func:`write_archives`, resolving revisits to their responses."""
    fields = F.col("fields")
    metadata = materialize(
        records.select(
            fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    responses = metadata.where(F.col("record_type") == "response")
    revisits = metadata.where(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "response_id"
    )
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup_join(revisits, targets, "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")
