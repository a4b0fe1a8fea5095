"""Tests for WARC round trips and corruption detection. All pages and corrupt records here are synthetic."""

import hashlib
import io
import struct
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.comparing import assert_matches_sql, assert_rows, rows_of
from tests.llm.corpus import with_clashing_columns, words
from tracklake.llm import queries, warc, warc_sql
from tracklake.llm.warc_format import (
    DICTIONARY_MAGIC,
    compress_records,
    format_record,
    read_records,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:0>",
    "WARC-Date": "2025-05-05T00:00:00Z",
}
BLOCKS = [" ".join(words(Random(seed), 200)).encode() for seed in range(60)] + [
    b"",
    b"\r\n\r\n",
    b"a" * 400_000,
]
VALID_RECORD = format_record(FIELDS, b"content")


def read(*frames):
    return list(read_records(io.BytesIO(b"".join(frames))))


def compute_expected_inventory(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, content in payloads
            if content == payload and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def test_archive_contains_dictionary_and_one_frame_per_record():
    dict_frame, *frames = compress_records(
        [format_record(FIELDS, block) for block in BLOCKS]
    )
    assert struct.unpack("<II", dict_frame[:8]) == (
        DICTIONARY_MAGIC,
        len(dict_frame) - 8,
    ) and len(frames) == len(BLOCKS)
    records = read(dict_frame, *frames)
    assert [record.payload for record in records] == BLOCKS and records[
        1
    ].offset == len(dict_frame) + len(frames[0])
    assert all("ictionary" in record.error for record in read(*frames))

    raw_dict = zstandard.decompress(dict_frame[8:])
    raw_dict_frame = struct.pack("<II", DICTIONARY_MAGIC, len(raw_dict)) + raw_dict
    skippable_frame = struct.pack("<IIB", 0x184D2A50, 1, 0)
    assert [
        record.payload for record in read(raw_dict_frame, skippable_frame, *frames)
    ] == BLOCKS


def test_reads_folded_headers_and_hex_digests_from_other_writers():
    fields = FIELDS | {
        "Note": "two\r\n lines",
        "warc-payload-digest": f"SHA256:{hashlib.sha256(b'x').hexdigest()}",
    }
    (record,) = read(
        zstandard.ZstdCompressor(write_content_size=False).compress(
            format_record(fields, b"x")
        )
    )
    assert (record.payload, record.fields["note"]) == (b"x", "two lines")


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date", b"Other"), "warc-date"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "colon"),
        (VALID_RECORD.replace(b"Length: 7", b"Length: 8"), "content-length"),
        (VALID_RECORD[:-4], "content-length"),
        (VALID_RECORD + VALID_RECORD, "content-length"),
        (VALID_RECORD.replace(b"content", b"CONTENT"), "warc-block-digest"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(damaged, fault):
    first, second = read(zstandard.compress(damaged), zstandard.compress(VALID_RECORD))
    assert fault in first.error and second.payload == b"content"


def test_reports_truncation_at_any_offset():
    (frame,) = compress_records([VALID_RECORD])
    for length in range(1, len(frame)):
        assert [bool(record.error) for record in read(frame, frame[:length])] == [
            False,
            True,
        ]
    assert "checksum" in read(frame[:-1] + bytes([frame[-1] ^ 1]))[0].error


@pytest.mark.usefixtures("without_broadcast")
def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    shared, small = "é" * 500, "x" * 999
    pages = [
        (1, "http://a/é b\r\nWARC-Type: x", shared),
        (7, None, shared),
        (7, None, shared),
        (None, "", shared),
    ]
    pages += [
        (2, "u", small),
        (3, "u", small),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", "WARC/1.1\r\n\r\n" * 500_000),
    ]
    pages_df = with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    archives = warc.write_archives(
        pages_df, str(tmp_path / "the é%20 folder"), archive_bytes=2000
    )
    assert_rows(
        warc.build_page_inventory(warc.read_archives(archives.union(archives))),
        compute_expected_inventory(pages),
    )
    assert_rows(
        warc.list_archives(spark, str(tmp_path)), rows_of(archives.select("path"))
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    )
    assert warc.build_page_inventory(
        warc.read_archives(archives)
    ).collect() == [] and not list(tmp_path.iterdir())


def test_corrupt_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    Path(tmp_path, "_a.warc.zst").write_bytes(
        zstandard.compress(VALID_RECORD) + b"rubbish"
    )
    archives = warc.list_archives(spark, str(tmp_path))
    assert_rows(
        warc.read_archives(archives, strict=False).select("payload"),
        [(b"content",), (None,)],
    )
    with pytest.raises(PythonException, match="no Zstandard frame"):
        warc.read_archives(archives).collect()


def test_full_table_with_duplicates_matches_reference_sql(spark, medium_dir, tmp_path):
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet")
    pages.union(pages.selectExpr("-page_id - 1", "url", "html")).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        warc_sql.ARCHIVED_PAGES,
        str(tmp_path),
    )
