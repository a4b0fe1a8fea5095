"""Encode and decode Zstandard WARC files: a dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
DICTIONARY_BYTES = 64 << 10

_BLANK_LINE = b"\r\n\r\n"
_RLE_BLOCK_TYPE = 1


class CorruptArchiveError(ValueError):
    """Raised when a frame or record does not conform to the archive format."""


class Record(NamedTuple):
    """A decoded archive frame. Field names are lower case. A corrupt frame has an ``error`` and no content."""

    offset: int
    fields: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(sha1).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null fields and adding the block's digest and length."""
    block_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def compress_records(
    records: Sequence[bytes], training_bytes: int = 4 << 20
) -> Iterator[bytes]:
    """Compress records into archive frames, without a dictionary if they are too few or too short to train one."""
    stride = 1 + sum(map(len, records)) // training_bytes
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(records[::stride]), k=1024, d=8
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        content = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield DICTIONARY_MAGIC.to_bytes(4, "little") + len(content).to_bytes(
            4, "little"
        ) + content
    yield from map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        records,
    )


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the file ends inside a frame")
    return data


def _read_frame_remainder(stream: BinaryIO, magic: bytes) -> bytes:
    """Read a frame using only its headers, so the next frame can be located even if the content is corrupt."""
    if int.from_bytes(magic, "little") in SKIPPABLE_MAGICS:
        size = _read_exactly(stream, 4)
        return magic + size + _read_exactly(stream, int.from_bytes(size, "little"))
    if magic != zstandard.FRAME_HEADER:
        raise CorruptArchiveError("no Zstandard frame starts here")
    header = magic + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    parts, is_last_block = [header], False
    while not is_last_block:
        parts.append(_read_exactly(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last_block = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        parts.append(
            _read_exactly(stream, 1 if block_type == _RLE_BLOCK_TYPE else size)
        )
    parts.append(
        _read_exactly(
            stream, 4 if zstandard.get_frame_parameters(header).has_checksum else 0
        )
    )
    return b"".join(parts)


def _build_decompressor(dictionary_frame: bytes) -> zstandard.ZstdDecompressor:
    content = dictionary_frame[8:]
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"{name} does not match the content")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its fields and payload, validating required fields, length and digests."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if version not in VERSIONS:
        raise CorruptArchiveError("the record does not start with a known WARC version")
    if not all(":" in line for line in lines):
        raise CorruptArchiveError("a header line has no colon")
    fields = {
        name.strip().lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError("content-length does not match the content")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _decode_frame(
    offset: int, frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> Record:
    try:
        return Record(
            offset, *parse_record(decompressor.decompressobj().decompress(frame))
        )
    except (CorruptArchiveError, zstandard.ZstdError) as exc:
        return Record(offset, error=str(exc))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records one at a time, continuing past corrupt records."""
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        while magic := stream.read(4):
            frame = _read_frame_remainder(stream, magic)
            if magic == zstandard.FRAME_HEADER:
                yield _decode_frame(offset, frame, decompressor)
            elif int.from_bytes(magic, "little") == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(frame)
            offset += len(frame)
    except (CorruptArchiveError, zstandard.ZstdError) as exc:
        yield Record(offset, error=f"{exc}; the rest of the file cannot be read")
