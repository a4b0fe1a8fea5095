"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders
from tokenizers.pre_tokenizers import ByteLevel

from tracklake.llm.arrays import from_blobs, lengths_to_offsets, concat_ranges, to_blobs
from tracklake.llm.texts import map_slices, sanitize_text

TOKEN_TYPE = np.dtype("<u4")
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
CACHED_FRAGMENTS = 400_000
# Limit the batch size because the tokenizer returns a large object for each fragment.
_FRAGMENTS_PER_CALL = 2048
# A space followed by Latin, Greek or Cyrillic letters. Byte-level BPE treats this as one word in every Unicode version.
_PLAIN_WORD = r"^ [A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\x{17F}\x{391}-\x{3A1}\x{3A3}-\x{3CE}\x{400}-\x{481}]+$"
# Balances BPE merge time, which grows with the length of a run of words, against the call overhead of short runs.
_WORDS_PER_RUN = 128


def default_tokenizer_file() -> str:
    """Return the byte-level BPE tokenizer path under the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def splits_into_words(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where no token spans a word and the following space."""
    config = json.loads(tokenizer_json)
    pre_tok = config.get("pre_tokenizer") or {}
    is_plain = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex", True)
        and not pre_tok["add_prefix_space"]
    )
    spans_words = any(
        token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    return is_plain and not config.get("normalizer") and not spans_words


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each byte-level token's length in bytes, indexed by id, or None if ids do not determine the lengths."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    is_byte_bpe = model.get("type") == "BPE" and all(
        char in model["vocab"] for char in ByteLevel.alphabet()
    )
    if (
        has_affixes
        or not is_byte_bpe
        or any(
            token["lstrip"] or not token["content"].isascii() for token in added_tokens
        )
    ):
        return None
    token_to_id = model["vocab"] | {
        token["content"]: token["id"] for token in added_tokens
    }
    byte_lengths = np.zeros(max(token_to_id.values()) + 1, np.int64)
    byte_lengths[list(token_to_id.values())] = list(map(len, token_to_id))
    return byte_lengths


def _merges_respect_word_boundaries(config: dict) -> bool:
    """Return whether byte-level BPE merges produce the same ids for plain words encoded together or separately."""
    model = config["model"]
    decode = decoders.ByteLevel().decode
    uses_whole_words = model.get("ignore_merges") or any(
        token["content"].isalpha() for token in config["added_tokens"]
    )
    # The byte-level vocabulary represents a space as U+0120.
    return not uses_whole_words and all(
        decode([token]).isspace() for token in model["vocab"] if "Ġ" in token[1:]
    )


def _fragment_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed byte-level BPE token starts: a space, newline, period or comma after a word."""
    after_letter = ((data[:-1] | 0x20) - ord("a")) < 26
    # No two-byte character from U+00C0 onward is whitespace.
    after_non_space = (data[:-1] - 0x21) < 0x5E
    after_non_space[1:] |= (data[:-2] - 0xC3) < 0x1D
    next_bytes = data[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = after_non_space & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_start[1:-1] |= after_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_start


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_TYPE), lengths_to_offsets(
        list(map(len, ids))
    )


def _batch_fragments(fragments: pa.Array) -> Iterator[pa.Array]:
    return (
        fragments[start : start + _FRAGMENTS_PER_CALL]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL)
    )


class Encoder:
    """Tokenizer wrapper that produces identical token ids, caching them per distinct word where that is safe."""

    def __init__(self, tokenizer_json: str, cache_words: bool):
        config = json.loads(tokenizer_json)
        self._widths = _token_byte_lengths(config) if cache_words else None
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if self._widths is not None and _merges_respect_word_boundaries(config):
            self._merger = Tokenizer(self._tokenizer.model)
            self._merger.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=False
            )
        self._by_words = cache_words
        self._known = self._known_ids = pa.array([], pa.binary())

    def _encode_joined(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids. For speed, adjacent fragments no token can span are encoded together."""
        if self._widths is None:
            return to_blobs(*_encode(self._tokenizer, fragments))
        data, offsets = from_blobs(fragments, np.uint8)
        ids, _ = _encode(
            self._tokenizer, to_blobs(data, offsets[~_fragment_starts(data)[offsets]])
        )
        return self._cut_at(ids, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each plain word's token ids, skipping regex pre-tokenization, which takes half the encoding time."""
        data, offsets = from_blobs(words, np.uint8)
        ids, _ = _encode(
            self._merger,
            to_blobs(data, np.append(offsets[:-1:_WORDS_PER_RUN], offsets[-1])),
        )
        return self._cut_at(ids, offsets)

    def _cut_at(self, ids: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
        return to_blobs(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), byte_offsets)
        )

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Encode and cache the fragments, and return their cache indices."""
        is_plain = np.zeros(len(fragments), bool)
        if self._merger is not None:
            is_plain = pc.match_substring_regex(
                fragments.cast(pa.string()), _PLAIN_WORD
            ).to_numpy(zero_copy_only=False)
        others = fragments.filter(~is_plain)
        words = fragments.filter(is_plain)
        indices = (
            len(self._known)
            - 1
            + np.where(
                is_plain, len(others) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
        )
        ids = [
            *map(self._encode_joined, _batch_fragments(others)),
            *map(self._encode_words, _batch_fragments(words)),
        ]
        self._known_ids = pa.concat_arrays([self._known_ids, *ids])
        self._known = pa.concat_arrays([self._known, others, words])
        return indices

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        if len(self._known) > CACHED_FRAGMENTS or not self._by_words:
            # Evict the newest entries, since common words are among the first to be cached.
            num_retained = CACHED_FRAGMENTS // 2 if self._by_words else 0
            self._known, self._known_ids = (
                self._known[:num_retained],
                self._known_ids[:num_retained],
            )
        # Arrow rehashes the value set on every call, so use the fragments as the set instead of the much larger cache.
        fragment_indices = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        cache_indices[cache_indices < 0] = self._learn(
            fragments.filter(cache_indices < 0)
        )
        return self._known_ids.take(cache_indices)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = from_blobs(texts, np.uint8)
        is_start = (
            _fragment_starts(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        is_start[text_offsets] = True
        boundaries = np.flatnonzero(is_start)
        fragments = to_blobs(data, boundaries).dictionary_encode()
        ids, fragment_offsets = from_blobs(
            self._ids_of(fragments.dictionary).take(fragments.indices), TOKEN_TYPE
        )
        return ids, fragment_offsets[np.searchsorted(boundaries, text_offsets)]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int = SEQUENCE_LENGTH,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``eod_token_id`` and split into pieces of ``max_length`` plus any remainder.

    Each output row has ``doc_id``, the piece's ``start`` offset and ``length``, the document's total ``doc_tokens``,
    and ``token_ids`` packed as little-endian unsigned 32-bit integers. The tokenizer file is read on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    cache_words = splits_into_words(tokenizer_json)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value, cache_words)
            ids, offsets = encoder(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
            )
            lengths = np.minimum(doc_lengths[rows] - starts, max_length)
            columns = {
                "doc_id": pc.take(batch["doc_id"], rows),
                "start": starts,
                "length": lengths,
            }
            pieces = to_blobs(
                np.insert(ids, offsets[1:], eod_token_id), lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                columns | {"doc_tokens": doc_lengths[rows], "token_ids": pieces}
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, doc_tokens long, token_ids binary"
    )
    return map_slices(
        documents.select("doc_id", sanitize_text("text").alias("text")),
        tokenize_batches,
        schema,
    )
