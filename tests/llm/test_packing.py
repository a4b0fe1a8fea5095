"""Tests that packed sequences contain every token exactly once, with little padding."""

import json
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import rows_of
from tests.llm.corpus import documents, with_clashing_columns, words
from tracklake.llm import packing, queries, tokens
from tracklake.llm.tables import read_table

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)
TEXT_FRAGMENTS = [*" \n\t.,'aZé1!日😀 \u0085 \x00", "  ", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    definition = (
        Path(tokens.default_tokenizer_file())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    assert tokens.splits_into_words(definition) == request.param.startswith("byte")
    return tokens.Encoder(
        definition, tokens.splits_into_words(definition)
    ), Tokenizer.from_str(definition)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoder_and_tokenizer, texts):
    encoder, reference_tokenizer = encoder_and_tokenizer
    ids, offsets = encoder(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_batches_uncached_words_and_does_not_evict_from_full_cache(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHED_FRAGMENTS", 1000)
    encoder = tokens.Encoder(tokenizer.to_str(), True)
    encoder._tokenizer = tokenizer_spy = mock.Mock(wraps=tokenizer)
    sample_words = words(Random(0), 2000)
    for text in (" ".join(sample_words), " ".join(sample_words[:400])):
        assert (
            encoder(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert [
        len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
    ] == [1]


def test_plain_words_skip_pretokenization_and_are_cached(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_FRAGMENTS", 1000)
    encoder = tokens.Encoder(tokenizer.to_str(), True)
    encoder._tokenizer = tokenizer_spy = mock.Mock(wraps=tokenizer)
    sample_words = ["it's", "voilà", "Größe", "λόγος", "слово", *words(Random(0), 2000)]
    text = " ".join(sample_words)
    assert (
        encoder(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert [
        call.args[0] for call in tokenizer_spy.encode_batch_fast.call_args_list
    ] == [["it's"]]

    encoder._merger = mock_merger = mock.Mock()
    text = " ".join(sample_words[:400])
    assert (
        encoder(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert not mock_merger.mock_calls


def test_encoder_matches_tokenizer_for_all_one_and_two_byte_characters(tokenizer):
    text = "".join(
        f" {char} a{char} {char}s e{char}{char}n" for char in map(chr, range(0x800))
    )
    ids, _ = tokens.Encoder(tokenizer.to_str(), True)(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(("token", "merges"), [("xĠ", [["x", "Ġ"]]), ("Ġzqx", [])])
def test_encoder_preserves_word_boundaries_with_cross_word_or_whole_word_tokens(
    tokenizer, token, merges
):
    definition = json.loads(tokenizer.to_str()) | {"added_tokens": []}
    model = definition["model"]
    model["vocab"][token] = len(model["vocab"])
    model.update(merges=merges + model["merges"], ignore_merges=not merges)
    text = "a zqx box of wax"
    definition = json.dumps(definition)
    ids, _ = tokens.Encoder(definition, True)(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_best_fit_subset_matches_brute_force(counts, capacity):
    subset = packing.find_best_fit_subset(counts, capacity)
    sums = set(
        map(
            sum,
            product(
                *(
                    range(0, length * count + 1, length)
                    for length, count in counts.items()
                )
            ),
        )
    )
    assert subset <= Counter(counts) and sum(subset.elements()) == max(
        total for total in sums if total <= capacity
    )


@given(HISTOGRAMS)
def test_plan_assigns_each_piece_exactly_once(histogram):
    plan = list(packing.plan_sequences(histogram, 30))
    assert all(sum(pattern.elements()) <= 30 for pattern, _ in plan)
    assert (
        Counter(
            length
            for pattern, repeats in plan
            for length in [*pattern.elements()] * repeats
        )
        == histogram
    )


def test_plan_outperforms_first_fit_and_does_not_grow_with_corpus_size():
    plan = list(packing.plan_sequences({4: 10**12, 3: 2 * 10**12}, 10))
    assert plan == [({4: 1, 3: 2}, 10**12)]


def test_plan_rejects_piece_exceeding_sequence_length():
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(packing.plan_sequences({11: 1}, 10))


def validate_sequences(pieces, rows, tokenizer, capacity):
    """Assert that the pieces match the tokenized rows and are contiguous; return the piece lengths per sequence."""
    expected, sequences = Counter(), defaultdict(list)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
        expected.update(
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        )
    assert Counter(piece[:5] for piece in pieces) == expected
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    return sequences


@pytest.mark.parametrize("broadcast_limit", [0, packing.MAX_BROADCAST_SHIFTS])
@pytest.mark.usefixtures("without_broadcast")
def test_packs_and_assembles_edge_case_rows(
    spark, tokenizer, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(packing, "MAX_BROADCAST_SHIFTS", broadcast_limit)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, "é😀 word " * 9000),
    ]
    rows += [(6, "the same text")] * 100
    packed = packing.pack_documents(
        with_clashing_columns(documents(spark, rows)),
        tokens.default_tokenizer_file(),
        16,
    )
    lengths = validate_sequences(
        rows_of(queries.with_checksums(packed).drop("token_ids")), rows, tokenizer, 16
    )

    token_bytes = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        rows_of(packed.select("sequence_id", "offset", "token_ids"))
    ):
        token_bytes[sequence_id] += ids
    assert sorted(rows_of(packing.assemble_sequences(packed, 16))) == [
        (
            sequence_id,
            token_bytes[sequence_id].ljust(64, b"\0"),
            [0, *accumulate(sizes[:-1])],
            sum(sizes),
        )
        for sequence_id, sizes in enumerate(lengths.values())
    ]


def test_empty_input_produces_no_pieces(spark):
    assert (
        packing.pack_documents(
            documents(spark, []), tokens.default_tokenizer_file()
        ).collect()
        == []
    )


def test_packs_full_table_with_low_padding_ratio(spark, medium_dir, tokenizer):
    rows = rows_of(read_table(spark, medium_dir, "documents").select("doc_id", "text"))
    sequences = validate_sequences(
        rows_of(queries.packed_pieces(spark, medium_dir)), rows, tokenizer, 2048
    )
    assert sum(map(sum, sequences.values())) > 0.995 * 2048 * len(sequences)
