"""Tests for anchor-based PII detection against a regex reference. All personal data here is synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import documents, with_clashing_columns
from tracklake.llm import pii, queries
from tracklake.llm.tables import read_table

find_pii = pii.PiiDetector()
CARD = "4111111111111111"


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(card_digits):
    return (
        sum(card_digits[::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_pii_with_regex(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span())
        for kind, match in matches
        if PATTERNS[kind][1](match.group())
    ]
    return sorted(valid_spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"@@..++- ()a1907é😀İ\n:",
    "x.org",
    "10.0",
    "255",
    "256",
    "0001",
    CARD,
    "+1 555",
    "0100 12",
    "card ",
    "tel",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_pii_kinds_match_regex_reference(text):
    assert [
        span for span in find_pii(text) if span.kind in pii.BASE_KINDS
    ] == find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("See HTTPS://example.org/users/ann.", "url", "HTTPS://example.org/users/ann"),
        ("ftp://ann:made-up@host/file", "url", "ftp://ann:made-up@host/file"),
        ("from 2001:db8::7 today", "address", "2001:db8::7"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account no.: 1234-5678 is mine", "account", "1234-5678"),
        ("my SSN is 000-12-3456.", "identity", "000-12-3456"),
        ("Tel. (555) 010-0199, evenings", "telephone", "(555) 010-0199"),
        (f"{CARD} 20250101", "account", CARD),
        ("+1 (555) 010-0199 20250101", "telephone", "+1 (555) 010-0199"),
    ],
)
def test_detects_pii_from_url_schemes_and_context_cues(text, kind, value):
    assert [(span.kind, text[span.start : span.end]) for span in find_pii(text)] == [
        (kind, value)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "https://example.org/about",
        "at 12:30:45",
        "hotel 1234567",
        "IBAN GB00 WEST 1234 5698 7654 32",
        "account 2024",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_pii(text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1", ":", "tel 1 ", "card no ", "http://"]
)
def test_detects_pii_after_many_repeated_anchors(unit):
    text = unit * 50_000 + " ann@example.org"
    assert find_pii(text)[-1] == ("email", len(text) - 15, len(text))


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "é " * 1_500_000 + "a@b.c"
    docs = documents(
        spark, [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c"), (3, long_text)]
    )
    result = pii.find_personal_data(with_clashing_columns(docs))
    expected = [(1, []), (2, []), (None, [0]), (None, [0]), (3, [3_000_000])]
    assert_rows(
        result.filter("size = 'extra'").select("doc_id", "spans.start"), expected
    )
    assert pii.find_personal_data(documents(spark, [])).collect() == []


def test_masks_all_pii_and_preserves_other_text(spark):
    texts = [
        None,
        "",
        "nothing here",
        "é a@b.c and 10.0.0.1!",
        "4111 1111 1111 1111 25.0.0.1",
    ]
    masked = pii.mask_pii(documents(spark, enumerate(texts)))
    expected = [*texts[:3], "é <EMAIL> and <IP>!", "<CARD> <IP>"]
    assert_rows(masked.select("doc_id", "text"), enumerate(expected))


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    docs = spark.sql("SELECT concat(CAST(X'FF20' AS STRING), 'a@b.c') AS text")
    assert_rows(pii.find_personal_data(docs).select("spans.start"), [([2],)])


def test_report_matches_regex_reference_on_full_table(spark, medium_dir):
    expected = []
    for doc_id, text in rows_of(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    ):
        spans = find_pii_with_regex(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
                digest,
            )
        )
    assert_rows(queries.personal_data_report(spark, medium_dir).drop("spans"), expected)
