"""PII detection by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and context keywords. Each
anchor has a small parser that scans outwards to the boundaries of the value and validates it. A parser never
rescans text it has consumed, even if validation failed, so its spans are leftmost and non-overlapping.
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice, product

import ahocorasick
from pyspark.sql import DataFrame

from tracklake.llm.spans import Span, detect_spans, mask_text
from tracklake.operators.columns import with_column_once

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "address", "iban", "account", "identity", "telephone")

DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | DIGITS
_CAPITALS_AND_DIGITS = frozenset(string.ascii_uppercase) | DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_CHARS = DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_KEYWORD_SEPARATORS = frozenset(" \t.:#=")

SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
# Substrings that mark a URL as identifying a person.
PERSONAL_URL_PARTS = (
    "/~",
    "/@",
    "/u/",
    "/user/",
    "/users/",
    "/profile/",
    "/people/",
    "user=",
    "user_id=",
    "email=",
)
# Context keywords that precede a number, and filler words allowed between the keyword and the number.
ACCOUNT_KEYWORDS = ("account", "acct", "konto", "compte", "cuenta", "card")
IDENTITY_KEYWORDS = ("ssn", "social security", "passport", "tax id", "national id")
TELEPHONE_KEYWORDS = ("tel", "telephone", "telefon", "phone", "mobile", "fax")
CONTEXT_FILLER_WORDS = ("number", "nummer", "no", "nr", "is")

Parser = Callable[[str, int, int, int], tuple[int, list[Span]]]
"""Maps ``(text, anchor start, anchor end, previous stop offset)`` to ``(new stop offset, spans)``."""


def _run_end(text: str, at: int, allowed: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _run_start(text: str, at: int, allowed: frozenset[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _iter_separated_groups(
    text: str, at: int, allowed: frozenset[str], separators: str
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for consecutive runs of allowed characters from ``at``, joined by single separators."""
    while (end := _run_end(text, at, allowed)) > at:
        yield at, end
        if end == len(text) or text[end] not in separators:
            return
        at = end + 1


def _extract_digits(value: str) -> str:
    return "".join(filter(DIGITS.__contains__, value))


def is_card_number(value: str) -> bool:
    """Return whether a value has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(value)
    terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(terms) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether a string of uppercase letters, digits and spaces has a valid IBAN format and checksum."""
    code = value.replace(" ", "")
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
        == 1
    )


def _parse_email(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
    start = _run_start(text, at, _EMAIL_LOCAL_CHARS, floor)
    labels = list(_iter_separated_groups(text, after, _HOST_LABEL_CHARS, "."))
    if start == at or len(labels) < 2:
        return floor, []
    return labels[-1][1], [Span("email", start, labels[-1][1])]


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
    start = _run_start(text, at, DIGITS, floor)
    groups = list(islice(_iter_separated_groups(text, start, DIGITS, "."), 4))
    end = groups[-1][1]
    octets = [text[lo:hi].lstrip("0") or "0" for lo, hi in groups]
    is_valid = len(groups) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return end, [Span("ip", start, end)] if is_valid else []


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
    start = _run_start(text, at, _IPV6_CHARS, floor)
    end = _run_end(text, at, _IPV6_CHARS)
    inside_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    if inside_word or sum(map(bool, text[start:end].split(":"))) < 3:
        return end, []
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return end, []
    return end, [Span("address", start, end)]


def _parse_card(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
    _, end = max(_iter_separated_groups(text, at, DIGITS, " -"))
    if is_card_number(text[at:end]):
        return end, [Span("card", at, end)]
    # A card number merges with adjacent numbers into one long run, so check each group separately.
    groups = _iter_separated_groups(text, at, DIGITS, " -")
    return end, [
        Span("account", lo, hi) for lo, hi in groups if is_card_number(text[lo:hi])
    ]


def _phone_digit_end_offsets(text: str, at: int) -> list[int]:
    """Return the end offset of each digit in the phone number starting at ``at``."""
    return [
        i + 1 for i in range(at, _run_end(text, at, _PHONE_CHARS)) if text[i] in DIGITS
    ]


def _parse_phone(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
    ends = _phone_digit_end_offsets(text, at + 1)
    if 10 <= len(ends) <= 15:
        return ends[-1], [Span("phone", at, ends[-1])]
    # If other numbers follow, end the phone number at a space.
    return (
        ends[-1],
        [Span("telephone", at, end) for end in ends[9:15] if text[end] == " "][-1:],
    )


def _parse_url(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
    stop = _run_end(text, after, _URL_CHARS)
    location = text[after:stop].rstrip(".,;:!?").lower()
    user, _, host = location.partition("/")[0].rpartition("@")
    is_personal = user or any(part in location for part in PERSONAL_URL_PARTS)
    return stop, (
        [Span("url", at, after + len(location))]
        if is_personal and host[:1] in _ALPHANUMERIC
        else []
    )


def _make_context_parser(
    kind: str, find_value_end: Callable[[str, int], int | None]
) -> Parser:
    """Build a parser for the value that follows a context keyword, as in ``Account no.: 12345678``."""

    def parse(text: str, at: int, after: int, floor: int) -> tuple[int, list[Span]]:
        if text[at - 1 : at].isalnum() or text[after : after + 1].isalpha():
            return floor, []
        start = _run_end(text, after, _KEYWORD_SEPARATORS)
        while (
            text[start : (word_end := _run_end(text, start, _ALPHANUMERIC))].lower()
            in CONTEXT_FILLER_WORDS
        ):
            start = _run_end(text, word_end, _KEYWORD_SEPARATORS)
        end = find_value_end(text, start)
        return (end, [Span(kind, start, end)]) if end else (floor, [])

    return parse


def _iban_end(text: str, start: int) -> int | None:
    ends = [
        end
        for _, end in islice(
            _iter_separated_groups(text, start, _CAPITALS_AND_DIGITS, " "), 9
        )
    ]
    return next((end for end in reversed(ends) if is_iban(text[start:end])), None)


def _identifier_end(text: str, start: int) -> int | None:
    end = start
    for lo, hi in _iter_separated_groups(text, start, _CAPITALS_AND_DIGITS, " -"):
        if not _extract_digits(text[lo:hi]) or hi - start > 34:
            break
        end = hi
    return end if len(_extract_digits(text[start:end])) >= 6 else None


def _telephone_end(text: str, start: int) -> int | None:
    ends = _phone_digit_end_offsets(text, start)
    return ends[-1] if 7 <= len(ends) <= 15 else None


def _build_anchor_parsers() -> dict[str, Parser]:
    """Map each lowercase anchor to its parser."""
    return {
        "@": _parse_email,
        ":": _parse_ipv6,
        "iban": _make_context_parser("iban", _iban_end),
        **dict.fromkeys(string.digits, _parse_card),
        **dict.fromkeys(map(".".join, product(string.digits, repeat=2)), _parse_ipv4),
        **dict.fromkeys((f"+{digit}" for digit in string.digits), _parse_phone),
        **dict.fromkeys(SCHEMES, _parse_url),
        **dict.fromkeys(
            ACCOUNT_KEYWORDS, _make_context_parser("account", _identifier_end)
        ),
        **dict.fromkeys(
            IDENTITY_KEYWORDS, _make_context_parser("identity", _identifier_end)
        ),
        **dict.fromkeys(
            TELEPHONE_KEYWORDS, _make_context_parser("telephone", _telephone_end)
        ),
    }


class PiiDetector:
    """Detects PII in a text and returns its spans, sorted by start offset and then by ``KINDS`` order."""

    def __init__(self) -> None:
        self._parsers = _build_anchor_parsers()
        self._automaton = ahocorasick.Automaton()
        for anchor in self._parsers:
            self._automaton.add_word(anchor, anchor)
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        # Unlike str.lower, this preserves character offsets.
        lowercased = text.encode("ascii", "replace").lower().decode()
        consumed: dict[Parser, int] = defaultdict(int)
        spans = []
        for last_index, anchor in self._automaton.iter(lowercased):
            parser = self._parsers[anchor]
            start = last_index + 1 - len(anchor)
            if start >= consumed[parser]:
                consumed[parser], matches = parser(
                    text, start, last_index + 1, consumed[parser]
                )
                spans += matches
        return sorted(
            set(spans), key=lambda span: (span.start, KINDS.index(span.kind), span.end)
        )


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, the ``(kind, start, end)`` of every PII match in each text, without a shuffle.

    All rows are kept and scanned independently, with no truncation or deduplication. Null or empty text has no
    spans. An existing ``spans`` column is replaced; other columns pass through, including nulls.
    """
    return with_column_once(documents, "spans", detect_spans(text, PiiDetector()))


def mask_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``, preserving all rows and all other values."""
    return documents.withColumn(text, mask_text(text, PiiDetector()))
