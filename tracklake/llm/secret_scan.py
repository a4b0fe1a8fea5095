"""Secret detection using a single deterministic finite automaton (DFA) for all rules.

The DFA scans each text once, with one table lookup per byte regardless of the number of rules, and records the start
offset and rule of each match. Only the matched bytes are rescanned, to find the end offsets.
"""

from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tracklake.llm.automaton import compile_matcher, compile_start_finder
from tracklake.llm.spans import Span, detect_spans, mask_text
from tracklake.operators.columns import with_column_once


class SecretRule(NamedTuple):
    """A rule that matches the prefix ``lead`` followed by a ``value`` of at least ``min_length`` bytes.

    A rule's matches are leftmost-longest and non-overlapping. Matches whose value is too short are dropped.
    """

    kind: str
    lead: str
    value: str
    min_length: int

    @property
    def pattern(self) -> str:
        """The regex for a full match. A ``(?i)`` flag at the start of ``lead`` also applies to ``value``."""
        flag = "(?i)" if self.lead.startswith("(?i)") else ""
        return f"{flag}({self.lead.removeprefix(flag)})({self.value})"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        6,
    ),
    SecretRule("access", "AKIA", "[A-Z0-9]+", 16),
    SecretRule("hex", "", "[0-9a-f]{24,}", 24),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# The published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    SecretRule("stripe", "[sr]k_live_", "[A-Za-z0-9]+", 16),
    SecretRule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]+", 16),
    SecretRule("bearer", "Bearer +", "[A-Za-z0-9+/_.=-]+", 20),
    SecretRule(
        "pem", "-----BEGIN [A-Z ]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\x0A\x0D]+", 32
    ),
)


class _LongestMatcher:
    """Finds the end offset of a pattern's longest match from a given start offset."""

    def __init__(self, pattern: str):
        transitions, accepts = compile_matcher([pattern])
        is_absorbing = (transitions == np.arange(len(transitions))[:, None]).all(axis=1)
        self._transitions = transitions.tolist()
        self._accepts = accepts[:, 0].tolist()
        self._dead = (is_absorbing & ~accepts[:, 0]).tolist()

    def __call__(self, data: bytes, start: int, stop: int) -> int:
        state, end = 0, start
        for pos in range(start, stop):
            state = self._transitions[state][data[pos]]
            if self._dead[state]:
                break
            if self._accepts[state]:
                end = pos + 1
        return end


class SecretDetector:
    """Detects secrets in a text and returns their spans, sorted by start offset and then by rule order."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = tuple(rules)
        transitions, accepts = compile_start_finder([rule.pattern for rule in rules])
        if accepts[0].any():
            raise ValueError("A rule must not match the empty text.")
        self._transitions = transitions.tolist()
        self._starting = [np.flatnonzero(row).tolist() for row in accepts]
        self._match_ends = [_LongestMatcher(rule.pattern) for rule in rules]
        self._lead_ends = [_LongestMatcher(rule.lead) for rule in rules]

    def _starts(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Return the byte offset and rule index of every match start, in ascending order."""
        transitions = self._transitions
        state_rules = self._starting
        state, starts, states = 0, array("I"), array("I")
        for bytes_read, byte in enumerate(data[::-1], 1):
            state = transitions[state][byte]
            if state_rules[state]:
                starts.append(len(data) - bytes_read)
                states.append(state)
        return (
            (pos, idx)
            for pos, state in zip(reversed(starts), reversed(states))
            for idx in state_rules[state]
        )

    def __call__(self, text: str) -> list[Span]:
        data = text.encode()
        last_match_ends = [0] * len(self._rules)
        spans = []
        for start, rule_idx in self._starts(data):
            if start >= last_match_ends[rule_idx]:
                end = last_match_ends[rule_idx] = self._match_ends[rule_idx](
                    data, start, len(data)
                )
                if (
                    end - self._lead_ends[rule_idx](data, start, end)
                    >= self._rules[rule_idx].min_length
                ):
                    spans.append(Span(self._rules[rule_idx].kind, start, end))
        return (
            _to_code_point_spans(spans, data)
            if spans and len(data) > len(text)
            else spans
        )


def _to_code_point_spans(spans: list[Span], data: bytes) -> list[Span]:
    code_point_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    return [
        Span(kind, *np.searchsorted(code_point_starts, byte_offsets).tolist())
        for kind, *byte_offsets in spans
    ]


def find_secrets(
    documents: DataFrame, text_col: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end)`` of every secret in each text, without a shuffle.

    Every row is kept and scanned independently and in full, including long and duplicate texts. Null or empty
    texts have no spans. An existing ``spans`` column is replaced; all other columns pass through, including nulls.
    """
    return with_column_once(
        documents, "spans", detect_spans(text_col, SecretDetector(rules))
    )


def mask_secrets(
    documents: DataFrame, text_col: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Replace secrets with placeholders such as ``<HEX>``, preserving all rows and all other values."""
    return documents.withColumn(text_col, mask_text(text_col, SecretDetector(rules)))
