"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are ASCII and may use literals, ``\\xNN``, escaped punctuation, classes, groups, ``|``, ``?``, ``*``, ``+``
and ``{m,n}``. A leading ``(?i)`` enables case-insensitive matching. Any other syntax is rejected.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

BYTES = frozenset(range(256))
_QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Repeat(NamedTuple):
    """A byte set or group of alternatives, repeated between ``least`` and ``most`` times."""

    item: "frozenset[int] | list[list[_Repeat]]"
    least: int
    most: int | None


class _PatternParser:
    """Parses a pattern into a list of alternatives, each a list of repeats."""

    def __init__(self, pattern: str):
        self.any_case = pattern.startswith("(?i)")
        self.pattern = pattern.removeprefix("(?i)")
        self.at = 0
        self._require(pattern.isascii())
        self.alternatives = self._alternatives()
        self._require(not self._peek())

    def _require(self, condition: bool) -> None:
        if not condition:
            raise ValueError(
                f"Unsupported syntax near position {self.at} of {self.pattern!r}."
            )

    def _peek(self, length: int = 1) -> str:
        return self.pattern[self.at : self.at + length]

    def _take(self) -> str:
        self._require(self.at < len(self.pattern))
        self.at += 1
        return self.pattern[self.at - 1]

    def _skip(self, expected: str) -> bool:
        found = self._peek() == expected
        self.at += found
        return found

    def _alternatives(self) -> list[list[_Repeat]]:
        alternatives = [[]]
        while self._peek() not in ("", ")"):
            if self._skip("|"):
                alternatives.append([])
            else:
                alternatives[-1].append(_Repeat(self._item(), *self._quantifier()))
        return alternatives

    def _item(self) -> frozenset[int] | list[list[_Repeat]]:
        if self._skip("("):
            group = self._alternatives()
            self._require(self._skip(")"))
            return group
        if self._skip("["):
            return self._class()
        self._require(self._peek() not in ".^$?*+{")
        return self._cased([self._literal()])

    def _class(self) -> frozenset[int]:
        negated, members = self._skip("^"), []
        while not self._skip("]"):
            first = self._literal()
            last = (
                self._literal() if self._peek(2) != "-]" and self._skip("-") else first
            )
            members += range(first, last + 1)
        return BYTES - self._cased(members) if negated else self._cased(members)

    def _literal(self) -> int:
        if self._skip("\\"):
            if self._skip("x"):
                return int(self._take() + self._take(), 16)
            self._require(not self._peek().isalnum())
        return ord(self._take())

    def _cased(self, members: list[int]) -> frozenset[int]:
        return frozenset(
            bytes(members) + bytes(members).swapcase() if self.any_case else members
        )

    def _quantifier(self) -> tuple[int, int | None]:
        if self._peek() in _QUANTIFIERS:
            return _QUANTIFIERS[self._take()]
        if not self._skip("{"):
            return 1, 1
        min_count, comma, max_count = "".join(iter(self._take, "}")).partition(",")
        return int(min_count), (
            int(max_count) if max_count else None if comma else int(min_count)
        )


class _Nfa:
    """An NFA for multiple patterns, built with Thompson's construction. State 0 is the start state."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.backwards = backwards
        self.steps: list[tuple[int, frozenset[int], int]] = []
        self.skips: list[list[int]] = [[]]
        self.finals = [
            self._add(_PatternParser(pattern).alternatives, 0) for pattern in patterns
        ]

    def _state_after(self, *sources: int) -> int:
        for source in sources:
            self.skips[source].append(len(self.skips))
        self.skips.append([])
        return len(self.skips) - 1

    def _add(self, item: frozenset[int] | list[list[_Repeat]], start: int) -> int:
        if isinstance(item, frozenset):
            self.steps.append((start, item, end := self._state_after()))
            return end
        ends = []
        for repeats in item:
            state = start
            for repeat in reversed(repeats) if self.backwards else repeats:
                state = self._add_repeat(repeat, state)
            ends.append(state)
        return self._state_after(*ends)

    def _add_repeat(self, repeat: _Repeat, state: int) -> int:
        for _ in range(repeat.least):
            state = self._add(repeat.item, state)
        if repeat.most is None:
            loop = self._state_after(state)
            self.skips[self._add(repeat.item, loop)].append(loop)
            return self._state_after(loop)
        for _ in range(repeat.most - repeat.least):
            state = self._state_after(state, self._add(repeat.item, state))
        return state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``: all states reachable without consuming a byte."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)


class Automaton(NamedTuple):
    """A DFA starting at 0. ``transitions[state, byte]`` is the next state; ``accepts[state, pattern]`` marks a match."""

    transitions: np.ndarray
    accepts: np.ndarray


def _determinise(nfa: _Nfa) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    membership = np.array(
        [[byte in allowed for _, allowed, _ in nfa.steps] for byte in range(256)]
    )
    classes, byte_to_class = np.unique(membership, axis=0, return_inverse=True)
    moves = [defaultdict(list) for _ in classes]
    for byte_class, step in np.argwhere(classes):
        source, _, target = nfa.steps[step]
        moves[byte_class][source].append(target)

    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        transitions.append([])
        for move in moves:
            next_subset = nfa.closure(
                target for state in subset & move.keys() for target in move[state]
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions[-1].append(state_ids[next_subset])
    accepts = [[final in subset for final in nfa.finals] for subset in subsets]
    return Automaton(np.array(transitions)[:, byte_to_class], np.array(accepts))


def _factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Assign the same integer id to equal rows, in order of first appearance."""
    row_ids: dict[bytes, int] = {}
    return np.array([row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows])


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining blocks until each contains only equivalent states."""
    transitions, accepts = automaton
    blocks = _factorise_rows(accepts)
    while (
        refined := _factorise_rows(np.column_stack([blocks, blocks[transitions]]))
    ).max() > blocks.max():
        blocks = refined
    _, state_ids = np.unique(blocks, return_index=True)
    return Automaton(
        blocks[transitions[state_ids]].astype(np.min_scalar_type(len(state_ids))),
        accepts[state_ids],
    )


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that accepts a pattern when the entire input consumed so far matches it."""
    return _minimise(_determinise(_Nfa(patterns, backwards=False)))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts a pattern at each byte where a match starts."""
    nfa = _Nfa(patterns, backwards=True)
    nfa.steps.append((0, BYTES, 0))
    return _minimise(_determinise(nfa))
