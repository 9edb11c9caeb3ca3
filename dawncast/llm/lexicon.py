"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie, and their Levenshtein automata are run over it simultaneously. Each state of this
intersection is the set of trie nodes reachable from the input so far, each with its edit count. States and transitions
are built lazily and cached, so matching a word costs one lookup per character, regardless of lexicon size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

STEM_MARK = "-"
MAX_EDITS = 2


class Match(NamedTuple):
    """The edit distance to a matched term, and the term's index in the lexicon."""

    edits: int
    term: int


def max_edit_distance(spelling: str) -> int:
    """Return the edit distance allowed for a term. Short terms must match exactly to avoid false positives."""
    return 0 if len(spelling) < 5 else 1 if len(spelling) < 9 else MAX_EDITS


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    most_edits: int = 0
    ends: list[tuple[int, int]] = field(default_factory=list)
    stem: int | None = None


class _AutomatonState(NamedTuple):
    """An NFA state. ``awaits`` is the letter that completes a transposition, or ``STEM_MARK`` if any suffix matches."""

    node: _Node
    edits: int
    awaits: str = ""


@dataclass(eq=False)
class _State:
    positions: frozenset[_AutomatonState]
    match: Match | None
    transitions: dict[str, "_State"] = field(default_factory=dict)


class Lexicon:
    """A fuzzy matcher for lowercase terms. A term ending in ``STEM_MARK`` also matches any word with that exact prefix.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters. Misspellings rarely affect
    the first letter, so the only edit allowed there is substitution by a digit or symbol.

    ``forms`` holds pairs of a stem's index and a full word form. Each form matches its stem within its own edit limit.
    """

    def __init__(self, terms: Sequence[str], forms: Iterable[tuple[int, str]] = ()):
        self._root = _Node()
        for term_index, term in [*enumerate(terms), *forms]:
            spelling = term.removesuffix(STEM_MARK)
            node = self._root
            for letter in spelling:
                node = node.children.setdefault(letter, _Node())
                node.most_edits = max(node.most_edits, max_edit_distance(spelling))
            node.ends.append((term_index, max_edit_distance(spelling)))
            if spelling != term and node.stem is None:
                node.stem = term_index
        self._states: dict[frozenset[_AutomatonState], _State] = {}
        self._dead = self._state([])
        self._start = _State(frozenset([_AutomatonState(self._root, 0)]), None)

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, breaking ties by lexicon order."""
        state = self._start
        for character in word:
            if character not in state.transitions:
                successors = (
                    successor
                    for position in state.positions
                    for successor in self._moves(position, character)
                )
                state.transitions[character] = self._state(successors)
            state = state.transitions[character]
            if state is self._dead:
                break
        return state.match

    def _moves(
        self, position: _AutomatonState, character: str
    ) -> Iterator[_AutomatonState]:
        node, edits, expected = position
        if expected == STEM_MARK:
            yield position
        elif expected:
            if character == expected:
                yield _AutomatonState(node, edits)
        elif node is self._root:
            for letter, child in node.children.items():
                if letter == character or not character.isalpha():
                    yield _AutomatonState(child, int(letter != character))
        else:
            yield _AutomatonState(node, edits + 1)
            for letter, child in node.children.items():
                yield _AutomatonState(child, edits + (letter != character))
                if character in child.children:
                    yield _AutomatonState(child.children[character], edits + 1, letter)
            if node.stem is not None and not edits:
                yield _AutomatonState(node, 0, STEM_MARK)

    def _state(self, successors: Iterable[_AutomatonState]) -> _State:
        """Return the DFA state for ``successors`` and every position reachable by deletions (their epsilon closure)."""
        positions, stack = set(), list(successors)
        while stack:
            position = stack.pop()
            if position.edits <= position.node.most_edits and position not in positions:
                positions.add(position)
                if not position.awaits:
                    stack += [
                        _AutomatonState(child, position.edits + 1)
                        for child in position.node.children.values()
                    ]
        matches = [
            Match(0, node.stem)
            for node, _, expected in positions
            if expected == STEM_MARK
        ]
        for node, edits, expected in positions:
            matches += [
                Match(edits, term)
                for term, max_edits in node.ends
                if edits <= max_edits and not expected
            ]
        key = frozenset(positions)
        return self._states.setdefault(key, _State(key, min(matches, default=None)))
