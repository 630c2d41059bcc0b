"""Fuzzy term matching by intersecting a Levenshtein automaton with a trie.

Each state of the product automaton is the set of trie nodes reachable from the input so far, with
the minimum edit distance to each. States are built lazily and cached, so most words cost one lookup
per character and are rejected after a few characters, regardless of the number of terms.
"""

from __future__ import annotations

from collections.abc import Iterable

_STATE_CACHE_SIZE = 200_000
# Leetspeak digit-for-letter substitutions, which do not count as edits.
_LEET_SUBSTITUTIONS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t"}


def max_edits(term: str) -> int:
    """Return the maximum edit distance allowed for ``term``, based on its length."""
    return (len(term) >= 5) + (len(term) >= 8)


class _TrieNode:
    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.budget = 0


class _AutomatonState:
    __slots__ = ("edits", "matches", "moves")

    def __init__(self, edits: dict[_TrieNode, int]) -> None:
        self.edits, self.moves = edits, {}
        candidates = sorted((node.term, n) for node, n in edits.items() if node.term)
        self.matches = tuple(
            (term, n) for term, n in candidates if n <= max_edits(term)
        )


class FuzzyLexicon:
    """Matches words against a set of terms, allowing up to ``max_edits`` edits per term."""

    def __init__(self, terms: Iterable[str]) -> None:
        root = _TrieNode()
        for term in terms:
            path = [root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, max_edits(term))
        distances: dict[_TrieNode, int] = {}
        _reach(distances, root, 0)
        self._start = _AutomatonState(distances)
        self._dead = _AutomatonState({})
        self._n_states = 0

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return a (term, edit distance) pair for each term that matches ``word``."""
        state, dead_state = self._start, self._dead
        for char in word:
            state = state.moves.get(char) or self._add_move(state, char)
            if state is dead_state:
                break
        return state.matches

    def _add_move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        distances: dict[_TrieNode, int] = {}
        variants = char + _LEET_SUBSTITUTIONS.get(char, "")
        for node, edits in state.edits.items():
            for variant in variants:
                if variant in node.children:
                    _reach(distances, node.children[variant], edits)
            if edits < node.budget:
                # Treat the character as an insertion (same node) or a substitution (child node).
                for next_node in (node, *node.children.values()):
                    _reach(distances, next_node, edits + 1)
        self._n_states += bool(distances)
        if self._n_states > _STATE_CACHE_SIZE:
            self._start, self._n_states = _AutomatonState(self._start.edits), 0
        state.moves[char] = _AutomatonState(distances) if distances else self._dead
        return state.moves[char]


def _reach(distances: dict[_TrieNode, int], node: _TrieNode, edits: int) -> None:
    """Record the minimum edit distance to ``node`` and to descendants reachable by deletions."""
    if edits <= node.budget and edits < distances.get(node, edits + 1):
        distances[node] = edits
        if edits < node.budget:
            for child in node.children.values():
                _reach(distances, child, edits + 1)
