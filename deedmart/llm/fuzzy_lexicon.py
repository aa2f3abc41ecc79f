"""Fuzzy matching of words to lexicon terms, using Levenshtein automata intersected with a trie.

A *position* pairs a trie node with the number of edits needed to reach it, so a set of positions is
a combined state of all the terms' Levenshtein automata. States and transitions are built lazily.
Once the cache is warm, matching costs one table lookup per character, and most words are rejected
within three characters.
"""

from collections.abc import Iterable

# Maximum number of cached states before the automaton is reset.
MAX_STATES = 50_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for ``term``: 0, 1 or 2, depending on its length.

    Short terms must match exactly, because their near matches are ordinary words.
    """
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.budget = 0


class FuzzyLexicon:
    """Matches words to ``terms``. An edit inserts, deletes or replaces one character."""

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._restart()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, term)`` for the closest term within its edit limit, or None."""
        return self._read(word)[1]

    def may_begin(self, prefix: str) -> bool:
        """Return whether any word starting with ``prefix`` could match a term."""
        return bool(self._read(prefix)[0])

    def _read(self, word: str) -> tuple[frozenset, tuple[int, str] | None]:
        if len(self._states) > MAX_STATES:
            self._restart()
        transitions, positions, match = self._start
        for char in word:
            state = transitions.get(char)
            if state is None:
                state = transitions[char] = self._state(self._after(positions, char))
            transitions, positions, match = state
            if not positions:
                break
        return positions, match

    def _restart(self) -> None:
        self._states: dict[frozenset, tuple] = {}
        self._start = self._state([(self._root, 0)])

    @staticmethod
    def _after(positions: frozenset, char: str) -> list[tuple[_TrieNode, int]]:
        """Return the positions after consuming ``char`` as an insertion, substitution or match."""
        next_positions = []
        for node, edits in positions:
            if edits < node.budget:
                next_positions.append((node, edits + 1))
                next_positions += [
                    (child, edits + 1) for child in node.children.values()
                ]
            if char in node.children:
                next_positions.append((node.children[char], edits))
        return next_positions

    def _state(self, pending: list[tuple[_TrieNode, int]]) -> tuple:
        """Expand ``pending`` with deletions and return its state: transitions, positions, match."""
        min_edits: dict[_TrieNode, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    pending += [(child, edits + 1) for child in node.children.values()]
        positions = frozenset(min_edits.items())
        if positions not in self._states:
            candidates = [(edits, node.term) for node, edits in positions if node.term]
            match = min(
                (pair for pair in candidates if pair[0] <= allowed_edits(pair[1])),
                default=None,
            )
            self._states[positions] = {}, positions, match
        return self._states[positions]
