"""Exact BPE encoding in linear time, using backtracking instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding just the pair's bytes would return the same two tokens. The encoder takes the
longest matching token, falls back to shorter ones while it is incompatible with the previous token,
and backtracks from dead ends, visiting each only once. Tokens are identified by rank: the 256
bytes, then the merges in order.
"""

from collections.abc import Callable, Iterable

import numpy as np

N_BYTES = 256
NO_TOKEN, _DEAD_END = -1, -2
# Switch from vectorized to scalar processing once at most this many pre-tokens remain.
_TAIL_THRESHOLD = 32
_TABLE_BITS = 20


class PairCache:
    """Memoizes a function of two integers in a fixed-size hash table.

    Few of the billions of possible pairs ever occur, so the table is populated lazily.
    """

    def __init__(self, function: Callable[[int, int], int]):
        self._function = function
        self._pairs = np.full(2**_TABLE_BITS, -1)
        self._values = np.zeros(2**_TABLE_BITS, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        slots = (pairs * 0x2545F4914F6CDD1D >> 64 - _TABLE_BITS) & 2**_TABLE_BITS - 1
        values = self._values[slots]
        misses = np.flatnonzero(self._pairs[slots] != pairs)
        new_pairs, first, inverse = np.unique(
            pairs[misses], return_index=True, return_inverse=True
        )
        computed = np.array(
            [self._function(*divmod(pair, 2**32)) for pair in new_pairs.tolist()],
            np.int32,
        )
        values[misses] = computed[inverse]
        self._pairs[slots[misses[first]]], self._values[slots[misses[first]]] = (
            new_pairs,
            computed,
        )
        return values


class TokenAutomaton:
    """Aho-Corasick over reversed tokens. A backward scan finds the longest token at each offset."""

    def __init__(self, tokens: Iterable[tuple[int, bytes]]):
        self._children: dict[int, int] = {}
        edges, longest = [], [NO_TOKEN]
        for rank, token_bytes in tokens:
            state = 0
            for depth, byte in enumerate(reversed(token_bytes)):
                child = self._children.setdefault(state << 8 | byte, len(longest))
                if child == len(longest):
                    edges.append((depth, state, byte, child))
                    longest.append(NO_TOKEN)
                state = child
            longest[state] = rank

        self._failure = [0] * len(longest)
        for _, parent, byte, state in sorted(edges):
            if parent:
                self._failure[state] = self.step(self._failure[parent], byte)
            if longest[state] == NO_TOKEN:
                longest[state] = longest[self._failure[state]]
        self.longest = np.array(longest, np.int32)

    def step(self, state: int, byte: int) -> int:
        """Return the next state. Every byte is a token, so the root always has a transition."""
        while (child := self._children.get(state << 8 | byte)) is None:
            state = self._failure[state]
        return child


class MergeRules:
    """Encoder lookup tables for a vocabulary; ``merges`` lists the rank pair each merge joins."""

    def __init__(self, spellings: list[bytes], merges: list[tuple[int, int]]):
        self._lefts, self._rights = (
            [0] * N_BYTES + [pair[i] for pair in merges] for i in (0, 1)
        )
        self._merges = {
            a << 32 | b: rank for rank, (a, b) in enumerate(merges, N_BYTES)
        }
        # A token is unreachable if an earlier merge crosses the boundary between its two parts.
        reachable = {spellings[byte]: byte for byte in range(N_BYTES)}
        for rank, pair in enumerate(merges, N_BYTES):
            if all(spellings[part] in reachable for part in pair) and self.compatible(
                *pair, rank
            ):
                reachable[spellings[rank]] = rank

        def find_longest_prefix(token: bytes) -> int:
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            return next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                NO_TOKEN,
            )

        self.automaton = TokenAutomaton(
            (rank, token) for token, rank in reachable.items()
        )
        self.lengths = np.array(list(map(len, spellings)), np.int32)
        self.next_shorter = np.array(
            list(map(find_longest_prefix, spellings)), np.int32
        )

    def compatible(self, left: int, right: int, rank_limit: int = 2**31) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Merges adjacent to the boundary are undone in reverse order. A merge across the boundary
        takes precedence if it ranks before the one just undone; ties go to the leftmost merge.
        """
        while self._merges.get(left << 32 | right, rank_limit) >= rank_limit:
            if left < N_BYTES and right < N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._rights[left]
            else:
                rank_limit, right = right + 1, self._lefts[right]
        return False


class Encoder:
    """Encodes pre-tokens in batches, caching automaton transitions and compatibility checks."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._steps = PairCache(rules.automaton.step)
        self._compatible = PairCache(rules.compatible)

    def token_ends(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Encode each ``data[start:stop]`` and return tokens by end offset (negative if none)."""
        longest = self._longest_matches(data, starts, stops)
        lengths = self._rules.lengths
        token_by_end = np.full(len(data) + 1, NO_TOKEN, np.int32)
        positions, tokens = starts, longest[starts]
        while len(positions) > _TAIL_THRESHOLD:
            ends = positions + lengths[tokens]
            prev_tokens = token_by_end[positions]
            is_valid = token_by_end[ends] != _DEAD_END
            to_check = np.flatnonzero(is_valid & (positions > starts))
            is_valid[to_check] = self._compatible(
                prev_tokens[to_check], tokens[to_check]
            )
            token_by_end[ends[is_valid]] = tokens[is_valid]
            tokens = np.where(is_valid, longest[ends], self._rules.next_shorter[tokens])
            positions = np.where(is_valid, ends, positions)

            dead_ends = np.flatnonzero(~is_valid & (tokens == NO_TOKEN))
            tokens[dead_ends], token_by_end[positions[dead_ends]] = (
                prev_tokens[dead_ends],
                _DEAD_END,
            )
            positions[dead_ends] -= lengths[tokens[dead_ends]]
            active = np.flatnonzero(positions < stops)
            positions, tokens, starts, stops = (
                positions[active],
                tokens[active],
                starts[active],
                stops[active],
            )
        for search_state in zip(
            *(array.tolist() for array in (positions, tokens, starts, stops))
        ):
            self._finish(memoryview(longest), memoryview(token_by_end), *search_state)
        return token_by_end

    def _finish(
        self,
        longest: memoryview,
        token_by_end: memoryview,
        position: int,
        token: int,
        start: int,
        stop: int,
    ) -> None:
        """Finish the search for one pre-token with a scalar loop, resuming at ``position``."""
        lengths, next_shorter = map(
            memoryview, (self._rules.lengths, self._rules.next_shorter)
        )
        while position < stop:
            end = position + lengths[token]
            if token_by_end[end] != _DEAD_END and (
                position == start
                or self._rules.compatible(token_by_end[position], token)
            ):
                token_by_end[end], position, token = token, end, longest[end]
            elif (token := next_shorter[token]) == NO_TOKEN:
                token, token_by_end[position] = token_by_end[position], _DEAD_END
                position -= lengths[token]

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest token that starts at each offset and fits within its pre-token."""
        automaton = self._rules.automaton
        state_by_offset = np.zeros(len(data) + 1, np.int32)
        states = np.zeros(len(positions), np.int32)
        while len(positions) > _TAIL_THRESHOLD:
            positions = positions - 1
            state_by_offset[positions] = states = self._steps(states, data[positions])
            active = np.flatnonzero(positions > starts)
            positions = positions[active]
            starts = starts[active]
            states = states[active]
        for end, start, state in zip(
            positions.tolist(), starts.tolist(), states.tolist()
        ):
            reversed_bytes = data[start:end].tobytes()[::-1]
            state_by_offset[start:end][::-1] = [
                state := automaton.step(state, byte) for byte in reversed_bytes
            ]
        return automaton.longest[state_by_offset]
