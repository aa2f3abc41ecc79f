"""Run-length compressed Burrows-Wheeler transform (BWT) index for computing matching statistics.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space" (2020), and Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome
References" (2021). The suffix array is discarded after it is sampled at the run ends.
"""

from collections.abc import Iterator

import numpy as np

from deedmart.llm.arrays import repeated_run_mask, counts_to_offsets, run_start_mask

# Symbol 0 terminates the text, symbol 1 terminates each string, and byte b maps to symbol b + 2.
_SEPARATOR, _FIRST_BYTE = 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_WORD = 9, 7
_SYMBOL_VALUES = 1 << (_SYMBOL_BITS * np.arange(_SYMBOLS_PER_WORD))


class RunLengthIndex:
    """An index over the concatenation of the strings ``data[offsets[i]:offsets[i + 1]]``.

    Positions are symbol offsets into the concatenated text; string ``i`` begins at ``starts[i]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        symbols = np.insert(
            data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        text = np.append(symbols, np.int16(0))
        self.lengths = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(self.lengths))
        self._words = _pack_symbols(text)

        suffix_array, ranks = _build_suffix_array(self._words)
        bwt = text[suffix_array - 1]
        self._run_rows = np.flatnonzero(run_start_mask(bwt))
        run_lengths = np.diff(self._run_rows, append=len(text))
        run_end_samples = suffix_array[self._run_rows + run_lengths - 1]
        # LF mapping sends the runs, sorted by symbol, to consecutive rows.
        symbol_order = np.argsort(bwt[self._run_rows], kind="stable")
        self._landing_rows = np.empty_like(run_lengths)
        self._landing_rows[symbol_order] = counts_to_offsets(run_lengths[symbol_order])[
            :-1
        ]
        self._samples_above = np.empty_like(run_end_samples)
        self._samples_above[symbol_order] = np.roll(run_end_samples[symbol_order], 1)

        self._end_rows = ranks[self.starts + self.lengths]
        self._end_partners = suffix_array[self._end_rows - 1]

    @property
    def runs(self) -> int:
        """The number of BWT runs, which is small for repetitive input."""
        return len(self._run_rows)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matching statistics by scanning all strings backwards, one symbol per step.

        Each step yields positions, their predecessors, and their longest common prefix (LCP)
        lengths in bytes. The predecessor is the previous suffix in sorted order, and therefore the
        longest match among all smaller suffixes. Within a run, the LCP grows by one symbol. At the
        start of a run, the predecessor comes from a run-end sample and the LCP is recomputed.
        """
        longest_first = np.argsort(-self.lengths)
        sorted_lengths = self.lengths[longest_first]
        positions = self.starts[longest_first] + sorted_lengths
        rows = self._end_rows[longest_first]
        predecessors = self._end_partners[longest_first]
        match_lengths = np.zeros(len(rows), np.int64)
        for step in range(1, sorted_lengths.max(initial=0) + 1):
            num_active = np.count_nonzero(sorted_lengths >= step)
            runs = np.searchsorted(self._run_rows, rows[:num_active], "right") - 1
            run_offsets = rows[:num_active] - self._run_rows[runs]
            rows = self._landing_rows[runs] + run_offsets
            positions = positions[:num_active] - 1
            predecessors = predecessors[:num_active] - 1
            match_lengths = match_lengths[:num_active] + 1
            run_heads = np.flatnonzero(run_offsets == 0)
            predecessors[run_heads] = self._samples_above[runs[run_heads]] - 1
            match_lengths[run_heads] = self._common_length(
                positions[run_heads], predecessors[run_heads], step
            )
            yield positions, predecessors, match_lengths

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the common prefix length for each pair of positions, capped at ``limit``."""
        lengths = np.full(len(left), limit)
        pending = np.arange(len(left))
        for offset in range(0, limit, _SYMBOLS_PER_WORD):
            diff_bits = (
                self._words[left[pending] + offset]
                ^ self._words[right[pending] + offset]
            )
            has_mismatch = diff_bits != 0
            unmatched_symbols = np.searchsorted(
                _SYMBOL_VALUES, diff_bits[has_mismatch], "right"
            )
            lengths[pending[has_mismatch]] = (
                offset + _SYMBOLS_PER_WORD - unmatched_symbols
            )
            pending = pending[~has_mismatch]
            if not len(pending):
                break
        return np.minimum(lengths, limit)


def _pack_symbols(text: np.ndarray) -> np.ndarray:
    """Pack the next few symbols at each position into an integer that preserves their sort order."""
    words = np.zeros(len(text), np.int64)
    for offset in range(_SYMBOLS_PER_WORD):
        words <<= _SYMBOL_BITS
        words[: len(text[offset:])] |= text[offset:]
    return words


def _build_suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    suffix_array = np.arange(len(words))
    ranks = np.empty(len(words), np.int64)
    rows = suffix_array.copy()
    tied = suffix_array.copy()
    keys = words
    prefix_length = _SYMBOLS_PER_WORD
    while len(tied):
        order = np.argsort(keys)
        suffix_array[rows] = tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        unresolved = repeated_run_mask(is_group_start)
        rows, tied = rows[unresolved], tied[unresolved]
        keys = ranks[tied] << 32 | ranks[tied + prefix_length]
        prefix_length *= 2
    return suffix_array, ranks
