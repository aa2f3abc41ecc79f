"""Word n-gram hashing, MinHash signatures, and LSH band selection for a target recall."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deedmart.llm.arrays import (
    chunk_by_size,
    list_array,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)
from deedmart.llm.words import (
    hash_strings,
    split_words,
    window_counts,
    compute_rolling_hashes,
)

_NGRAM_CHUNK_SIZE = 2**16


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the word n-grams in all texts, and the n-gram count per text.

    A text with at least one but fewer than ``n`` words is padded to a single n-gram.
    """
    words, counts = split_words(texts)
    padded_counts = np.where(counts > 0, np.maximum(counts, n), 0)
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    padded_hashes[concat_ranges(counts_to_offsets(padded_counts)[:-1], counts)] = (
        hash_strings(words)
    )
    return splitmix64(
        compute_rolling_hashes(padded_hashes, padded_counts, n)
    ), window_counts(padded_counts, n)


@dataclass(frozen=True)
class Banding:
    """LSH banding of ``bands`` x ``rows`` MinHash values. Texts sharing a band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that reaches ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share any band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, texts: pa.Array, n: int) -> pa.ListArray:
        """Return each text's band hashes, seeded by band index; empty for texts with no words."""
        ngram_hashes, counts = hash_ngrams(texts, n)
        ngram_hashes = ngram_hashes.astype(np.uint32) | np.uint32(1)
        offsets = counts_to_offsets(counts[counts > 0])
        # Each odd multiplier defines a permutation of the 32-bit integers.
        multipliers = splitmix64(np.arange(self.rows * self.bands)).astype(
            np.uint32
        ) | np.uint32(1)
        signatures = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for chunk in chunk_by_size(np.diff(offsets), _NGRAM_CHUNK_SIZE):
            values = ngram_hashes[offsets[chunk.start] : offsets[chunk.stop]]
            starts = offsets[chunk] - offsets[chunk.start]
            permuted = np.empty_like(values)
            for row, multiplier in zip(signatures, multipliers):
                row[chunk] = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )

        hashes = splitmix64(np.arange(self.bands))[:, None]
        for row in signatures.reshape(self.rows, self.bands, -1):
            hashes = splitmix64(hashes ^ row)
        return list_array(
            hashes.T.ravel().view(np.int64), np.where(counts > 0, self.bands, 0)
        )
