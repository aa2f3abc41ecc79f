"""Quality filters that reject text whose compression ratio is too low or too high for its length.

Repetitive text is highly compressible, while encoded or random data barely compresses. Prose falls
in a band between the two, with lower ratios for longer texts. The band is checked for the whole
document and for fixed-size chunks, because the overall ratio can mask a low-quality section.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deedmart.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_duplicate_indices,
    splitmix64,
)
from deedmart.llm.frames import with_arrow_columns
from deedmart.llm.words import (
    hash_strings,
    split_words,
    window_counts,
    compute_rolling_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# (min size in bytes, min ratio, max ratio), where ratio is compressed / uncompressed size. The
# thresholds leave a margin on both sides of Latin-script prose and assume compression level 3.
PROSE_BANDS = (
    (0, 0.45, math.inf),
    (128, 0.40, 1.05),
    (256, 0.34, 0.92),
    (512, 0.28, 0.80),
    (1024, 0.24, 0.75),
    (4096, 0.18, 0.68),
    (16384, 0.14, 0.62),
    (65536, 0.12, 0.60),
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " compression_ratio double, n_chunks long, n_repetitive_chunks long,"
    " n_incompressible_chunks long, band_failure string"
)


@dataclass(frozen=True)
class CompressionBands:
    """Ratio thresholds by text length, and the fraction of a document's chunks allowed to fail."""

    limits: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_failing_chunk_share: float = 0.25
    level: int = 3

    def side(self, size: int, ratio: float) -> str | None:
        """Classify a ``size``-byte text as repetitive or incompressible; None if within limits."""
        band_index = max(
            bisect_right(self.limits, size, key=lambda limit: limit[0]) - 1, 0
        )
        _, min_ratio, max_ratio = self.limits[band_index]
        return (
            "repetitive"
            if ratio < min_ratio
            else "incompressible" if ratio > max_ratio else None
        )


def judge_quality(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add document-level quality metrics and a ``kept`` flag, without a shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in any 8-word window that occurs more
    than once in the text). ``base_failed`` flags too few words or too many repeated words.
    ``band_failure`` names the failed compression rule, if any. ``kept`` is true if both checks pass.

    Null or empty text has zero counts and a null ratio, and fails the minimum word count.
    """

    def compute_metrics(texts: pa.Array) -> list[pa.Array]:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        n_words, word_chars, n_repeat_words = _compute_word_stats(texts)
        n_symbols = map(_count_symbols, encoded)
        n_dup_lines = map(_count_duplicate_lines, encoded)
        counts = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]
        compressor = zstandard.ZstdCompressor(
            level=bands.level, write_content_size=False
        )
        compression_stats = zip(
            *(_measure_compression(text, compressor, bands) for text in encoded)
        )
        dtypes = [pa.float64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return [
            *(pa.array(count, pa.int64()) for count in counts),
            *map(pa.array, compression_stats, dtypes),
        ]

    word_count = col("n_words")
    repeat_count = col("n_repeat_words")
    base_failed = (word_count < min_words) | (
        100 * repeat_count > max_repeat_percent * word_count
    )
    return with_arrow_columns(
        docs, compute_metrics, ["text"], _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & col("band_failure").isNull(),
        }
    )


def _measure_compression(
    text: bytes, compressor: zstandard.ZstdCompressor, bands: CompressionBands
) -> tuple:
    """The whole ratio; the numbers of all, repetitive and incompressible chunks; the failure."""
    if not text:
        return None, 0, 0, 0, None
    ratio = len(compressor.compress(text)) / len(text)
    chunk_size = min(bands.chunk_bytes, len(text))
    # Align the last chunk to the end of the text so that all chunks share the same size and band.
    starts = [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
    compressed_sizes = (
        len(compressor.compress(text[start : start + chunk_size])) for start in starts
    )
    labels = [bands.side(chunk_size, size / chunk_size) for size in compressed_sizes]
    n_repetitive = labels.count("repetitive")
    n_incompressible = labels.count("incompressible")
    failure = bands.side(len(text), ratio)
    if (
        not failure
        and n_repetitive + n_incompressible
        > bands.max_failing_chunk_share * len(labels)
    ):
        failure = (
            "repetitive chunks"
            if n_repetitive >= n_incompressible
            else "incompressible chunks"
        )
    return ratio, len(labels), n_repetitive, n_incompressible, failure


def _compute_word_stats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count words, code points in words, and words in repeated windows for each text."""
    words, counts = split_words(texts)
    offsets = counts_to_offsets(counts)
    n_windows = window_counts(counts, REPEAT_WINDOW)
    word_chars = np.diff(counts_to_offsets(pc.utf8_length(words).to_numpy())[offsets])

    row_indices = counts_to_row_indices(n_windows)
    hashes = compute_rolling_hashes(hash_strings(words), counts, REPEAT_WINDOW)
    repeated = np.sort(
        find_duplicate_indices(hashes ^ splitmix64(np.arange(len(counts)))[row_indices])
    )
    starts = concat_ranges(offsets[:-1], n_windows)[repeated]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    n_repeat_words = np.bincount(
        row_indices[repeated], newly_covered, len(counts)
    ).astype(np.int64)
    return counts, word_chars, n_repeat_words


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
