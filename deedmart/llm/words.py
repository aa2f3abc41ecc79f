"""Vectorized word tokenization and rolling hashes for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deedmart.llm.arrays import (
    get_byte_buffers,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)

# A word is a run of anything but ASCII whitespace. The pattern behaves the same in Python and Java.
WORD = r"[^\x20\x09-\x0D]+"
# Base of the polynomial hash modulo 2^64. Any odd number with well-distributed bits works.
BASE = 0xD6E8FEB86659FD93

_SHORT_BYTES = 24
_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the count per text."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    return words.filter(is_nonempty), np.diff(
        offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Short strings are hashed in vectorized 8-byte chunks."""
    data, offsets = get_byte_buffers(strings)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = lengths.view(np.uint64) * np.uint64(BASE)
    pending = slice(None)
    for byte_offset in range(0, _SHORT_BYTES, 8):
        chunks = uint64_view[starts[pending] + byte_offset] & _MASKS.take(
            lengths[pending] - byte_offset, mode="clip"
        )
        hashes[pending] = splitmix64(hashes[pending] ^ chunks)
        pending = np.flatnonzero(lengths > byte_offset + 8)
    long_strings = (
        strings.take(pending).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_strings), np.uint64, len(long_strings)
    )
    return hashes


def window_counts(counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the number of sliding windows of ``window_size`` for each row length in ``counts``."""
    return np.maximum(counts - window_size + 1, 0)


def compute_rolling_hashes(
    hashes: np.ndarray, counts: np.ndarray, window_size: int, base: int = BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash of every window in every row, in order.

    A window's polynomial is the difference of two prefix sums, divided by the power of ``base`` at
    its start, so the cost does not depend on ``window_size``.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(base, len(hashes)), out=prefix_sums[1:])
    window_hashes = prefix_sums[window_size:] - prefix_sums[:-window_size]
    window_hashes *= _powers(pow(base, -1, 2**64), len(window_hashes))
    return window_hashes[
        concat_ranges(
            counts_to_offsets(counts)[:-1], window_counts(counts, window_size)
        )
    ]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
