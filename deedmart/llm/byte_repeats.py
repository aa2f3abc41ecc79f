"""Byte-level suffix-array deduplication, with one run-length index per corpus shard.

A corpus-wide index does not fit in memory, and scanning every text against every shard is
quadratic. The corpus is therefore sharded by content, so identical windows always share a shard:

1. A window's *anchor* is its minimizer: the minimum hash of its n-grams. Consecutive windows with
   the same anchor form a *segment*, and segments are shuffled by anchor.
2. Segments are deduplicated before and after the shuffle, keeping the earliest. A hot anchor, with
   too many distinct segments for one index, is split: each window is partitioned by its own hash.
3. Each shard indexes the segments that may contain a duplicate, streams their matching statistics,
   and marks every long match except the earliest.

Hashes are used only for partitioning. Matching compares the actual bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from deedmart.llm.arrays import (
    binary_array,
    get_byte_buffers,
    chunk_by_size,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_duplicate_indices,
    run_start_mask,
    splitmix64,
)
from deedmart.llm.frames import SLICE_BYTES, slice_batches, with_arrow_columns
from deedmart.llm.removal import (
    Corpus,
    split_first_and_duplicates,
    build_intervals,
    compute_keep_mask,
    merge_intervals,
)
from deedmart.llm.run_length_index import RunLengthIndex
from deedmart.llm.words import hash_strings

# Segment bytes per index. Building an index takes about 100 times this much memory.
INDEX_BYTES = 2**19
# Approximate distinct segment count at which an anchor is considered hot and is split.
CROWDED_SEGMENTS = 8192
# To detect hot anchors, sample one in this many segments by content hash.
CENSUS_RATE = 256

_SEGMENTS_AT_ONCE = 2**17
_COLLAPSE_BYTES = 48 * 2**20
_CACHED_WINDOWS = 2**15
_GRAM_FACTOR = np.uint64(0x9FB21C651E98DF25)
_CROWDED_SLOTS = 2**24


def remove_repeated_bytes(docs: DataFrame, min_match: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_match``-byte substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches may overlap but never span
    documents, and are evaluated against the original input. Adds ``removed`` (maximal byte
    intervals, end-exclusive), ``n_bytes`` and ``n_removed``. Replaces ``text`` with ``kept_bytes``,
    which is binary because a removal may split a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_match`` is unchanged. Null ids sort
    last. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by hash.
    """
    if min_match < 8:
        raise ValueError("A match needs at least 8 bytes.")
    corpus = Corpus.of(docs)
    segmenter = _Segmenter(
        min_match, _find_hot_anchors(corpus.texts(), _Segmenter(min_match))
    )

    def map_segments(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Table, np.ndarray, pa.Table]]:
        for segments, shuffle_keys in segmenter.segments(batch):
            is_first, duplicates = _deduplicate_segments(segments)
            yield segments.filter(is_first), shuffle_keys[is_first] >> np.uint64(
                32
            ), duplicates

    def reduce_segments(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        buffered, pending_bytes = [], 0
        for table in tables:
            buffered.append(table)
            pending_bytes += table.get_total_buffer_size()
            if pending_bytes > _COLLAPSE_BYTES:
                is_first, duplicates = _deduplicate_segments(
                    segments := pa.concat_tables(buffered)
                )
                buffered = [segments.filter(is_first)]
                pending_bytes = 0
                yield duplicates
        is_first, duplicates = _deduplicate_segments(
            segments := pa.concat_tables(buffered)
        )
        shards = _iter_candidate_shards(segments.filter(is_first), min_match)
        yield pa.concat_tables(
            [
                duplicates,
                *(_find_repeated_intervals(shard, min_match) for shard in shards),
            ]
        )

    marked_df = corpus.with_removed(map_segments, reduce_segments)
    output_schema = "n_bytes long, n_removed long, kept_bytes binary"
    return with_arrow_columns(
        marked_df,
        _remove_byte_intervals,
        ["text", "removed"],
        output_schema,
        drop=["text"],
    )


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into segments. ``crowded`` holds the hash buckets of hot anchors to split."""

    width: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def gram_bytes(self) -> int:
        """N-gram size in bytes: about a quarter of a window, aligned to 64-bit words."""
        return max(self.width // 32, 1) * 8

    @property
    def grams(self) -> int:
        """Number of n-grams per window, which is also the maximum number of windows per segment."""
        return self.width - self.gram_bytes + 1

    def segments(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Yield segment tables (location, ``anchor``, ``bytes``) with each row's shuffle key."""
        data, offsets = get_byte_buffers(batch["text"])
        text = data.tobytes()
        for slice_start in range(0, len(data) - self.width + 1, SLICE_BYTES):
            row_indices, run_starts, run_ends, anchors = self._runs(
                data, offsets, slice_start
            )
            is_hot = np.isin(anchors % np.uint64(_CROWDED_SLOTS), self.crowded)
            strides = np.where(is_hot, 1, self.grams)
            counts = -((run_starts - run_ends) // strides)
            for chunk in chunk_by_size(counts, _SEGMENTS_AT_ONCE):
                run_ids = chunk.start + counts_to_row_indices(counts[chunk])
                starts = run_starts[run_ids] + strides[run_ids] * concat_ranges(
                    0, counts[chunk]
                )
                stops = (
                    np.minimum(starts + strides[run_ids], run_ends[run_ids])
                    + self.width
                    - 1
                )
                substrings = [
                    text[start:stop]
                    for start, stop in zip(starts.tolist(), stops.tolist())
                ]
                contents = pa.array(substrings, pa.binary())
                shuffle_keys = anchors[run_ids]
                shuffle_keys[is_hot[run_ids]] = hash_strings(
                    contents.filter(is_hot[run_ids])
                )
                columns = {
                    "doc": batch["doc"].take(row_indices[run_ids]),
                    "version": batch["version"].take(row_indices[run_ids]),
                    "start": (starts - offsets[row_indices[run_ids]]).astype(np.int32),
                    "anchor": shuffle_keys.astype(np.uint32),
                    "bytes": contents,
                }
                yield pa.table(columns), shuffle_keys

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray, slice_start: int
    ) -> list[np.ndarray]:
        """Return the row index, start, end and anchor of each run of windows in the slice."""
        slice_end = min(slice_start + SLICE_BYTES, len(data) - self.width + 1)
        change_offsets, minimizers = [], []
        for start in range(slice_start, slice_end, _CACHED_WINDOWS):
            end = min(start + _CACHED_WINDOWS, slice_end)
            min_hashes = self._smallest_grams(data[start : end + self.width - 1])
            run_starts = np.flatnonzero(run_start_mask(min_hashes))
            change_offsets.append(start + run_starts)
            minimizers.append(min_hashes[run_starts])
        is_change = run_start_mask(minimizers := np.concatenate(minimizers))
        change_offsets = np.concatenate(change_offsets)[is_change]
        minimizers = minimizers[is_change]

        doc_bounds = np.concatenate([offsets, offsets - self.width + 1]).clip(
            slice_start, slice_end
        )
        split_offsets = np.unique(np.concatenate([change_offsets, doc_bounds]))
        starts = split_offsets[:-1]
        ends = split_offsets[1:]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        anchors = splitmix64(
            minimizers[np.searchsorted(change_offsets, starts, "right") - 1]
        )
        within_doc = starts + self.width <= offsets[row_indices + 1]
        return [column[within_doc] for column in (row_indices, starts, ends, anchors)]

    def _smallest_grams(self, data: np.ndarray) -> np.ndarray:
        """Return the minimum n-gram hash of each window in ``data``."""
        words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)) * _GRAM_FACTOR
        words ^= words >> np.uint64(32)
        hashes = np.zeros(len(data) - self.gram_bytes + 1, np.uint64)
        for shift in range(0, self.gram_bytes, 8):
            hashes += words[shift : shift + len(hashes)]
            hashes *= _GRAM_FACTOR
        covered = 1
        while covered < self.grams:
            step = min(covered, self.grams - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def _find_hot_anchors(texts: DataFrame, segmenter: _Segmenter) -> np.ndarray:
    """Return the hash buckets of anchors with too many distinct segments.

    The fixed bucket count bounds the data collected to the driver. A bucket collision splits an
    anchor unnecessarily, and a hot anchor missed by sampling produces a larger index; neither
    changes the result.
    """

    def sample_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for segments, anchors in segmenter.segments(batch):
                hashes = hash_strings(segments["bytes"].combine_chunks())
                is_sampled = hashes % np.uint64(CENSUS_RATE) == 0
                columns = [
                    column[is_sampled].view(np.int64) for column in (anchors, hashes)
                ]
                yield pa.record_batch(columns, names=["anchor", "content"])

    by_anchor = (
        texts.mapInArrow(sample_segments, "anchor long, content long")
        .distinct()
        .groupBy("anchor")
    )
    hot_anchors_df = by_anchor.count().where(
        col("count") * CENSUS_RATE >= CROWDED_SEGMENTS
    )
    buckets_df = hot_anchors_df.select(pmod("anchor", lit(_CROWDED_SLOTS))).distinct()
    return np.array([bucket for (bucket,) in buckets_df.collect()], np.uint64)


def _deduplicate_segments(segments: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return a mask of each segment's first occurrence and the intervals of its duplicates."""
    contents = segments["bytes"].combine_chunks()
    is_first, duplicates = split_first_and_duplicates(
        segments, contents.dictionary_encode().indices.to_numpy()
    )
    lengths = pc.binary_length(contents).to_numpy()[duplicates]
    return is_first, build_intervals(
        segments.drop_columns("bytes").take(duplicates), lengths
    )


def _iter_candidate_shards(segments: pa.Table, width: int) -> Iterator[pa.Table]:
    """Yield index-sized shards of segments that share an anchor or may have internal repeats."""
    anchors = segments["anchor"].to_numpy()
    # Every window contains the segment's middle bytes, so two can match only if those bytes recur.
    is_candidate = np.array(
        [
            segment.find(segment[-width:width], len(segment) - width + 1) >= 0
            for segment in segments["bytes"].to_numpy()
        ]
    )
    is_candidate[find_duplicate_indices(anchors)] = True
    order = np.flatnonzero(is_candidate)[np.argsort(anchors[is_candidate])]
    segments = segments.take(order)
    bounds = np.append(np.flatnonzero(run_start_mask(anchors[order])), len(order))
    sizes = np.diff(
        counts_to_offsets(pc.binary_length(segments["bytes"]).to_numpy())[bounds]
    )
    for chunk in chunk_by_size(sizes, INDEX_BYTES):
        yield segments[bounds[chunk.start] : bounds[chunk.stop]]


def _find_repeated_intervals(shard: pa.Table, width: int) -> pa.Table:
    """Return the merged intervals of windows in ``shard`` that duplicate an earlier window."""
    index = RunLengthIndex(*get_byte_buffers(shard["bytes"].combine_chunks()))
    parents = np.arange(index.starts[-1] + index.lengths[-1])
    is_repeated = np.zeros(len(parents), bool)
    for positions, matches, match_lengths in index.matching_statistics():
        positions = positions[match_lengths >= width]
        matches = matches[match_lengths >= width]
        parents[positions] = matches
        is_repeated[positions] = is_repeated[matches] = True

    # Identical windows are adjacent in sorted order, so their parent pointers lead to one root.
    positions = np.flatnonzero(is_repeated)
    while (parents[parents[positions]] != parents[positions]).any():
        parents[positions] = parents[parents[positions]]
    row_indices = np.searchsorted(index.starts, positions, "right") - 1
    starts = (
        shard["start"].to_numpy()[row_indices] + positions - index.starts[row_indices]
    )
    locations = shard.select(["doc", "version"]).take(row_indices)
    locations = locations.append_column("start", pa.array(starts.astype(np.int32)))
    _, duplicates = split_first_and_duplicates(locations, parents[positions])
    return merge_intervals(build_intervals(locations.take(duplicates), width))


def _remove_byte_intervals(texts: pa.Array, removed: pa.ListArray) -> list[pa.Array]:
    data, offsets = get_byte_buffers(texts)
    keep_mask, kept_counts = compute_keep_mask(removed, offsets)
    sizes = np.diff(offsets)
    kept_bytes = binary_array(data[keep_mask], counts_to_offsets(kept_counts))
    return [pa.array(sizes), pa.array(sizes - kept_counts), kept_bytes]
