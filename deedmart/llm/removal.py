"""Position ordering and interval handling shared by the two substring deduplicators.

A *position* is a ``doc`` and ``version`` (see ``document_key``) plus a ``start`` offset in that
document. An *interval* adds an exclusive ``end``. Both are stored as Arrow tables with those columns.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from deedmart.llm.arrays import (
    list_array,
    counts_to_offsets,
    find_duplicate_indices,
    run_start_mask,
    splitmix64,
)
from deedmart.llm.frames import (
    join_by_key,
    document_key,
    settled,
    get_shuffle_partitions,
    slice_batches,
)
from deedmart.llm.parcels import PARCELS, Exchange
from deedmart.operators.reshape import union_all

POSITION_COLUMNS = ["doc", "version", "start"]
# Target amount of input text per shuffle bucket, regardless of corpus size.
TEXT_BYTES_PER_BUCKET = 6 * 2**20

_REMOVED_SCHEMA = "doc long, version long, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Corpus:
    """Documents, their join key, and an exchange whose bucket count scales with corpus size."""

    docs: DataFrame
    key: Column
    exchange: Exchange

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus with an exchange sized for ``docs``.

        If no id has multiple distinct texts, the version is a constant zero and adds no shuffle cost.
        """
        doc_stats = docs.groupBy(document_key().doc).agg(
            F.sum(octet_length("text")).alias("size"),
            (F.min(xxhash64("text")) != F.max(xxhash64("text"))).alias("ambiguous"),
        )
        total_bytes, has_id_conflicts = doc_stats.agg(
            F.sum("size"), bool_or("ambiguous")
        ).first()
        min_buckets = math.ceil((total_bytes or 0) / TEXT_BYTES_PER_BUCKET)
        exchange = Exchange.reaching(
            max(min_buckets, get_shuffle_partitions(docs.sparkSession))
        )
        return cls(docs, document_key(None if has_id_conflicts else lit(0)), exchange)

    def texts(self) -> DataFrame:
        """Return the ``doc``, ``version`` and ``text`` of each document."""
        return self.docs.select(self.key.alias("key"), "text").select("key.*", "text")

    def with_removed(
        self,
        map_batch: Callable[
            [pa.RecordBatch], Iterable[tuple[pa.Table, np.ndarray, pa.Table]]
        ],
        reduce_bucket: Callable[[Iterator[pa.Table]], Iterable[pa.Table]],
    ) -> DataFrame:
        """Add a ``removed`` column with each document's sorted, merged intervals to remove.

        ``map_batch`` turns a batch of ``texts`` into records, a partition hash for each record, and
        the duplicate intervals found within that batch. ``reduce_bucket`` turns the records of one
        bucket into intervals. A second shuffle merges the intervals by document.

        A multi-hop exchange splits the buckets over one pass per hop, and each pass releases its
        shuffle files. This keeps disk usage at about one copy of the records at any corpus size.
        """
        exchange = self.exchange
        num_buckets = self.exchange.buckets

        def get_document_buckets(intervals: pa.Table) -> np.ndarray:
            doc = intervals["doc"].to_numpy()
            version = intervals["version"].to_numpy()
            return splitmix64(doc ^ version) % np.uint64(num_buckets)

        def send_records(
            pass_index: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                for records, partition_hashes, local_intervals in map_batch(batch):
                    bucket_ids = partition_hashes % np.uint64(num_buckets)
                    in_pass = (
                        exchange.first_digits(bucket_ids) % exchange.hops == pass_index
                    )
                    yield exchange.send(records.filter(in_pass), bucket_ids[in_pass])
                    if pass_index == 0:
                        # Send batch-local duplicates as one payload, using a second bucket range.
                        local_intervals = merge_intervals(local_intervals)
                        passthrough_bucket = get_document_buckets(
                            local_intervals[:1]
                        ) + np.uint64(num_buckets)
                        yield exchange.send(
                            local_intervals,
                            np.repeat(passthrough_bucket, len(local_intervals)),
                        )

        def find_intervals(
            bucket: int, tables: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            interval_tables = (
                reduce_bucket(tables)
                if bucket < num_buckets
                else [pa.concat_tables(tables)]
            )
            for intervals in interval_tables:
                yield exchange.send(intervals, get_document_buckets(intervals))

        pass_dfs = [
            exchange.receive(
                self.texts().mapInArrow(partial(send_records, pass_index), PARCELS),
                find_intervals,
                PARCELS,
            )
            for pass_index in range(exchange.hops)
        ]
        intervals_df = union_all([*map(settled, pass_dfs[:-1]), pass_dfs[-1]])
        removed_df = settled(
            exchange.receive(
                intervals_df, _group_intervals_by_document, _REMOVED_SCHEMA
            )
        )
        keyed_df = removed_df.select(struct("doc", "version").alias("key"), "removed")
        joined_df = join_by_key(self.docs, self.key, keyed_df)
        return joined_df.withColumn("removed", coalesce("removed", array()))


def split_first_and_duplicates(
    positions: pa.Table, content_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each content key's first occurrence and the indices of later occurrences.

    Extra records of the first position itself, caused by duplicate input rows, appear in neither.
    """
    duplicate_indices = find_duplicate_indices(content_keys)
    columns = [
        content_keys[duplicate_indices],
        *(positions[name].to_numpy()[duplicate_indices] for name in POSITION_COLUMNS),
    ]
    order = np.lexsort(columns[::-1])
    duplicate_indices, columns = duplicate_indices[order], [
        column[order] for column in columns
    ]
    is_repeat = ~run_start_mask(columns[0])
    is_first = np.ones(len(content_keys), bool)
    is_first[duplicate_indices[is_repeat]] = False
    return is_first, np.sort(duplicate_indices[is_repeat & run_start_mask(*columns)])


def build_intervals(positions: pa.Table, lengths: np.ndarray | int) -> pa.Table:
    """Build intervals of the given lengths starting at ``positions``."""
    ends = (positions["start"].to_numpy() + lengths).astype(np.int32)
    return positions.select(POSITION_COLUMNS).append_column("end", pa.array(ends))


def merge_intervals(intervals: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent intervals within each document and return them sorted."""
    doc, version, start, end = (column.to_numpy() for column in intervals.columns)
    order = np.lexsort((start, version, doc))
    # Offset each document into a disjoint range so a single running maximum covers all of them.
    doc_offsets = np.cumsum(run_start_mask(doc[order], version[order])) << 32
    max_end = np.maximum.accumulate(doc_offsets + end[order])
    is_start = doc_offsets + start[order] > np.append(-1, max_end)[:-1]
    ends = (max_end - doc_offsets)[np.roll(is_start, -1)]
    return build_intervals(
        intervals.take(order[is_start]), ends - start[order[is_start]]
    )


def compute_keep_mask(
    removed: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the items outside the ``removed`` intervals and their count per row.

    ``offsets`` gives the row boundaries in the flattened items.
    """
    row_indices = removed.value_parent_indices().to_numpy()
    starts, ends = (
        offsets[row_indices] + field.to_numpy() for field in removed.flatten().flatten()
    )
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_counts = np.diff(
        counts_to_offsets(ends - starts)[
            counts_to_offsets(removed.value_lengths().to_numpy())
        ]
    )
    return keep_mask, np.diff(offsets) - removed_counts


def _group_intervals_by_document(
    _: int, tables: Iterator[pa.Table]
) -> Iterator[pa.RecordBatch]:
    doc, version, start, end = (
        column.to_numpy() for column in merge_intervals(pa.concat_tables(tables))
    )
    doc_starts = np.flatnonzero(run_start_mask(doc, version))
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    removed = list_array(spans, np.diff(doc_starts, append=len(doc)))
    yield pa.record_batch(
        {"doc": doc[doc_starts], "version": version[doc_starts], "removed": removed}
    )
