"""Shuffle many tiny records as batched payloads: one compressed Arrow table per bucket.

One row per word or byte would cost several times the corpus size in row headers alone. Spark still
handles partitioning, data transfer and retries; only the row granularity changes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from deedmart.llm.arrays import run_start_mask
from deedmart.llm.frames import get_shuffle_partitions
from deedmart.llm.workers import map_batches

PARCELS = "bucket long, parcel binary"
# Maximum number of payloads that one batch of records is split into.
MAX_FAN_OUT = 512

Reducer = Callable[[int, Iterator[pa.Table]], Iterable[pa.RecordBatch]]

_RELAY_BYTES = 32 * 2**20


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(parcel: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel.as_buffer(), options=options).read_all()


def serialize_by_bucket(records: pa.Table, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one ``PARCELS`` row per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    records, bucket_ids = records.take(order), bucket_ids[order].astype(np.int64)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    payloads = [
        serialize_table(records[start:end])
        for start, end in zip(starts, [*starts[1:], len(order)])
    ]
    return pa.record_batch(
        {"bucket": bucket_ids[starts], "parcel": pa.array(payloads, pa.binary())}
    )


def reduce_by_bucket(
    payloads: DataFrame, n_buckets: int, reducer: Reducer, schema: str
) -> DataFrame:
    """Shuffle ``PARCELS`` rows and call ``reducer`` on each bucket's lazily deserialized tables.

    The task count is based on ``n_buckets``, since compressed size is a poor estimate of the work.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
        for bucket, group in groupby(rows, key=lambda row: row[0]):
            yield from reducer(
                bucket, (deserialize_table(payload) for _, payload in group)
            )

    n_partitions = max(get_shuffle_partitions(payloads.sparkSession), n_buckets // 2)
    partitioned = payloads.select("bucket", "parcel").repartition(
        n_partitions, "bucket"
    )
    return map_batches(
        partitioned.sortWithinPartitions("bucket"), reduce_partition, schema
    )


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle that keeps payloads large for any number of buckets.

    Splitting a batch across millions of buckets at once would produce single-record payloads, so
    records are shuffled in ``hops`` stages. Each hop resolves one more base-``fan_out`` digit of
    the bucket id and merges the records from many upstream tasks that share the prefix so far.
    """

    fan_out: int
    hops: int

    @classmethod
    def reaching(cls, min_buckets: int) -> "Exchange":
        """Create the exchange with the fewest hops that has at least ``min_buckets`` buckets."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= min_buckets)
        return cls(math.ceil(min_buckets ** (1 / hops)), hops)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def first_digits(self, bucket_ids: np.ndarray) -> np.ndarray:
        """Return the first-hop destination for each bucket id."""
        return bucket_ids // self.fan_out ** (self.hops - 1)

    def send(self, records: pa.Table, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize records into ``PARCELS`` rows for the first hop."""
        return _serialize_bucket_ranges(
            records, bucket_ids, self.fan_out ** (self.hops - 1)
        )

    def receive(self, payloads: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
        """Route the output of ``send`` to its final buckets, then apply ``reduce_by_bucket``."""
        for digits_left in range(self.hops - 1, 0, -1):
            span = self.fan_out**digits_left
            # Salt by source partition id, so a retried task picks the same relay bucket.
            relay = col("bucket") * span + pmod(
                xxhash64(spark_partition_id()), lit(span)
            )
            forward = partial(_relay_buckets, span // self.fan_out)
            salted = payloads.withColumn("bucket", relay)
            payloads = reduce_by_bucket(salted, self.buckets, forward, PARCELS)
        return reduce_by_bucket(payloads, self.buckets, reducer, schema)


def _serialize_bucket_ranges(
    records: pa.Table, bucket_ids: np.ndarray, span: int
) -> pa.RecordBatch:
    """Serialize one payload per ``span`` buckets, including the bucket ids if more hops remain."""
    if span > 1:
        records = records.append_column("_bucket", pa.array(bucket_ids))
    return serialize_by_bucket(records, bucket_ids // span)


def _relay_buckets(
    span: int, _: int, tables: Iterator[pa.Table]
) -> Iterator[pa.RecordBatch]:
    for first_table in tables:
        buffered = [first_table]
        buffered_bytes = first_table.get_total_buffer_size()
        while (
            buffered_bytes < _RELAY_BYTES and (table := next(tables, None)) is not None
        ):
            buffered.append(table)
            buffered_bytes += table.get_total_buffer_size()
        records = pa.concat_tables(buffered)
        yield _serialize_bucket_ranges(
            records.drop_columns("_bucket"), records["_bucket"].to_numpy(), span
        )
