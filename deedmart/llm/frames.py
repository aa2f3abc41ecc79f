"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from deedmart.llm.arrays import chunk_by_size, counts_to_offsets
from deedmart.llm.workers import map_batches
from deedmart.operators.lookup import broadcast_if_small, is_broadcastable
from deedmart.runtime import session_settings, materialize

# Bytes of text a Python task processes at once. Working memory is tens of times larger.
SLICE_BYTES = 4 * 2**20
_LAST_ID = 2**63 - 1


def document_key(version: Column | None = None) -> Column:
    """Build a sortable document key: a struct of ``doc`` (the id, nulls last) and ``version``.

    The version defaults to a hash of the text, so rows with the same id and text share a key,
    while different texts with the same id, or a null id, get distinct keys.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_LAST_ID))
    version = xxhash64("text") if version is None else version.cast("long")
    return struct(doc_id.alias("doc"), version.alias("version"))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_by_key(
    docs: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` on its ``key`` column and add its other columns to ``docs``.

    The lookup table is broadcast if it is small enough, to avoid shuffling the texts.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]
    join_key_col = unique_column_name(docs, "wanted_key")
    lookup_df = broadcast_if_small(lookup_df).withColumnRenamed("key", join_key_col)
    return (
        docs.drop(*value_cols)
        .join(lookup_df, key == col(join_key_col), how)
        .drop(join_key_col)
    )


def deduplicate_by_key(
    docs: DataFrame, key: Column, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Keep one row per ``key``, given the keys that have multiple rows in ``duplicate_keys_df``.

    If those keys can be broadcast, only their rows are shuffled; otherwise all rows are.
    """
    duplicate_keys_df = settled(duplicate_keys_df.select("key"))
    if not is_broadcastable(duplicate_keys_df):
        return _keep_first_per_key(docs, key)
    if duplicate_keys_df.isEmpty():
        return docs
    unique_df, duplicates_df = (
        join_by_key(docs, key, duplicate_keys_df, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(_keep_first_per_key(duplicates_df, key))


def _keep_first_per_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep the first row per ``key``. Rows are partially deduplicated before the shuffle."""
    key_col = unique_column_name(docs, "row_group")
    row_number_col = unique_column_name(docs, "row_place")
    tiebreaker_cols = [
        _quote_identifier(name)
        for name, dtype in docs.dtypes
        if name != "text" and dtype in ("string", "int", "bigint", "boolean")
    ]
    window = Window.partitionBy(key_col).orderBy(key_col, *tiebreaker_cols)
    ranked_df = docs.withColumn(key_col, key).withColumn(
        row_number_col, row_number().over(window)
    )
    return ranked_df.where(col(row_number_col) == 1).drop(key_col, row_number_col)


def settled(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(rows.sparkSession, cleanup_conf):
        return materialize(rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], *columns: int | str, limit: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with up to ``limit`` bytes in ``columns``, or a single row.

    ``limit`` defaults to ``SLICE_BYTES``.
    """
    for batch in batches:
        row_sizes = sum(_get_row_byte_sizes(batch[column]) for column in columns)
        for chunk in chunk_by_size(row_sizes, limit or SLICE_BYTES):
            yield batch[chunk]


def with_arrow_columns(
    rows: DataFrame,
    func: Callable[..., Sequence[pa.Array]],
    input_cols: Sequence[str],
    output_ddl: str,
    drop: Sequence[str] = (),
    slice_bytes: int | None = None,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``func`` to Arrow arrays of ``input_cols``.

    Batches are split with ``slice_batches`` so long texts cannot exhaust a worker's memory.
    Existing columns named in ``output_ddl`` or ``drop`` are dropped; all others pass through.
    """
    added_schema = StructType.fromDDL(output_ddl)
    column_names = [name.lower() for name in rows.columns]
    input_indices = [column_names.index(name) for name in input_cols]
    dropped_cols = {name.lower() for name in (*added_schema.names, *drop)}
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in dropped_cols
    ]
    schema = StructType(
        [rows.schema[i] for i in passthrough_indices] + added_schema.fields
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, *input_indices, limit=slice_bytes):
            output_arrays = func(*map(batch.column, input_indices))
            yield pa.record_batch(
                [*map(batch.column, passthrough_indices), *output_arrays],
                names=schema.names,
            )

    return map_batches(
        rows.toDF(*(f"column_{i}" for i in range(len(column_names)))),
        transform_batches,
        schema,
    )


def align_columns(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of ``reference_df`` from ``rows``, in the same order."""
    return rows.select(*map(_quote_identifier, reference_df.columns))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_row_byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_get_row_byte_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        offsets = counts_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        return np.diff(
            counts_to_offsets(_get_row_byte_sizes(values.flatten()))[offsets]
        )
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.bit_width // 8, np.int16)
    return pc.binary_length(values).fill_null(0).to_numpy()
