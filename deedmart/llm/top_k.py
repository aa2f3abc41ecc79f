"""Exact top-k search by integer inner product, with columnar branch-and-bound.

Queries and candidates are hash-partitioned into blocks, and each pair of query and candidate blocks
is scored in one task; neither side is broadcast. Blocks use a dimension-major layout, and a task
accumulates scores a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add at
most the product of the two remaining norms, so pairs that cannot exceed a query's current k-th
score are pruned early.

See de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from deedmart.llm.arrays import counts_to_row_indices, concat_ranges
from deedmart.llm.frames import settled
from deedmart.llm.parcels import reduce_by_bucket, serialize_table

# Vector components per block on either side, and the maximum number of queries per block.
BLOCK_COMPONENTS = 2**20
BLOCK_QUERIES = 2048
DIMENSION_BLOCKS = 8
# Below this fraction of unpruned pairs, a sparse list is cheaper than the dense matrix.
COMPACT_BELOW = 1 / 16

_STRIP_PAIRS = 2**18
_QUERIES_AT_ONCE = 128
_NO_SCORE = np.iinfo(np.int64).min


def quantize(
    rows: DataFrame, id_column: str, vector_column: str, scale: float = 64
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component x quantized to floor(scale * x).

    Rows are dropped if the id or the vector is null, if a component is null or not finite, or if
    the squared norm reaches 2^62, beyond which scores could overflow.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    vectors = rows.select(
        col(id_column).cast("long").alias("id"), scaled.alias("vector")
    )
    # The norm check also rejects null and NaN components: a null makes the sum null, and Spark
    # orders NaN above all numbers.
    is_valid = "id IS NOT NULL AND aggregate(vector, 0D, (mass, x) -> mass + x * x) < power(2, 62)"
    return vectors.where(is_valid).selectExpr(
        "id", "transform(vector, x -> floor(x)) AS vector"
    )


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Ranks start at 1. Candidates with
    the query's own id are excluded, ties are broken by the smaller id, and all candidates are
    returned if there are fewer than ``k``. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_blocks, num_query_blocks = _pack_vector_blocks(
        queries, "query", BLOCK_QUERIES
    )
    candidate_blocks, num_candidate_blocks = _pack_vector_blocks(
        candidates, "candidate", BLOCK_COMPONENTS
    )

    def replicate_blocks(
        blocks: DataFrame, num_copies: int, tile_expr: str
    ) -> DataFrame:
        replicated_df = blocks.withColumn(
            "other", explode(sequence(lit(0), lit(num_copies - 1)))
        )
        return replicated_df.selectExpr(f"{tile_expr} AS bucket", "parcel")

    def search_bucket(_: int, tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        sides = {table.column_names[0]: table for table in tables}
        if len(sides) == 2:
            yield from _search_tile(sides["query"], sides["candidate"], k)

    tiles_df = replicate_blocks(
        query_blocks, num_candidate_blocks, f"block * {num_candidate_blocks}L + other"
    ).union(
        replicate_blocks(
            candidate_blocks,
            num_query_blocks,
            f"other * {num_candidate_blocks}L + block",
        )
    )
    num_tiles = num_query_blocks * num_candidate_blocks
    local_top_k = reduce_by_bucket(
        tiles_df, num_tiles, search_bucket, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


def _pack_vector_blocks(
    vectors: DataFrame, side: str, max_rows: int
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id, hash-partition them into blocks and serialize each block.

    Returns a DataFrame of ``block`` and ``parcel``, and the block count. The id column of each
    serialized block is renamed to the value of ``side``.
    """
    deduplicated_df = settled(
        vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    num_rows, num_dims = deduplicated_df.agg(count("*"), F.max(size("vector"))).first()
    num_blocks = max(
        math.ceil(num_rows * max((num_dims or 0) / BLOCK_COMPONENTS, 1 / max_rows)), 1
    )

    def serialize_block(key: tuple, table: pa.Table) -> pa.Table:
        block = (
            table.select(["id", "vector"])
            .sort_by("id")
            .rename_columns([side, "vector"])
        )
        return pa.table({"block": [key[0].as_py()], "parcel": [serialize_table(block)]})

    blocks = deduplicated_df.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks))
    ).groupBy("block")
    return blocks.applyInArrow(serialize_block, "block long, parcel binary"), num_blocks


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates for each query in a tile. Candidates must be sorted by id."""
    query_vectors, candidate_vectors = _to_vertical_layout(
        queries["vector"], candidates["vector"]
    )
    query_norms = _remaining_norms(query_vectors)
    candidate_norms = _remaining_norms(candidate_vectors)
    candidate_ids = candidates[0].to_numpy()
    for query_start in range(0, len(queries), _QUERIES_AT_ONCE):
        query_slice = slice(query_start, query_start + _QUERIES_AT_ONCE)
        query_ids = queries[0].to_numpy()[query_slice]
        top_scores = np.full((len(query_ids), k), _NO_SCORE)
        top_ids, offset = np.zeros_like(top_scores), 0
        while offset < len(candidate_ids):
            # Start with a small slice and double it to establish a pruning threshold early.
            candidate_slice = slice(
                offset, offset + min(max(offset, k + 1), _STRIP_PAIRS // len(query_ids))
            )
            rows, columns, new_scores = _find_pairs_above_threshold(
                top_scores[:, -1],
                (query_vectors[..., query_slice], query_norms[:, query_slice]),
                (
                    candidate_vectors[..., candidate_slice],
                    candidate_norms[:, candidate_slice],
                ),
            )
            not_self = query_ids[rows] != candidate_ids[offset + columns]
            _merge_top_k(
                top_scores,
                top_ids,
                rows[not_self],
                new_scores[not_self],
                candidate_ids[offset + columns[not_self]],
            )
            offset = candidate_slice.stop
        rows, ranks = np.nonzero(top_scores != _NO_SCORE)
        columns = [query_ids[rows], top_ids[rows, ranks], top_scores[rows, ranks]]
        yield pa.record_batch(columns, names=["query_id", "id", "score"])


def _to_vertical_layout(*sides: pa.ChunkedArray) -> list[np.ndarray]:
    """Reshape both sides to (dimension block, dimension, vector), highest-energy dimensions first."""
    list_arrays = [side.combine_chunks() for side in sides]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    dims_per_block = max(
        math.ceil(max(counts.max() for counts in lengths) / DIMENSION_BLOCKS), 1
    )
    matrices = [
        np.zeros((DIMENSION_BLOCKS * dims_per_block, len(counts)), np.int64)
        for counts in list_arrays
    ]
    for matrix, vectors, counts in zip(matrices, list_arrays, lengths):
        matrix[concat_ranges(0, counts), counts_to_row_indices(counts)] = (
            vectors.flatten().to_numpy()
        )
    squares = [np.square(matrix, dtype=np.float64) for matrix in matrices]
    order = np.argsort(-squares[0].sum(axis=1) * squares[1].sum(axis=1))
    # Float multiplication is fastest, and is exact as long as every sum fits in the mantissa.
    score_bound = math.sqrt(
        math.prod(max(squared.sum(axis=0).max(), 1) for squared in squares)
    )
    exact_dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )
    return [
        matrix[order].astype(exact_dtype).reshape(DIMENSION_BLOCKS, dims_per_block, -1)
        for matrix in matrices
    ]


def _remaining_norms(blocks: np.ndarray) -> np.ndarray:
    """Return a safe upper bound on the norm of all later blocks, per dimension block and vector."""
    squared_norms = np.square(blocks, dtype=np.float64).sum(axis=1)
    suffix_sums = np.zeros_like(squared_norms)
    suffix_sums[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
    return np.ceil(np.sqrt(suffix_sums) * (1 + 1e-6)).astype(blocks.dtype)


def _find_pairs_above_threshold(
    thresholds: np.ndarray, queries: tuple, candidates: tuple
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate indices and scores of pairs above ``thresholds``.

    The comparison is strict because candidates arrive in id order and ties go to the smaller id.
    """
    (query_vectors, query_norms), (candidate_vectors, candidate_norms) = (
        queries,
        candidates,
    )
    thresholds = thresholds.astype(query_vectors.dtype)
    partial_scores = np.zeros(
        (query_vectors.shape[-1], candidate_vectors.shape[-1]), query_vectors.dtype
    )
    for block in range(len(query_vectors)):
        partial_scores += query_vectors[block].T @ candidate_vectors[block]
        is_active = (
            partial_scores + np.outer(query_norms[block], candidate_norms[block])
            > thresholds[:, None]
        )
        if np.count_nonzero(is_active) < COMPACT_BELOW * is_active.size:
            break
    rows, columns = np.nonzero(is_active)
    scores = partial_scores[rows, columns]
    for next_block in range(block + 1, len(query_vectors)):
        scores += np.einsum(
            "dp,dp->p",
            query_vectors[next_block][:, rows],
            candidate_vectors[next_block][:, columns],
        )
        is_active = (
            scores
            + query_norms[next_block][rows] * candidate_norms[next_block][columns]
            > thresholds[rows]
        )
        rows = rows[is_active]
        columns = columns[is_active]
        scores = scores[is_active]
    return rows, columns, scores.astype(np.int64)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new pairs into the per-query top-k ``scores`` and ``ids`` in place."""
    num_queries, k = scores.shape
    rows = np.append(np.repeat(np.arange(num_queries), k), rows)
    all_scores = np.append(scores, new_scores)
    all_ids = np.append(ids, new_ids)
    order = np.lexsort((all_ids, ~all_scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    scores[:], ids[:] = all_scores[top_indices], all_ids[top_indices]
