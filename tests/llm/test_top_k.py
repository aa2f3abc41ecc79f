import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from deedmart.llm import queries, top_k
from deedmart.llm.top_k import quantize, top_k_inner_products


def compute_expected_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    vectors = {id_: [math.floor(64 * x) for x in vector] for id_, vector in rows}
    results = []
    for query_id in (id_ for id_ in vectors if id_ % query_stride == 0):
        scored = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), id_)
            for id_, vector in vectors.items()
            if id_ != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [(query_id, rank, id_, -score) for rank, (score, id_) in ranked]
    return sorted(results)


def search(spark, rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    vectors = quantize(spark.createDataFrame(rows, "n long, v array<double>"), "n", "v")
    result = top_k_inner_products(vectors.where(f"id % {query_stride} = 0"), vectors, k)
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("scale", [0.1, 1e3, 1e6])
def test_handles_multiple_blocks_ties_and_hot_vector_at_every_precision(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 9000)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(1).normal(0, scale, (1200, 19))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -40))
    assert search(spark, rows, 20, 7) == compute_expected_top_k(rows, 20, 7)


def test_ignores_invalid_vectors_null_ids_and_duplicates(spark):
    valid_rows = [
        (0, [1.0, -2.0]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [-1.0, 3.0, 9.0]),
    ]
    invalid_rows = [
        (6, None),
        (8, [None, 1.0]),
        (10, [math.nan]),
        (12, [-math.inf]),
        (14, [1e300]),
    ]
    bad_id_rows = [(None, [1.0]), valid_rows[0], (1, [0.75])]
    assert search(
        spark, valid_rows + invalid_rows + bad_id_rows, 2, 20
    ) == compute_expected_top_k(valid_rows, 2, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_returns_empty_without_queries_or_other_candidates(spark, rows):
    assert search(spark, rows, 2, 5) == []


def test_nearest_embeddings_match_brute_force_on_corpus(spark, corpus_dir):
    table = pq.read_table(
        f"{corpus_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    result = queries.nearest_embeddings(spark, corpus_dir)
    assert result.dtypes[:3] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
    ]
    expected = compute_expected_top_k(list(zip(*table.to_pydict().values())), 20, 20)
    assert sorted(map(tuple, result.collect())) == expected
