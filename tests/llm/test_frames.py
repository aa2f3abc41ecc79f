import pytest

from deedmart.llm.frames import document_key, deduplicate_by_key, settled
from deedmart.llm.near_duplicates import drop_near_duplicates
from deedmart.llm.queries import plan_standard_mix
from tests.llm.corpus import documents, generate_text


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_deduplicate_keeps_first_row_per_key(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "deedmart.operators.lookup.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    expected = [(1, "a", "books"), (1, "b", "web"), (2, "a", "web"), (None, None, None)]
    docs_df = settled(
        documents(spark, [(1, "a", "web")] * 50 + expected + [(None, None, "web")])
    )
    duplicate_keys_df = (
        docs_df.groupBy(document_key().alias("key")).count().where("count > 1")
    )
    rows = deduplicate_by_key(docs_df, document_key(), duplicate_keys_df).collect()
    assert sorted(map(tuple, rows), key=str) == expected


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, lambda df: plan_standard_mix(df).documents()]
)
def test_avoids_shuffling_texts_when_rows_are_unique(spark, operator):
    docs_df = settled(
        documents(spark, [(id_, generate_text(id_ % 5, 30), "web") for id_ in range(8)])
    )
    result_df = operator(docs_df)
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert {row.doc_id for row in result_df.collect()} >= set(range(5))
