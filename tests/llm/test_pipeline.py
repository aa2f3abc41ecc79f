"""Tests for the pipeline stages and the edge cases that every document operator must handle."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from deedmart.llm.byte_repeats import remove_repeated_bytes
from deedmart.llm.compression_bands import judge_quality
from deedmart.llm.frames import settled
from deedmart.llm.identifiers import find_known_identifiers
from deedmart.llm.personal_data import redact_personal_data
from deedmart.llm.queries import read_corpus_table, plan_standard_mix
from deedmart.llm.word_repeats import remove_repeated_words
from deedmart.runtime import session_settings
from tests.llm.corpus import index_by_id, documents, make_edge_case_rows, split_words

OTHER_OPERATORS = [judge_quality, remove_repeated_bytes, remove_repeated_words]
CONFLICTING_COLUMNS = (
    "key doc version Score size pii_spans drawn_spans wanted_key row_group a.b column_0"
)


def make_edge_case_documents(spark):
    rows = [
        (id_, text, None if id_ % 3 else "web") for id_, text in make_edge_case_rows()
    ]
    rows += [rows[12], (None, "no id at all", None), (None, None, None)]
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS.split()]
    return documents(spark, rows, 2).select(
        "*", *extra_columns, expr("map(1, 2) AS pairs")
    )


def test_each_stage_applies_its_transformation(spark, tokenizer, corpus_dir):
    stage_dfs = [read_corpus_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(settled(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduped, redacted = (
        index_by_id(df, "text") for df in stage_dfs[:4]
    )

    labels = index_by_id(read_corpus_table(spark, corpus_dir, "labels"), "toxic")
    outcomes = Counter((toxic, id_ in non_toxic) for id_, toxic in labels.items())
    assert outcomes[1, False] > 3 * outcomes[1, True] and outcomes[0, False] <= 1
    assert deduped.items() < non_toxic.items() < raw.items()
    assert len(set(deduped.values())) == len(deduped) < len(set(non_toxic.values()))

    pii_doc_ids = {
        id_ for id_, text in deduped.items() if any(find_known_identifiers(text))
    }
    assert (
        pii_doc_ids
        and {id_ for id_ in deduped if redacted[id_] != deduped[id_]} == pii_doc_ids
    )
    assert not any(any(find_known_identifiers(text)) for text in redacted.values())

    mixed_rows = stage_dfs[4].collect()
    total_words = sum(len(split_words(text)) for text in redacted.values())
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * total_words, abs=10
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    tokens = stage_dfs[5].toArrow()
    decoded = tokenizer.decode(tokens["token_ids"].combine_chunks())
    assert Counter(decoded.to_pylist()) == Counter(row.text for row in mixed_rows)
    assert tokens["round_trips"].unique() == pa.array([True])


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, corpus_dir):
    docs_df = settled(make_edge_case_documents(spark))
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs_df, corpus_dir).collect()
        assert rows and all(
            row[column] == column
            for row in rows
            for column in CONFLICTING_COLUMNS.split()
        ), name
        assert (
            stage is corpus_pipeline.tokenize
            or list(rows[0].asDict()) == docs_df.columns
        )


@pytest.mark.parametrize("operator", OTHER_OPERATORS)
def test_operators_preserve_rows_and_columns_and_overwrite_outputs(spark, operator):
    output_columns = set(operator(documents(spark, [])).columns) - {
        "doc_id",
        "text",
        "source",
    }
    docs_df = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(output_columns, lit("stale"))
    )
    rows = operator(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS.split()
    )
    assert not any("stale" in tuple(row) for row in rows)
    assert operator(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "operator",
    [
        *OTHER_OPERATORS[1:],
        redact_personal_data,
        lambda df: plan_standard_mix(df).documents(),
    ],
)
def test_results_are_unchanged_without_broadcast_joins(spark, monkeypatch, operator):
    # The email address is synthetic.
    rows = [
        (id_, text, "web")
        for id_, text in [*make_edge_case_rows(), (99, "write to a@example.com")]
    ]
    docs_df = settled(documents(spark, rows))
    expected = sorted(map(str, operator(docs_df).collect()))
    monkeypatch.setattr("deedmart.operators.lookup.MAX_BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sorted(map(str, operator(docs_df).collect())) == expected


def test_empty_input_returns_empty_result(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        df = read_corpus_table(spark, corpus_dir, name)
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
