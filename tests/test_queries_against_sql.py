"""Tests that each query with reference SQL matches it on typical, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from deedmart.queries import available_queries
from tests.datasets import write_edge_case_dataset
from tests.support import assert_same_table, run_duckdb_query

# Columns omitted from the reference SQL. Values are arbitrary but must be unique and non-null.
GENERATED_COLUMNS = {
    "build_dim_area": ["area_id"],
    "build_dim_property_type": ["property_type_id"],
    "build_dim_transaction_type": ["transaction_type_id"],
    "build_dim_rooms": ["room_id"],
    "build_dim_project": ["project_id"],
    "build_warehouse": ["fact_id", "source_row_hash"],
    "line_item_fingerprints": ["source_row_hash"],
    "merge_dimensions": ["member_id"],
    "merge_fact": ["fact_id"],
    "stream_refresh_warehouse": ["fact_id"],
    "add_dimension_column": ["project_id"],
    "add_fingerprint_column": ["fact_id", "source_row_hash"],
    "amended_line_items": ["source_row_hash"],
}
# Additional columns omitted from the reference SQL; other tests cover them.
COLUMNS_NOT_IN_SQL = {
    "load_report": ["first_error"],
    "dashboard_pages": ["caption"],
    "amended_line_items": ["earlier_hash"],
    "compact_fact_by_month": ["data_files"],
}

QUERIES = available_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def run_queries_concurrently(spark, data_dir: str, query_names) -> dict[str, Future]:
    """Run queries in threads, since they mostly wait on tiny jobs, and return completed futures."""

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


def assert_matches_sql(name: str, actual, data_dir: str) -> None:
    generated_columns = GENERATED_COLUMNS.get(name, [])
    group_columns = [column for column in actual.column_names if column == "dimension"]
    for column in generated_columns:
        assert actual[column].null_count == 0
        assert len(actual.group_by([*group_columns, column]).aggregate([])) == len(
            actual
        )

    comparable_table = actual.drop_columns(
        [*generated_columns, *COLUMNS_NOT_IN_SQL.get(name, [])]
    )
    assert_same_table(
        comparable_table, run_duckdb_query(data_dir, SQL_STATEMENTS[name])
    )


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    selected_tests = (
        item for item in request.session.items if "runs" in item.fixturenames
    )
    return run_queries_concurrently(
        spark, data_dir, (item.callspec.params["name"] for item in selected_tests)
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(runs, data_dir, name):
    assert_matches_sql(name, runs[name].result(), data_dir)


def test_large_table_plans_match_reference_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("deedmart.operators.lookup.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("deedmart.operators.lookup.ROWS_PER_SALT", 5)
    monkeypatch.setattr("deedmart.operators.sieve.MAX_UNCOUNTED_BYTES", 0)
    monkeypatch.setattr("deedmart.operators.sieve.SIEVE_CAPACITY", 0)
    monkeypatch.setattr("deedmart.operators.median.MAX_SORTED_ROWS", 2)
    query_names = [
        "publish_star_view",
        "lookup_dimension_keys",
        "rls_kpis_by_principal",
        "rls_visible_line_items",
        "area_price_growth",
        "fingerprint_column_audit",
        "repeated_transaction_numbers",
        "duplicate_fingerprints",
        "amended_line_items",
        "merge_fact",
        "stream_daily_kpis",
    ]
    data_dir = write_edge_case_dataset(tmp_path, seed=8)
    for name, future in run_queries_concurrently(spark, data_dir, query_names).items():
        assert_matches_sql(name, future.result(), data_dir)
