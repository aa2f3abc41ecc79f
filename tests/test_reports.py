"""Tests for report parameters, row-level security and scan pruning."""

from datetime import date, datetime

import pytest

from deedmart.plans.build import build
from deedmart.plans.refresh import refresh
from deedmart.queries import quality, reporting
from deedmart.reports import details, kpis
from deedmart.runtime import session_settings
from deedmart.sources.dataset import read_published_star
from tests.datasets import VALID_DIMENSIONS, write_dataset
from tests.support import (
    fact,
    make_record,
    collect_sorted_rows,
    make_staged_df,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    facts = [
        fact(1),
        fact(
            2, area_id=2, transaction_date=datetime(2025, 12, 31, 23, 59, 59), room_id=2
        ),
        fact(
            3, area_id=2, transaction_date=datetime(2024, 5, 1), transaction_type_id=3
        ),
        fact(4, area_id=None, transaction_date=None),
    ]
    # The logins are synthetic test data.
    grants = [("o'neil", 2), (" O'NEIL", 2), ("o'neil", None), ("", 1), (None, 1)]
    folder = tmp_path_factory.mktemp("small")
    return write_dataset(
        folder, fact_transactions=facts, rls_bridge=grants, **VALID_DIMENSIONS
    )


@pytest.mark.parametrize(
    ("slicers", "expected"),
    [
        ({"area_name": []}, [1, 2, 3, 4]),
        ({"year": [2024, 2026]}, [1, 3]),
        ({"quarter": [date(2024, 4, 1), date(2025, 10, 1)]}, [2, 3]),
        ({"year": [None, 2024]}, [3, 4]),
        ({"month": [date(2025, 12, 1)]}, [2]),
        ({"area_name": ["HARBOUR", "ELSEWHERE"], "transaction_group": ["SALES"]}, [2]),
        ({"area_name": ["harbour"]}, []),
    ],
)
def test_filters_use_or_within_slicer_and_and_across_slicers(
    spark, small, slicers, expected
):
    assert (
        collect_sorted_values(
            read_published_star(spark, small).rows(slicers=slicers), "fact_id"
        )
        == expected
    )


def test_invalid_report_parameters_are_rejected(spark, small):
    star = read_published_star(spark, small)
    with pytest.raises(ValueError, match="colour"):
        kpis.kpis(star, by=["colour"])
    with pytest.raises(ValueError, match="too many projects"):
        kpis.compute_hierarchy_rollup(star, ["area_name", "project_name"])
    with pytest.raises(TypeError, match="as a list"):
        kpis.kpis(star, slicers={"area_name": "HARBOUR"})


def test_drill_through_totals_match_each_kpi_cell(spark, small):
    star = read_published_star(spark, small)
    for cell in kpis.kpis(star, ["area_name", "year"]).collect():
        line_items_df = details.drill_through(
            star, {"area_name": cell.area_name, "year": cell.year}
        )
        totals = collect_sorted_rows(
            line_items_df, "count(*)", "sum(transaction_value_aed)"
        )
        assert totals == [(cell.line_items, cell.total_value)]


@pytest.mark.parametrize(
    ("login", "visible"),
    [("O'Neil ", [2, 3]), ("stranger", []), ("", []), ("' OR ''='", [])],
)
def test_rls_returns_only_granted_facts_without_duplicates(
    spark, small, login, visible
):
    assert (
        collect_sorted_values(
            reporting.rls_visible_line_items(spark, small, login), "fact_id"
        )
        == visible
    )
    pages_df = reporting.dashboard_pages(spark, small, login, slicers={})
    visual_totals_df = pages_df.groupBy("visual").sum("line_items")
    assert {count for _, count in collect_sorted_rows(visual_totals_df)} == {
        len(visible)
    } - {0}


def test_published_star_view_is_queryable_by_name(spark, small):
    reporting.publish_star_view(spark, small)
    query = "SELECT fact_id FROM transactions_star WHERE room_type = 'STUDIO'"
    assert collect_sorted_rows(spark.sql(query)) == [(2,)]
    display_df = details.publish_view(
        read_published_star(spark, small), "for_display", display=True
    )
    assert collect_sorted_values(display_df, "area_name") == [
        None,
        "Harbour",
        "Harbour",
        "Zelvara Quay",
    ]


def test_publishing_schemas_is_idempotent(spark, small):
    initial_inventory = collect_sorted_rows(quality.warehouse_inventory(spark, small))
    assert (
        collect_sorted_rows(quality.warehouse_inventory(spark, small))
        == initial_inventory
    )
    assert spark.table("dw.fact_transactions").count() == 4


def test_month_slice_includes_last_second_of_month(spark, small):
    assert collect_sorted_values(
        reporting.month_slice(spark, small, 2025, 12), "fact_id"
    ) == [2]
    assert collect_sorted_values(
        reporting.month_slice(spark, small, 2026, 1), "fact_id"
    ) == [1]


def test_fact_scan_is_pruned_to_selected_period(spark, warehouse):
    build(warehouse, make_staged_df(spark, make_record(), make_record("S-2")))
    refresh(
        warehouse,
        make_staged_df(spark, make_record("S-3", instance_date="2026-10-31 23:59:59")),
    )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for period_df in (
            details.month_slice(warehouse.fact.read(), 2026, 10),
            warehouse.star().rows(slicers={"quarter": ["2026-10-01"]}),
        ):
            assert [row.transaction_number for row in period_df.collect()] == ["S-3"]
            scan = period_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert scan.metrics().apply("numOutputRows").value() == 1


def test_report_reads_only_required_dimensions_and_columns(spark, small, capsys):
    reporting.kpi_by_area(spark, small).explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "dim_project" not in plan and "parking" not in plan
