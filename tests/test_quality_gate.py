"""Tests for the quality gate and the scheduled task chain that records its results."""

from datetime import date

import pytest

from deedmart.plans import chain
from deedmart.plans.build import build
from deedmart.plans.repair import write_repaired_star
from deedmart.plans.validate import QualityGateError, enforce_quality
from deedmart.reports.monitoring import compute_daily_status
from deedmart.schemas import (
    AREA,
    EXECUTING,
    FAILED,
    REFRESH_TASK,
    SUCCEEDED,
    VALIDATE_TASK,
)
from deedmart.sources.dataset import read_published_star
from tests.datasets import VALID_DIMENSIONS, write_dataset
from tests.support import (
    fact,
    track_rows_read,
    make_record,
    collect_sorted_rows,
    make_staged_df,
    stop,
    collect_sorted_values,
)


def run_quality_gate(spark, folder, facts, **dimensions):
    data_dir = write_dataset(
        folder, fact_transactions=facts, **{**VALID_DIMENSIONS, **dimensions}
    )
    return enforce_quality(read_published_star(spark, data_dir))


def test_valid_warehouse_passes_and_reports_rounded_average(spark, tmp_path):
    facts = [
        fact(1, transaction_value_aed=2),
        fact(2, transaction_value_aed=3, area_id=99),
    ]
    report = run_quality_gate(
        spark, tmp_path, [*facts, fact(3, transaction_value_aed=None)]
    )
    assert report.message == "All checks passed - 3 rows, avg value 3 AED"


@pytest.mark.parametrize(
    ("facts", "dimensions", "finding"),
    [
        ([fact(1)], {"dim_rooms": [(1, "STUDIO")] * 3}, "1 duplicate dimension keys"),
        ([fact(1, area_id=None, room_id=None)], {}, "2 orphan keys"),
        ([fact(1), fact(2, source_row_hash=1)], {}, "1 duplicate fingerprints"),
        ([], {}, "0 fact rows"),
        ([fact(1, transaction_value_aed=None)], {}, "average value None"),
        ([fact(1, transaction_value_aed=0)], {}, "average value 0.0"),
    ],
)
def test_gate_fails_when_any_single_check_fails(
    spark, tmp_path, facts, dimensions, finding
):
    with pytest.raises(QualityGateError, match=finding):
        run_quality_gate(spark, tmp_path, facts, **dimensions)


def test_gate_detects_duplicate_load_in_large_fact_table(spark, warehouse, monkeypatch):
    monkeypatch.setattr("deedmart.operators.lookup.MAX_BROADCAST_BYTES", 0)
    assert chain.refresh_and_validate(
        warehouse, make_staged_df(spark, make_record(), make_record("S-2"))
    )
    warehouse.fact.append(warehouse.fact.read().where("transaction_number = 'S-2'"))
    with pytest.raises(QualityGateError, match="1 duplicate fingerprints"):
        enforce_quality(warehouse.star())


def test_repaired_star_schema_passes_gate(spark, tmp_path):
    areas = [(1, "HARBOUR"), (1, "HARBOUR"), (7, "Harbour ")]
    facts = [fact(1), fact(2, area_id=7), {**fact(2), "fact_id": 3}]
    tables = {**VALID_DIMENSIONS, "dim_area": areas, "fact_transactions": facts}
    write_repaired_star(
        read_published_star(spark, write_dataset(tmp_path, **tables)),
        f"{tmp_path}/copy",
    )

    repaired = read_published_star(spark, f"{tmp_path}/copy")
    assert enforce_quality(repaired).passed
    assert collect_sorted_rows(repaired.members(AREA)) == [(1, "HARBOUR")]
    assert collect_sorted_rows(repaired.fact, "fact_id", "area_id") == [(1, 1), (2, 1)]


def test_chain_records_every_task_and_resumes_after_failure(spark, warehouse):
    first_date = date(2026, 9, 20)
    second_date = date(2026, 10, 11)
    valid_record = make_record(export_date=first_date)
    with stop(chain, "refresh"):
        chain.process_pending_deliveries(
            warehouse, make_staged_df(spark, valid_record), "staging", "export_date"
        )
    chain.process_pending_deliveries(
        warehouse, make_staged_df(spark, valid_record), "staging", "export_date"
    )
    chain.require_validated(warehouse)

    both_deliveries_df = make_staged_df(
        spark, valid_record, make_record("S-2", area_en=None, export_date=second_date)
    )
    chain.process_pending_deliveries(
        warehouse, both_deliveries_df, "staging", "export_date"
    )
    chain.process_pending_deliveries(
        warehouse, both_deliveries_df, "staging", "export_date"
    )

    history_df = chain.run_history(warehouse).read()
    columns = ("run_id", "delivery", "task_name", "state", "error_message IS NOT NULL")
    assert [row[1:] for row in collect_sorted_rows(history_df, *columns)] == [
        ("2026-09-20", REFRESH_TASK, FAILED, True),
        ("2026-09-20", REFRESH_TASK, SUCCEEDED, False),
        ("2026-09-20", VALIDATE_TASK, SUCCEEDED, False),
        ("2026-10-11", REFRESH_TASK, SUCCEEDED, False),
        ("2026-10-11", VALIDATE_TASK, FAILED, True),
    ]
    assert history_df.where("scheduled_time <= completed_time").count() == 5
    assert (
        collect_sorted_rows(compute_daily_status(history_df), "run_date", "healthy")[
            -1
        ][1]
        is False
    )
    assert warehouse.fact.read().count() == 2
    with pytest.raises(QualityGateError, match="1 orphan keys"):
        chain.require_validated(warehouse)


def test_refresh_scans_input_once_for_all_dimensions_and_once_for_fact(
    spark, warehouse
):
    for area in ("Harbour", "Hill"):
        staged_df, rows_read = track_rows_read(
            make_staged_df(
                spark, make_record(area_en=area), make_record("S-2", area_en=None)
            )
        )
        chain.refresh_and_validate(warehouse, staged_df)
        assert rows_read.value == 2 * 2
    assert collect_sorted_values(warehouse.dimension(AREA).read(), "area_name") == [
        None,
        "HARBOUR",
        "HILL",
    ]


def test_delivery_with_new_rows_or_different_source_is_not_skipped(spark, warehouse):
    chain.process_pending_deliveries(
        warehouse, make_staged_df(spark, make_record()), "north", "export_date"
    )
    chain.process_pending_deliveries(
        warehouse, make_staged_df(spark, make_record("S-2")), "south", "export_date"
    )
    chain.process_pending_deliveries(
        warehouse,
        make_staged_df(spark, make_record(), make_record("S-3")),
        "north",
        "export_date",
    )
    assert collect_sorted_values(warehouse.fact.read(), "transaction_number") == [
        "S-1",
        "S-2",
        "S-3",
    ]


def test_delivery_corrected_in_place_is_not_skipped(spark, warehouse):
    for transaction_number in ("S-2", "S-3"):
        chain.process_pending_deliveries(
            warehouse,
            make_staged_df(spark, make_record(), make_record(transaction_number)),
            "north",
            "export_date",
        )
    assert collect_sorted_values(warehouse.fact.read(), "transaction_number") == [
        "S-1",
        "S-2",
        "S-3",
    ]


def test_rebuild_resets_previous_failures_and_processed_deliveries(spark, warehouse):
    staged_df = make_staged_df(spark, make_record(), make_record("S-2", area_en=None))
    chain.process_pending_deliveries(warehouse, staged_df, "north", "export_date")

    build(warehouse, make_staged_df(spark, make_record()))
    chain.require_validated(warehouse)

    chain.process_pending_deliveries(warehouse, staged_df, "north", "export_date")
    assert collect_sorted_values(warehouse.fact.read(), "transaction_number") == [
        "S-1",
        "S-2",
    ]


def test_history_shows_running_task_and_marks_killed_task_failed(
    spark, warehouse, monkeypatch
):
    def get_task_states() -> list[tuple]:
        return collect_sorted_rows(
            chain.run_history(warehouse).read(), "run_id", "state"
        )

    def refresh_spy(*args):
        states_during_refresh.extend(get_task_states())
        return original_refresh(*args)

    states_during_refresh = []
    original_refresh = chain.refresh
    monkeypatch.setattr(chain, "refresh", refresh_spy)
    chain.ChainRunRecord(warehouse).start(REFRESH_TASK)
    with pytest.raises(QualityGateError, match="has not ended"):
        chain.require_validated(warehouse)

    chain.refresh_and_validate(warehouse, make_staged_df(spark, make_record()))

    assert states_during_refresh == [(1, FAILED), (3, EXECUTING)]
    assert get_task_states() == [(1, FAILED), (3, SUCCEEDED), (4, SUCCEEDED)]
