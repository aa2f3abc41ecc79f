"""Tests that streams match batch results for any micro-batching and that retries are idempotent."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from deedmart.plans.chain import run_history
from deedmart.plans.load import load_new_files
from deedmart.sources.dataset import read_published_star
from deedmart.sources.landing_zone import LandingZone
from deedmart.sources.table import Table, VersionedWriter
from deedmart.streaming.daily_kpis import DailyKpis
from deedmart.streaming.ingest import load_stream, refresh_stream
from deedmart.streaming.monitors import QualityMonitor, UnknownMemberMonitor
from deedmart.streaming.runner import stream_staged_rows
from tests.datasets import VALID_DIMENSIONS, write_dataset
from tests.support import (
    make_csv_line,
    make_record,
    collect_sorted_rows,
    make_staged_df,
    stop,
    collect_sorted_values,
    write_export,
)

EARLY = date(2026, 9, 20)
LATE = date(2026, 12, 20)


@pytest.fixture
def arrivals(spark, tmp_path):
    """Return a two-batch stream factory. The later export, with a far-future row, arrives first."""
    future_record = make_record(
        "S-2", instance_date="2062-01-01 00:00:00", area_en="Hill", export_date=LATE
    )
    batches = [
        [make_record(export_date=LATE), future_record],
        [
            make_record(),
            make_record("S-3", trans_value="7"),
            make_record("S-4", instance_date="x", area_en=None),
        ],
    ]
    source_dir = str(tmp_path / "arrivals")
    for batch in batches:
        make_staged_df(spark, *batch).write.parquet(source_dir, mode="append")
    return lambda: stream_staged_rows(spark, source_dir, maxFilesPerTrigger="1")


def run_with_failure_and_retry(start_query, table_name: str) -> None:
    """Fail the first micro-batch just after it commits to ``table_name``, then rerun to completion."""
    with stop(
        Table,
        "commit_load",
        lambda table, *_: table.path.endswith(table_name),
        after=True,
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_each_export_file_is_loaded_once(spark, tmp_path):
    source = tmp_path / "landing"
    zone = LandingZone(spark, str(tmp_path / "zone"))

    def start_query():
        return load_stream(zone, str(source), maxFilesPerTrigger="1")

    write_export(source / "a.csv", make_csv_line())
    load_new_files(zone, str(source))
    write_export(source / "b.csv", make_csv_line(), "cut")
    run_with_failure_and_retry(start_query, "load_history")
    write_export(source / "c.csv", make_csv_line(), "cut")
    run_with_failure_and_retry(start_query, "load_history")

    assert collect_sorted_values(zone.committed_rows(), "file_name") == [
        "a.csv",
        "b.csv",
        "c.csv",
    ]
    assert collect_sorted_values(zone.quarantine.read(), "file_name") == [
        "b.csv",
        "c.csv",
    ]
    assert collect_sorted_values(zone.history.read(), "rows_after") == [1, 2, 3]


def test_refresh_stream_writes_each_line_item_once(warehouse, arrivals):
    def start_query():
        return refresh_stream(warehouse, arrivals())

    run_with_failure_and_retry(start_query, "fact_transactions")
    files_before_restart = set(Path(warehouse.root).rglob("*"))
    start_query().awaitTermination()

    assert collect_sorted_values(warehouse.fact.read(), "transaction_number") == [
        "S-1",
        "S-2",
        "S-3",
        "S-4",
    ]
    validation_runs_df = run_history(warehouse).read().where("fact_rows IS NOT NULL")
    assert collect_sorted_rows(validation_runs_df, "fact_rows", "state") == [
        (2, "SUCCEEDED"),
        (4, "FAILED"),
    ]
    assert set(Path(warehouse.root).rglob("*")) == files_before_restart


def test_batch_cache_is_populated_by_one_job_then_reused_once(
    warehouse, arrivals, monkeypatch
):
    def parquet_spy(writer, *args, **kwargs):
        if (
            "InMemoryRelation"
            not in writer._df._jdf.queryExecution().withCachedData().toString()
        ):
            return original_parquet(writer, *args, **kwargs)
        events.append("start")
        original_parquet(writer, *args, **kwargs)
        events.append("end")

    original_parquet = DataFrameWriter.parquet
    events = []
    stream = arrivals()
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)

    refresh_stream(warehouse, stream).awaitTermination()

    events_per_batch = ["start", "end", "start", "end"]
    assert events == 2 * events_per_batch
    assert collect_sorted_values(warehouse.fact.read(), "transaction_number") == [
        "S-1",
        "S-2",
        "S-3",
        "S-4",
    ]


@pytest.mark.parametrize("table", ["line_items", "summary"])
def test_daily_kpis_include_late_rows_and_exclude_duplicates(
    spark, arrivals, tmp_path, table
):
    daily_kpis = DailyKpis(spark, str(tmp_path / "kpis"))
    run_with_failure_and_retry(lambda: daily_kpis.start(arrivals()), table)
    assert collect_sorted_rows(daily_kpis.read()) == [
        (None, None, 1, 1000, 1000),
        (date(2026, 9, 1), "HARBOUR", 2, 1007, 1000),
        (date(2062, 1, 1), "HILL", 1, 1000, 1000),
    ]


def test_quality_monitor_counts_each_row_once(spark, arrivals, tmp_path):
    monitor = QualityMonitor(spark, str(tmp_path / "monitor"))
    run_with_failure_and_retry(lambda: monitor.start(arrivals()), "exports")
    assert collect_sorted_rows(monitor.read()) == [
        (EARLY, 3, 1, 0, 1, True),
        (LATE, 2, 0, 0, 0, False),
    ]


def test_stream_with_processing_time_trigger_stays_active(spark, arrivals, tmp_path):
    monitor = QualityMonitor(spark, str(tmp_path / "monitor"))
    query = monitor.start(arrivals(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_sorted_values(monitor.read(), "row_count") == [2, 3]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        query.stop()


def test_unknown_member_counts_accumulate_across_batches(spark, arrivals, tmp_path):
    data_dir = write_dataset(tmp_path, **{**VALID_DIMENSIONS, "dim_project": []})
    get_published_members = read_published_star(spark, data_dir).members
    monitor = UnknownMemberMonitor(
        spark, str(tmp_path / "monitor"), get_published_members
    )
    run_with_failure_and_retry(lambda: monitor.start(arrivals()), "sightings")
    assert collect_sorted_rows(monitor.read()) == [
        ("dim_area", "HILL", 1, LATE, LATE),
        ("dim_project", "PALM COURT", 5, EARLY, LATE),
    ]


def test_stream_deletes_superseded_versions(spark, arrivals, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionedWriter, "KEPT", 1)
    for job_class, table in ((DailyKpis, "summary"), (QualityMonitor, "exports")):
        job_class(spark, str(tmp_path / table)).start(arrivals()).awaitTermination()
        assert [path.name for path in (tmp_path / table / table).glob("load_id=*")] == [
            "load_id=1"
        ]


def test_versions_from_previous_run_are_retained(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionedWriter, "KEPT", 1)
    table = Table(spark, str(tmp_path / "table"), {"id": "bigint"})
    table.append(spark.range(1))
    writer = VersionedWriter(table)
    for version in range(3):
        writer.commit(spark.range(1), version)
    assert table.loads() == [0, 2]
