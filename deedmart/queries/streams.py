"""Run the streaming jobs by replaying a table as files delivered before and after a restart."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedmart.functions import exprs
from deedmart.operators.reshape import union_all
from deedmart.runtime import new_scratch_path
from deedmart.schemas import TRACKED_COLUMNS
from deedmart.sources.dataset import read_published_star, read_staging, read_table
from deedmart.sources.landing_zone import LandingZone
from deedmart.sources.line_archive import restore_exports
from deedmart.sources.warehouse import Warehouse
from deedmart.streaming.daily_kpis import DailyKpis
from deedmart.streaming.ingest import load_stream, refresh_stream
from deedmart.streaming.monitors import QualityMonitor, UnknownMemberMonitor
from deedmart.streaming.runner import replay, stream_staged_rows


def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export files into staging; return staged and quarantined row counts per file."""
    root = new_scratch_path(spark, "stream")
    landing_dir = f"{root}/landing"
    zone = LandingZone(spark, f"{root}/staging")
    replay(
        read_table(spark, data_dir, "export_lines"),
        arrival_order="file_name",
        deliver=partial(restore_exports, folder=landing_dir),
        start=partial(load_stream, zone, landing_dir),
    )
    staged_df = zone.transactions.read().select("file_name", "transaction_number")
    lines_df = union_all(
        [staged_df, zone.quarantine.read().select("file_name", "reason")]
    )
    return lines_df.groupBy("file_name").agg(
        *exprs(
            "count(*) - count(reason) AS rows_staged",
            "count(reason) AS rows_rejected",
            "count(DISTINCT transaction_number) AS transaction_numbers",
        )
    )


def stream_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows into an empty warehouse and return its fact rows."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    _replay_staging(spark, data_dir, partial(refresh_stream, warehouse))
    label_columns = ["area_name", "project_name"]
    fact_columns = [
        "transaction_number",
        "transaction_date",
        "transaction_value_aed",
        "actual_area_sqm",
    ]
    return (
        warehouse.star()
        .rows(label_columns)
        .select("fact_id", *fact_columns, *label_columns)
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item counts and value per day and area from the deduplicated stream."""
    daily_kpis = DailyKpis(spark, new_scratch_path(spark, "daily-kpis"))
    _replay_staging(spark, data_dir, daily_kpis.start)
    return daily_kpis.read()


def stream_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed areas, room types and projects missing from the published dimensions."""
    published_members = read_published_star(spark, data_dir).members
    monitor = UnknownMemberMonitor(
        spark, new_scratch_path(spark, "unknown-members"), published_members
    )
    _replay_staging(spark, data_dir, monitor.start, monitor.input_columns)
    return monitor.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each streamed export that would fail type conversion or the orphan check."""
    monitor = QualityMonitor(spark, new_scratch_path(spark, "quality-monitor"))
    _replay_staging(spark, data_dir, monitor.start, monitor.input_columns)
    return monitor.read()


def _replay_staging(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    columns: Sequence[str] = TRACKED_COLUMNS,
) -> None:
    """Replay the staging table as a stream, selecting the ``columns`` that the job reads."""
    input_dir = new_scratch_path(spark, "arrivals")
    replay(
        read_staging(spark, data_dir).selectExpr(*columns, "export_date"),
        arrival_order="export_date",
        deliver=lambda df: df.write.parquet(input_dir, mode="append"),
        start=lambda: start_query(stream_staged_rows(spark, input_dir)),
    )
