"""CLI command handlers. Each takes plain paths, runs a job and returns any result to display.

A *staging* path is a landing zone populated by ``load-staging``, or any Parquet table of staged
rows. Commands that only read a *warehouse* also accept a dataset containing a published warehouse.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deedmart.functions.text import optional_label
from deedmart.operators.star import Star
from deedmart.plans import chain, evolve, load, rewrite
from deedmart.plans.build import build
from deedmart.plans.end_to_end import run_end_to_end
from deedmart.plans.publish import publish_warehouse, republish_views
from deedmart.plans.refresh import preview_refresh, refresh
from deedmart.plans.repair import repaired, write_repaired_star
from deedmart.plans.summary import update_monthly_summary
from deedmart.plans.validate import enforce_quality, build_quality_report
from deedmart.profiling import columns, exports, line_items, sketches
from deedmart.profiling import warehouse as diagnoses
from deedmart.queries import available_queries
from deedmart.reports import kpis, monitoring, security
from deedmart.reports.dashboard import build_dashboard
from deedmart.runtime import create_literal_df
from deedmart.schemas import DIMENSIONS, FACT_TABLE, GRANTS, TRACKED_COLUMNS, to_ddl
from deedmart.sources import catalog, dataset, filesystem
from deedmart.sources.export_files import read_exports
from deedmart.sources.landing_zone import LandingZone
from deedmart.sources.line_archive import restore_exports
from deedmart.sources.table import LOAD_ID
from deedmart.sources.warehouse import Warehouse
from deedmart.streaming import ingest, runner
from deedmart.streaming.daily_kpis import DailyKpis
from deedmart.streaming.monitors import QualityMonitor, UnknownMemberMonitor

log = logging.getLogger(__name__)

PROFILES = {
    "design": columns.design_profile,
    "columns": columns.column_profile,
    "rooms": columns.rooms_pattern,
    "area-spellings": partial(columns.case_variants, column="area_en"),
    "project-spellings": partial(
        columns.case_variants, column="project_en", rule=optional_label
    ),
    "spellings": columns.variants_by_column,
    "dependencies": columns.dependencies,
    "conversions": columns.conversion_audit,
    "lateness": columns.lateness,
    "reconciliation": line_items.reconcile,
    "repeated-numbers": line_items.repeated_numbers,
    "collisions": line_items.collisions,
    "double-counted": line_items.double_counted,
    "amendments": line_items.amendments,
    "fingerprint-columns": line_items.column_audit,
    "cardinality": sketches.approx_cardinality,
    "frequent-values": sketches.frequent_values,
}
DIAGNOSES = {
    "duplicate-keys": diagnoses.duplicate_keys,
    "duplicate-labels": diagnoses.duplicate_labels,
    "orphans": diagnoses.orphans,
    "duplicate-fingerprints": diagnoses.duplicate_fingerprints,
    "drift": diagnoses.drift,
}
DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}


def inspect_exports(spark: SparkSession, source: str) -> DataFrame:
    """Check exports without loading them: size, shape, header and duplicate transaction numbers."""
    return exports.compute_file_stats(read_exports(spark, source))


def restore(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the exports archived in a data set to a landing folder, to load them again."""
    restore_exports(dataset.read_table(spark, data_dir, "export_lines"), folder)


def load_raw(spark: SparkSession, source: str, zone: str) -> dict[str, DataFrame]:
    """Profile the new export files and append them to the typed raw table."""
    target = LandingZone(spark, zone)
    load_id = load.load_new_files(target, source, load.TYPED, profile=True)
    null_profile_df = target.null_profile.read_load(load_id)
    return {
        "null_profile": null_profile_df,
        "null_totals": exports.null_totals(null_profile_df),
        "record_counts": target.record_counts.read_load(load_id),
        "load_report": target.history.read_load(load_id),
        "latest_rows": load.latest_rows(target.committed_rows()),
    }


def load_staging(
    spark: SparkSession,
    source: str,
    zone: str,
    extra_columns: Sequence[str] = (),
    by_header: bool = False,
) -> DataFrame:
    """Append the new export files to the staging table, with all fields as strings."""
    target = LandingZone(spark, zone)
    load_id = load.load_new_files(
        target, source, load.build_text_format(extra_columns, by_header)
    )
    return target.history.read_load(load_id)


def build_warehouse(spark: SparkSession, staging: str, warehouse: str) -> DataFrame:
    """Build the star schema from all staged rows, replacing any existing one."""
    target = Warehouse(spark, warehouse)
    counts = build(target, _read_staged(spark, staging))
    republish_views(target)
    return _build_table_counts(spark, counts, "row_count")


def refresh_warehouse(
    spark: SparkSession, staging: str, warehouse: str, dry_run: bool = False
) -> DataFrame:
    """Insert all staged rows that are not yet in the warehouse."""
    target = Warehouse(spark, warehouse)
    staged_df = _read_staged(spark, staging)
    if dry_run:
        return _build_table_counts(
            spark, preview_refresh(target, staged_df), "rows_to_insert"
        )
    return _build_table_counts(spark, refresh(target, staged_df), "rows_inserted")


def validate_warehouse(spark: SparkSession, warehouse: str) -> None:
    """Run the data quality checks and fail if any check fails."""
    log.info(enforce_quality(_load_star(spark, warehouse)).message)


def run_chain(
    spark: SparkSession, staging: str, warehouse: str, delivered_by: str = LOAD_ID
) -> DataFrame:
    """Refresh and validate the warehouse per new delivery; fail if the latest validation failed."""
    target = Warehouse(spark, warehouse)
    is_landing_zone = LandingZone(spark, staging).exists()
    chain.process_pending_deliveries(
        target, _read_staged(spark, staging), staging, delivered_by, is_landing_zone
    )
    chain.require_validated(target)
    return monitoring.get_recent_runs(chain.run_history(target).read())


def end_to_end(
    spark: SparkSession, source: str, zone: str, warehouse: str
) -> DataFrame:
    """Stage new files, refresh the warehouse, record validation results and report KPIs per area."""
    return run_end_to_end(source, LandingZone(spark, zone), Warehouse(spark, warehouse))


def add_column(
    spark: SparkSession, warehouse: str, column: str, identifying: bool = False
) -> None:
    """Add a string column from staging to the fact table."""
    target = Warehouse(spark, warehouse)
    if identifying:
        evolve.add_identifying_column(target, column)
        republish_views(target)
    else:
        evolve.add_fact_column(target, column)


def add_member_column(
    spark: SparkSession,
    staging: str,
    warehouse: str,
    dimension: str,
    column: str,
    filled_from: str,
) -> None:
    """Add an attribute column to a dimension without changing its grain."""
    target = Warehouse(spark, warehouse)
    staged_df = _read_staged(spark, staging)
    evolve.add_member_column(
        target, staged_df, DIMENSIONS_BY_NAME[dimension], column, filled_from
    )


def widen_fingerprint(
    spark: SparkSession,
    staging: str,
    warehouse: str,
    identity: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Add columns to the line item fingerprint and backfill rows wrongly dropped as duplicates."""
    insert_counts = evolve.widen_identity(
        Warehouse(spark, warehouse), _read_staged(spark, staging), identity
    )
    return _build_table_counts(spark, insert_counts, "rows_inserted")


def repair(spark: SparkSession, warehouse: str, folder: str) -> DataFrame:
    """Copy a warehouse, deduplicating dimension members and fact rows, and validate the copy."""
    star = _load_star(spark, warehouse)
    if _is_dataset(spark, warehouse):
        write_repaired_star(star, folder)
    else:
        target = Warehouse(spark, folder)
        rewrite.write_star_generation(
            target, repaired(star), Warehouse(spark, warehouse).layout
        )
        republish_views(target)
    return build_quality_report(_load_star(spark, folder))


def adopt(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Import a published warehouse, preserving its keys and ids, so that it can be refreshed."""
    target = Warehouse(spark, warehouse)
    rewrite.adopt(target, dataset.read_published_star(spark, data_dir))
    republish_views(target)
    return _build_table_counts(spark, target.row_counts(), "row_count")


def compact(
    spark: SparkSession, warehouse: str, file_bytes: int = rewrite.TARGET_FILE_BYTES
) -> None:
    """Compact a warehouse's loads into files of the target size, organised by month."""
    if not (target := Warehouse(spark, warehouse)).fact.loads():
        raise FileNotFoundError(f"No warehouse at {warehouse}")
    rewrite.compact(target, file_bytes)
    republish_views(target)


def publish(
    spark: SparkSession, warehouse: str, schema: str = "dw", grants: str | None = None
) -> DataFrame:
    """Publish the tables, the star view and, with grants, the secured view for SQL and BI tools."""
    publish_warehouse(Warehouse(spark, warehouse), schema, grants)
    return catalog.build_inventory(spark, [schema])


def summarise(spark: SparkSession, warehouse: str) -> DataFrame:
    """Update the summary table aggregated by area and month."""
    return update_monthly_summary(Warehouse(spark, warehouse)).read()


def show_runs(spark: SparkSession, warehouse: str, daily: bool = False) -> DataFrame:
    """Show the latest task runs or a daily status summary."""
    history_df = chain.run_history(Warehouse(spark, warehouse)).read()
    if daily:
        return monitoring.compute_daily_status(history_df).orderBy(
            "run_date", ascending=False
        )
    return monitoring.get_recent_runs(history_df)


def profile_staging(
    spark: SparkSession, staging: str, profile: str = "design"
) -> DataFrame:
    """Profile the staged rows."""
    return PROFILES[profile](_read_staged(spark, staging))


def diagnose(spark: SparkSession, warehouse: str, diagnosis: str) -> DataFrame:
    """Run a diagnostic query for a failed data quality check."""
    return DIAGNOSES[diagnosis](_load_star(spark, warehouse))


def report(
    spark: SparkSession,
    warehouse: str,
    by: Sequence[str] | None = None,
    choose: Sequence[str] = (),
    grants: str | None = None,
    login: str | None = None,
) -> DataFrame:
    """Report KPIs grouped by attributes, or the full dashboard, with optional row-level security."""
    if (grants is None) != (login is None):
        raise ValueError("Row-level security needs both the grants and a login.")
    star = _load_star(spark, warehouse)
    if login is not None:
        star = security.apply_row_level_security(
            star, spark.read.schema(to_ddl(GRANTS)).parquet(grants), login
        )
    slicers: dict[str, list[str]] = {}
    for choice in choose:
        attribute, _, value = choice.partition("=")
        slicers.setdefault(attribute, []).append(value)
    return (
        build_dashboard(star, slicers) if by is None else kpis.kpis(star, by, slicers)
    )


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a dataset."""
    return available_queries()[query](spark, data_dir)


def stream_load(
    spark: SparkSession,
    source: str,
    zone: str,
    every: str | None = None,
    extra_columns: Sequence[str] = (),
) -> None:
    """Load export files into staging as they arrive."""
    row_format = load.build_text_format(extra_columns)
    ingest.load_stream(
        LandingZone(spark, zone), source, every, row_format
    ).awaitTermination()


def stream_refresh(
    spark: SparkSession,
    arrivals: str,
    warehouse: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Refresh and validate the warehouse as staged rows arrive."""
    target = Warehouse(spark, warehouse)
    options = {"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else {}
    stream_df = runner.stream_staged_rows(
        spark, arrivals, target.layout.extra_columns, **options
    )
    ingest.refresh_stream(target, stream_df, every).awaitTermination()


def stream_daily_kpis(
    spark: SparkSession, arrivals: str, folder: str, every: str | None = None
) -> DataFrame:
    """Update daily KPIs per area as staged rows arrive."""
    return _run_watch_job(spark, arrivals, DailyKpis(spark, folder), every)


def stream_quality(
    spark: SparkSession, arrivals: str, folder: str, every: str | None = None
) -> DataFrame:
    """Count incoming rows per export that would lose values or fail the data quality checks."""
    return _run_watch_job(spark, arrivals, QualityMonitor(spark, folder), every)


def stream_unknown_members(
    spark: SparkSession,
    arrivals: str,
    warehouse: str,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Flag labels in incoming rows that are missing from the warehouse's dimension tables."""
    monitor = UnknownMemberMonitor(spark, folder, _load_star(spark, warehouse).members)
    return _run_watch_job(spark, arrivals, monitor, every)


def _run_watch_job(
    spark: SparkSession,
    arrivals: str,
    job: DailyKpis | QualityMonitor | UnknownMemberMonitor,
    every: str | None,
) -> DataFrame:
    job.start(runner.stream_staged_rows(spark, arrivals), every).awaitTermination()
    return job.read()


def _read_staged(spark: SparkSession, path: str) -> DataFrame:
    zone = LandingZone(spark, path)
    return zone.committed_rows() if zone.exists() else spark.read.parquet(path)


def _load_star(spark: SparkSession, path: str) -> Star:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No warehouse at {path}")
    if _is_dataset(spark, path):
        return dataset.read_published_star(spark, path)
    return Warehouse(spark, path).star()


def _is_dataset(spark: SparkSession, path: str) -> bool:
    return filesystem.exists(spark, dataset.table_path(path, FACT_TABLE))


def _build_table_counts(
    spark: SparkSession, counts: dict[str, int], count_col: str
) -> DataFrame:
    records = [
        {"table_name": table, count_col: count} for table, count in counts.items()
    ]
    return create_literal_df(
        spark, records, {"table_name": "string", count_col: "bigint"}
    )
