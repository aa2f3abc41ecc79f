"""Queries that validate and load the CSV exports archived in ``export_lines``."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.operators.records import REJECTED, check_types, parse_lines, typed_rows
from deedmart.plans import load
from deedmart.plans.chain import refresh_and_validate
from deedmart.plans.end_to_end import run_end_to_end
from deedmart.plans.evolve import add_fact_column
from deedmart.plans.load import TYPED
from deedmart.profiling.exports import compute_file_stats, null_profile
from deedmart.runtime import new_scratch_path
from deedmart.schemas import EXPORT_COLUMNS
from deedmart.sources.dataset import read_table
from deedmart.sources.export_files import Exports
from deedmart.sources.landing_zone import LandingZone
from deedmart.sources.line_archive import read_archived_exports, restore_exports
from deedmart.sources.table import LOAD_ID
from deedmart.sources.warehouse import Warehouse


def load_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export files, load them into a typed raw table and return its rows."""
    zone = _create_landing_zone(spark)
    load.load_new_files(
        zone, _prepare_landing_folder(spark, data_dir), TYPED, profile=True
    )
    return zone.transactions.read().drop("file_name", LOAD_ID)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into an all-string staging table and return its rows."""
    zone = _create_landing_zone(spark)
    load.load_new_files(zone, _prepare_landing_folder(spark, data_dir))
    return zone.transactions.read().select("file_name", *EXPORT_COLUMNS)


def exports_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the export files, build and validate the star schema, and return the KPIs per area."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    landing_dir = _prepare_landing_folder(spark, data_dir)
    return run_end_to_end(landing_dir, _create_landing_zone(spark), warehouse)


def ingest_changing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with evolving schemas by header, and add ``land_number`` to the fact table."""
    zone = _create_landing_zone(spark)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    row_format = load.build_text_format(["land_number"], by_header=True)
    load.load_new_files(zone, _prepare_landing_folder(spark, data_dir), row_format)
    add_fact_column(warehouse, "land_number")
    refresh_and_validate(warehouse, zone.committed_rows())
    fact_columns = ["transaction_number", "transaction_date", "transaction_value_aed"]
    return (
        warehouse.star()
        .rows(["area_name"])
        .select(*fact_columns, "area_name", "land_number")
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the typed load and return the parsed, loaded and skipped row counts per file."""
    zone = _create_landing_zone(spark)
    landing_dir = _prepare_landing_folder(spark, data_dir)
    return zone.history.read_load(load.load_new_files(zone, landing_dir, TYPED))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that the typed load would reject, and return them with their reasons."""
    quarantine = _create_landing_zone(spark).quarantine
    quarantine.append(_read_checked_lines(spark, data_dir).where(REJECTED))
    return quarantine.read().drop("position", LOAD_ID)


def export_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's size, shape, header check and duplicate transaction number count."""
    return compute_file_stats(_load_exports(spark, data_dir))


def export_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's columns that contain missing values or a literal ``NA``."""
    return null_profile(parse_lines(_load_exports(spark, data_dir).lines))


def latest_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest records that the typed load accepts."""
    return load.latest_rows(typed_rows(_read_checked_lines(spark, data_dir)))


def _load_exports(spark: SparkSession, data_dir: str) -> Exports:
    return read_archived_exports(read_table(spark, data_dir, "export_lines"))


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_types(parse_lines(_load_exports(spark, data_dir).lines))


def _prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    restore_exports(read_table(spark, data_dir, "export_lines"), landing_dir)
    return landing_dir


def _create_landing_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, new_scratch_path(spark, "zone"))
