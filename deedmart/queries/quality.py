"""Data quality checks, diagnostics and monitoring for the published warehouse."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.plans.repair import write_repaired_star
from deedmart.plans.validate import build_quality_report
from deedmart.profiling import warehouse
from deedmart.reports import monitoring
from deedmart.runtime import new_scratch_path
from deedmart.schemas import DIMENSIONS, FACT_TABLE
from deedmart.sources import catalog
from deedmart.sources.dataset import read_published_star, read_table, table_path


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality metrics and pass/fail status.

    Use ``plans.validate.enforce_quality`` to raise on failed checks.
    """
    return build_quality_report(read_published_star(spark, data_dir))


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that occur more than once in a dimension."""
    return warehouse.duplicate_keys(read_published_star(spark, data_dir))


def duplicate_dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension labels that occur more than once after normalisation."""
    return warehouse.duplicate_labels(read_published_star(spark, data_dir))


def orphan_keys_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of fact rows with null or unmatched keys, per dimension."""
    return warehouse.orphans(read_published_star(spark, data_dir))


def duplicate_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fingerprints shared by multiple fact rows and the columns where those rows differ."""
    return warehouse.duplicate_fingerprints(read_published_star(spark, data_dir))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual versus expected size, distinct members and unused keys per dimension."""
    return warehouse.drift(read_published_star(spark, data_dir))


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a warehouse copy with deduplicated dimensions and facts, and return its fact table."""
    repaired_path = new_scratch_path(spark, "repaired")
    write_repaired_star(read_published_star(spark, data_dir), repaired_path)
    return read_table(spark, repaired_path, FACT_TABLE)


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging to ``raw`` and the star schema to ``dw``, then list both schemas' tables."""
    tables_by_schema = {
        "raw": ["transactions_staging"],
        "dw": [FACT_TABLE, *(dimension.name for dimension in DIMENSIONS)],
    }
    for schema, table_names in tables_by_schema.items():
        table_paths = {name: table_path(data_dir, name) for name in table_names}
        catalog.publish_schema(
            spark, schema, new_scratch_path(spark, schema), table_paths
        )
    return catalog.build_inventory(spark, tables_by_schema)


def recent_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently scheduled refresh and validation runs."""
    return monitoring.get_recent_runs(read_table(spark, data_dir, "task_history"))


def task_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh status, validation status and warehouse staleness for each day."""
    return monitoring.compute_daily_status(read_table(spark, data_dir, "task_history"))
