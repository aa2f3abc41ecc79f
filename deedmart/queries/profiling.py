"""Profiles of ``transactions_staging``."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.functions.text import optional_label
from deedmart.profiling import columns, line_items, sketches
from deedmart.sources.dataset import read_staging


def sample_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary, unmodified staging rows as a preview."""
    return read_staging(spark, data_dir).limit(10)


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank, NA, duplicate and casing metrics that inform the warehouse design."""
    return columns.design_profile(read_staging(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and NA counts, cardinality and maximum length per export column."""
    return columns.column_profile(read_staging(spark, data_dir))


def rooms_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count room-layout patterns, showing that land has blanks and units have a literal ``NA``."""
    return columns.rooms_pattern(read_staging(spark, data_dir))


def case_variants_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area names with variants that differ in case or surrounding spaces."""
    variants_df = columns.case_variants(read_staging(spark, data_dir), "area_en")
    return variants_df.withColumnRenamed("normalized", "normalized_area")


def case_variants_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return project names with variants that differ in case or surrounding spaces."""
    variants_df = columns.case_variants(
        read_staging(spark, data_dir), "project_en", optional_label
    )
    return variants_df.withColumnRenamed("normalized", "normalized_project")


def case_variants_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate dimension members that normalisation prevents, per text column."""
    return columns.variants_by_column(read_staging(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies to determine which columns belong in the same dimension."""
    return columns.dependencies(read_staging(spark, data_dir))


def cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that safe casts round or set to null, per export and typed column."""
    return columns.conversion_audit(read_staging(spark, data_dir))


def late_rows_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's late-arriving rows and the reported months a refresh can change."""
    return columns.lateness(read_staging(spark, data_dir))


def line_item_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item with its fingerprint, occurrence count, and first and last export."""
    return line_items.summarize_line_item_occurrences(read_staging(spark, data_dir))


def reconcile_staging_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and fact table row counts for each export."""
    return line_items.reconcile(read_staging(spark, data_dir))


def repeated_transaction_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction numbers, distinguishing bulk deals from re-sent rows."""
    return line_items.repeated_numbers(read_staging(spark, data_dir))


def collision_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose fingerprints would collide without the deal-type columns."""
    return line_items.collisions(read_staging(spark, data_dir))


def fingerprint_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items lost by removing each tracked column or gained by adding an untracked one."""
    return line_items.column_audit(read_staging(spark, data_dir))


def double_counted_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct line items that are identical after cleaning, such as 100 and 100.0."""
    return line_items.double_counted(read_staging(spark, data_dir))


def amended_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items re-sent with one column changed; the fact table keeps both versions."""
    return line_items.amendments(read_staging(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each export column."""
    return sketches.approx_cardinality(read_staging(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters in key-like columns, such as high-volume areas and bulk deals."""
    return sketches.frequent_values(read_staging(spark, data_dir))
