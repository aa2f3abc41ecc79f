"""Pre-load data quality checks for CSV export files."""

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.measures import percentage
from deedmart.operators.records import ACCEPTED, parse_lines
from deedmart.operators.reshape import aggregate_per_column
from deedmart.schemas import EXPORT_COLUMNS, NULL_PROFILE
from deedmart.sources.export_files import Exports


def null_profile(parsed: DataFrame) -> DataFrame:
    """Return each file's columns with missing values. Literal ``NA`` is data, counted separately."""

    def build_agg_exprs(column: str) -> list[str]:
        return [
            "count(*) AS records",
            f"count_if({column} IS NULL OR {column} = '') AS null_count",
            f"count_if({column} = 'NA') AS na_count",
        ]

    accepted_records = parsed.where(ACCEPTED)
    return (
        aggregate_per_column(
            accepted_records, EXPORT_COLUMNS, build_agg_exprs, by=["file_name"]
        )
        .where("null_count > 0 OR na_count > 0")
        .selectExpr("*", f"{percentage('null_count', 'records')} AS null_pct")
        .select(*NULL_PROFILE)
    )


def null_totals(profile: DataFrame) -> DataFrame:
    """Sum the null or empty field counts per file in a ``null_profile`` result."""
    return profile.groupBy("file_name").agg(*exprs("sum(null_count) AS null_entries"))


def record_counts(parsed: DataFrame) -> DataFrame:
    """Count lines, accepted records and duplicate transaction numbers for each file with data."""
    has_null_number = f"cast(bool_or({ACCEPTED} AND transaction_number IS NULL) AS int)"
    distinct_numbers = f"(count(DISTINCT transaction_number) + {has_null_number})"
    return parsed.groupBy("file_name").agg(
        *exprs(
            "count(*) AS data_lines",
            f"count_if({ACCEPTED}) AS records",
            f"count_if({ACCEPTED}) - {distinct_numbers} AS repeated_numbers",
        )
    )


def compute_file_stats(exports: Exports) -> DataFrame:
    """Return each file's size, record counts, and whether its header lists the columns in order.

    Columns are loaded by position, so a header mismatch is the only sign of swapped columns.
    """
    normalized_header = r"""lower(regexp_replace(header, r'[\x{FEFF}\r"]', ''))"""
    counts = record_counts(parse_lines(exports.lines))
    return (
        exports.files.join(counts, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "size_bytes",
            "data_lines",
            "records",
            "coalesce(regexp_count(header, ',') + 1, 0) AS header_fields",
            f"{normalized_header} <=> '{','.join(EXPORT_COLUMNS)}' AS header_ok",
            "repeated_numbers",
        )
    )
