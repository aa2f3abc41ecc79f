"""The data quality gate that runs after every refresh.

Staging and fact row counts are deliberately not compared, because re-sent rows make them differ
even on valid data. ``profiling.line_items.reconcile`` explains that difference.
"""

from pyspark.sql import DataFrame, Row

from deedmart.operators.lookup import is_broadcastable
from deedmart.operators.reshape import union_all
from deedmart.operators.sieve import prefilter_duplicates
from deedmart.operators.star import Star
from deedmart.profiling.warehouse import duplicate_keys
from deedmart.schemas import FINGERPRINT, FOREIGN_KEYS

_PASSED_EXPR = """coalesce(
    duplicate_keys = 0 AND orphan_keys = 0 AND duplicate_fingerprints = 0
    AND fact_rows > 0 AND avg_value > 0, false)"""
_MESSAGE_EXPR = "format_string('All checks passed - %d rows, avg value %.0f AED', fact_rows, avg_value)"


class QualityGateError(RuntimeError):
    """The warehouse failed a quality check."""


def build_quality_report(star: Star) -> DataFrame:
    """Return one row with the metrics of the four checks, a ``passed`` flag and a ``message``.

    Dimension keys must be unique, foreign keys non-null and fingerprints unique, and the fact table
    must be non-empty with a positive average value. Only keys and fingerprints are shuffled.
    """
    null_count_expr = " + ".join(f"cast({key} IS NULL AS int)" for key in FOREIGN_KEYS)
    checks_df = union_all(
        [
            duplicate_keys(star).selectExpr("true AS duplicate_key"),
            _find_duplicate_fingerprints(star.fact).selectExpr(
                "true AS duplicate_fingerprint"
            ),
            star.fact.selectExpr(
                f"{null_count_expr} AS null_keys",
                "cast(transaction_value_aed AS double) AS value",
            ),
        ]
    )
    metrics_df = checks_df.selectExpr(
        "count(duplicate_key) AS duplicate_keys",
        "sum(null_keys) AS orphan_keys",
        "count(duplicate_fingerprint) AS duplicate_fingerprints",
        "count(null_keys) AS fact_rows",
        "avg(value) AS avg_value",
    )
    message_expr = f"if({_PASSED_EXPR}, {_MESSAGE_EXPR}, NULL) AS message"
    return metrics_df.selectExpr("*", f"{_PASSED_EXPR} AS passed", message_expr)


def enforce_quality(star: Star) -> Row:
    """Run the checks and return their report, or raise ``QualityGateError`` if one fails."""
    (report,) = build_quality_report(star).collect()
    if not report.passed:
        raise QualityGateError(describe_failure(report))
    return report


def describe_failure(report: Row) -> str:
    """Format the error message for a failed report from ``build_quality_report``."""
    return (
        f"Quality gate failed: {report.duplicate_keys} duplicate dimension keys,"
        f" {report.orphan_keys or 0} orphan keys,"
        f" {report.duplicate_fingerprints} duplicate fingerprints,"
        f" {report.fact_rows} fact rows with average value {report.avg_value}"
    )


def _find_duplicate_fingerprints(fact_df: DataFrame) -> DataFrame:
    """Return the fingerprints that occur more than once, with their counts.

    On large tables, string fingerprints are prefiltered by short hashes to reduce shuffle size.
    """
    fingerprints_df = fact_df.select(FINGERPRINT)
    if fingerprints_df.dtypes == [(FINGERPRINT, "string")] and not is_broadcastable(
        fact_df
    ):
        fingerprints_df = prefilter_duplicates(fingerprints_df, FINGERPRINT)
    return fingerprints_df.groupBy(FINGERPRINT).count().where("count > 1")
