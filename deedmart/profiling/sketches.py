"""Single-pass approximate profiles with bounded error that shuffle small sketches, not values.

Sketches are merged in two stages, first per group of input tasks. A scan of a million tasks would
otherwise send a million sketches to a single reducer.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.text import fold_filled
from deedmart.operators.reshape import aggregate_per_column, add_placeholder_rows
from deedmart.schemas import EXPORT_COLUMNS

KEY_LIKE_COLUMNS = ("transaction_number", "area_en", "parking", "project_en")
# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
TASKS_PER_MERGE = 512


def approx_cardinality(
    staged: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Count populated rows per column and estimate distinct normalized values with HyperLogLog."""

    def build_agg_exprs(column: str) -> list[str]:
        sketch = f"hll_sketch_agg({column}, {HLL_PRECISION})"
        return [f"count({column}) AS filled", f"{sketch} AS sketch"]

    sketches = aggregate_per_column(
        _normalize_columns(staged, columns), columns, build_agg_exprs, by=["tasks"]
    )
    return (
        add_placeholder_rows(sketches, "column_name", columns)
        .groupBy("column_name")
        .agg(
            *exprs(
                "coalesce(sum(filled), 0) AS filled_rows",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct",
            )
        )
    )


def frequent_values(
    staged: DataFrame, columns: Sequence[str] = KEY_LIKE_COLUMNS, share: float = 0.002
) -> DataFrame:
    """Return normalized values that occur in at least ``share`` of rows, with estimated counts.

    There are no false negatives, no value below ``share / 2`` is returned, and the count error is
    under ``share / 4`` of the rows: a frequent-items sketch with ``n`` counters has an error of at
    most ``3.5 / n`` of the rows, and the threshold is ``0.75 * share``.
    """
    num_counters = math.ceil(16 / share)

    def build_agg_exprs(column: str) -> list[str]:
        return [
            "count(*) AS row_count",
            f"approx_top_k_accumulate({column}, {num_counters}) AS sketch",
        ]

    sketches = aggregate_per_column(
        _normalize_columns(staged, columns), columns, build_agg_exprs, by=["tasks"]
    )
    merged = sketches.groupBy("column_name").agg(
        *exprs(
            "sum(row_count) AS row_count",
            f"approx_top_k_combine(sketch, {num_counters}) AS sketch",
        )
    )
    return (
        merged.selectExpr(
            "column_name",
            "row_count",
            f"inline(approx_top_k_estimate(sketch, {num_counters}))",
        )
        .where(f"item IS NOT NULL AND count >= {0.75 * share}D * row_count")
        .selectExpr("column_name", "item AS value", "count AS approx_rows")
    )


def _normalize_columns(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    return staged.selectExpr(
        f"spark_partition_id() DIV {TASKS_PER_MERGE} AS tasks",
        *(f"{fold_filled(column)} AS {column}" for column in columns),
    )
