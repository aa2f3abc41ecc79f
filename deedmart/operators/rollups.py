"""Exact KPIs at multiple grouping levels, without replicating every fact row per level.

Distinct transaction counts are not additive, because a transaction can have line items in several
cells (finest-grain groups). Most transactions fall in a single cell, though, and those are additive.
They are pre-aggregated to a count per cell, and only multi-cell transactions keep individual rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedmart.functions import exprs, measures
from deedmart.operators.reshape import union_all
from deedmart.schemas import PROJECT

# The four KPI expressions, valid over any grouping of the output of ``aggregate_by_cell``.
ROLLED_UP_KPIS = (
    "coalesce(sum(line_items), 0) AS line_items",
    "coalesce(sum(sole_deals), 0) + count(DISTINCT shared_deal) AS transactions",
    "sum(total_value) AS total_value",
    f"{measures.per_sqft('sum(priced_value)', 'sum(priced_area)')} AS price_per_sqft",
)


def aggregate_by_cell(fact_df: DataFrame, cell_columns: Sequence[str]) -> DataFrame:
    """Pre-aggregate facts by ``cell_columns`` so that ``ROLLED_UP_KPIS`` gives exact results.

    Each transaction's cells are collected into a set, so ``cell_columns`` must have low
    cardinality: calendar periods or members of the fixed-size dimensions, not projects.
    """
    if not PROJECT.columns.keys().isdisjoint(cell_columns):
        raise ValueError(
            "There are too many projects to roll up by; group by them directly."
        )
    totals_df = fact_df.groupBy(*cell_columns).agg(
        *exprs(
            measures.LINE_ITEMS,
            measures.TOTAL_VALUE,
            f"sum({measures.PRICED_VALUE}) AS priced_value",
            f"sum({measures.PRICED_AREA}) AS priced_area",
        )
    )
    transactions_df = (
        fact_df.where("transaction_number IS NOT NULL")
        .groupBy("transaction_number")
        .agg(*exprs(f"collect_set(struct({', '.join(cell_columns)})) AS cells"))
        .selectExpr(
            "if(size(cells) > 1, transaction_number, NULL) AS shared_deal", "cells"
        )
        .selectExpr("shared_deal", "inline(cells)")
        .groupBy(*cell_columns, "shared_deal")
        .agg(*exprs("count_if(shared_deal IS NULL) AS sole_deals"))
    )
    return union_all([totals_df, transactions_df])
