"""KPIs of the semantic model, grouped by any attributes and filtered by any slicers.

Distinct transactions are counted in two stages, first by group and transaction number. This spreads
a skewed area across all tasks and partially aggregates a skewed transaction before the shuffle.
Window functions run only on aggregated rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, stack, when

from deedmart.functions import exprs, measures
from deedmart.functions.measures import KPIS, ratio
from deedmart.functions.text import NOT_CAPTURED, NOT_SPECIFIED
from deedmart.operators.rollups import ROLLED_UP_KPIS, aggregate_by_cell
from deedmart.operators.star import Slicers, Star, is_chosen

# Maps each column of the price matrix to its room type.
ROOM_COLUMNS = {
    "studio": "STUDIO",
    "one_br": "1 B/R",
    "two_br": "2 B/R",
    "three_br": "3 B/R",
    "not_captured": NOT_CAPTURED,
}


def kpis(
    star: Star, by: Sequence[str] = (), slicers: Slicers | None = None
) -> DataFrame:
    """Compute line items, transactions, total value and price per square foot, grouped on ``by``."""
    return star.rows(by, slicers).groupBy(*by).agg(*exprs(*KPIS))


def compute_headline_kpis(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Return one row with the KPIs, the average value and the date range."""
    return star.rows(slicers=slicers).selectExpr(
        *KPIS,
        f"{ratio('sum(transaction_value_aed)', 'count(transaction_value_aed)')} AS avg_value",
        "min(transaction_date) AS first_date",
        "max(transaction_date) AS last_date",
    )


def rank_areas(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Compute each area's KPIs, share of total value and rank by value."""
    rank_expr = "rank() OVER (ORDER BY total_value DESC NULLS LAST)"
    return kpis(star, ["area_name"], slicers).selectExpr(
        "*",
        f"{ratio('total_value', 'sum(total_value) OVER ()')} AS value_share",
        f"if(total_value IS NULL, NULL, {rank_expr}) AS value_rank",
    )


def compute_monthly_trend(star: Star, slicers: Slicers | None = None) -> DataFrame:
    """Compute monthly KPIs with month-over-month change and year-to-date totals."""
    dated_df = star.where("transaction_date IS NOT NULL").rows(["month"], slicers)
    first_month = (
        "min(month) OVER (PARTITION BY year(month), shared_deal) AS first_month"
    )
    new_transactions = "coalesce(sum(sole_deals), 0) + count(if(month = first_month, shared_deal, NULL))"
    monthly_df = (
        aggregate_by_cell(dated_df, ["month"])
        .selectExpr("*", first_month)
        .groupBy("month")
        .agg(*exprs(*ROLLED_UP_KPIS, f"{new_transactions} AS new_this_year"))
    )
    previous_month_value = """max(total_value) OVER (
        ORDER BY 12 * year(month) + month(month) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    ytd_window = "OVER (PARTITION BY year(month) ORDER BY month)"
    return monthly_df.selectExpr(
        "* EXCEPT (new_this_year)",
        f"{ratio('total_value', previous_month_value)} - 1 AS value_change",
        f"sum(total_value) {ytd_window} AS ytd_value",
        f"sum(new_this_year) {ytd_window} AS ytd_transactions",
    )


def compute_hierarchy_rollup(
    star: Star, levels: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Roll up KPIs over a low-cardinality hierarchy; ``level`` counts a row's grouped attributes."""
    level_expr = f"{len(levels)} - bit_count(grouping_id()) AS level"
    cells_df = aggregate_by_cell(star.rows(levels, slicers), levels)
    totals_df = cells_df.rollup(*levels).agg(*exprs(*ROLLED_UP_KPIS, level_expr))
    return totals_df.selectExpr("level", "* EXCEPT (level)")


def compute_slicer_cube(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Compute KPIs for every grouping set of the given low-cardinality attributes.

    ``open_slicers`` is a bitmask of the ungrouped attributes, with the first as the highest bit.
    """
    cells_df = aggregate_by_cell(star.rows(attributes), attributes)
    totals_df = cells_df.cube(*attributes).agg(
        *exprs(*ROLLED_UP_KPIS, "cast(grouping_id() AS int) AS open_slicers")
    )
    return totals_df.selectExpr("open_slicers", "* EXCEPT (open_slicers)")


def compute_rooms_matrix(
    star: Star, columns: Mapping[str, str] = ROOM_COLUMNS
) -> DataFrame:
    """Pivot each area's price per square foot by room type; unlisted types go in ``other_rooms``."""
    cells_df = (
        star.rows(["area_name", "room_type"])
        .groupBy("area_name", "room_type")
        .agg(
            *exprs(
                measures.LINE_ITEMS,
                f"sum({measures.PRICED_VALUE}) AS value",
                f"sum({measures.PRICED_AREA}) * {measures.SQFT_PER_SQM} AS sqft",
            )
        )
    )
    conditions = {
        name: is_chosen("room_type", [room_type]) for name, room_type in columns.items()
    }
    conditions["other_rooms"] = ~is_chosen("room_type", columns.values()).eqNullSafe(
        True
    )
    value, sqft = exprs("value", "sqft")
    price_columns = (
        (F.sum(when(condition, value)) / F.sum(when(condition, sqft))).alias(name)
        for name, condition in conditions.items()
    )
    return cells_df.groupBy("area_name").agg(
        expr("sum(line_items) AS line_items"), *price_columns
    )


def top_projects(
    star: Star, per_area: int = 5, slicers: Slicers | None = None
) -> DataFrame:
    """Return the top named projects by value in each area. Each task keeps only its local top N."""
    projects_df = kpis(star, ["area_name", "project_name"], slicers).where(
        f"area_name IS NOT NULL AND project_name != '{NOT_SPECIFIED}'"
    )
    window_spec = (
        "PARTITION BY area_name ORDER BY total_value DESC NULLS LAST, project_name"
    )
    return projects_df.selectExpr(
        "area_name",
        f"row_number() OVER ({window_spec}) AS project_rank",
        "* EXCEPT (area_name)",
    ).where(f"project_rank <= {per_area:d}")


def get_slicer_options(star: Star, slicers: Slicers) -> DataFrame:
    """Return each slicer's available values, cross-filtered by the other slicers.

    The fact table is scanned once and aggregated by all slicer columns; every slicer reuses that.
    """
    cells_df = (
        star.rows(slicers)
        .groupBy(*slicers)
        .agg(*exprs(measures.LINE_ITEMS, measures.TOTAL_VALUE))
    )
    predicates = {
        name: is_chosen(name, values) for name, values in slicers.items() if values
    }
    stack_args = []
    for name in slicers:
        cross_filter = reduce(
            and_,
            (predicates[other] for other in predicates if other != name),
            lit(True),
        )
        label = expr(f"cast({name} AS string)")
        stack_args += [lit(name), label, predicates.get(name, lit(False)), cross_filter]
    options = stack(lit(len(slicers)), *stack_args).alias(
        "slicer", "label", "chosen", "available"
    )
    return (
        cells_df.select("line_items", "total_value", options)
        .where("available")
        .groupBy("slicer", "label")
        .agg(
            *exprs(
                "sum(line_items) AS line_items",
                "sum(total_value) AS total_value",
                "bool_or(chosen IS TRUE) AS chosen",
            )
        )
    )
