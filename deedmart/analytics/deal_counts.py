"""Approximate distinct transaction counts at any rollup level, from per-area monthly sketches."""

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.measures import LINE_ITEMS
from deedmart.operators.star import Star
from deedmart.profiling.sketches import HLL_PRECISION


def build_deal_sketches(star: Star) -> DataFrame:
    """Count line items and build a HyperLogLog sketch of transaction numbers per area and month."""
    # Hash first: the sketch ignores empty strings, which are valid transaction numbers.
    hash_expr = "if(transaction_number IS NULL, NULL, xxhash64(transaction_number))"
    dated_df = star.where("transaction_date IS NOT NULL").rows(["area_name", "month"])
    return dated_df.groupBy("area_name", "month").agg(
        *exprs(LINE_ITEMS, f"hll_sketch_agg({hash_expr}, {HLL_PRECISION}) AS deals")
    )


def roll_up_deals(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct transactions per area and year, per area, per year and in total."""
    level_expr = (
        "array('area_year', 'area', 'year', 'total')[cast(grouping_id() AS int)]"
    )
    return (
        sketches_df.selectExpr("*", "year(month) AS year")
        .cube("area_name", "year")
        .agg(
            *exprs(
                f"{level_expr} AS level",
                "sum(line_items) AS line_items",
                "hll_sketch_estimate(hll_union_agg(deals)) AS approx_transactions",
            )
        )
        .selectExpr("level", "* EXCEPT (level)")
    )
