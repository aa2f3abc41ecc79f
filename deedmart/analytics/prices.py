"""Sale price statistics per area: medians, quantiles and outlier detection."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.keys import surrogate_key
from deedmart.functions.measures import LINE_ITEMS, per_sqft
from deedmart.operators.clipping import find_clipped_rows
from deedmart.operators.median import exact_medians
from deedmart.operators.star import Star

MARKET_COLUMNS = ("area_name", "property_type")
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def get_priced_sales(star: Star, attributes: Iterable[str] = ()) -> DataFrame:
    """Return sales with a positive value and area, the input to all price statistics.

    Adds ``price`` (per square foot) and ``log_price`` (log of the value per square metre).
    """
    value_expr = "cast(transaction_value_aed AS double)"
    area_expr = "cast(actual_area_sqm AS double)"
    priced_star = star.where("transaction_value_aed > 0 AND actual_area_sqm > 0")
    return priced_star.rows(attributes, {"transaction_group": ["SALES"]}).selectExpr(
        "*",
        f"{per_sqft(value_expr, area_expr)} AS price",
        f"ln({value_expr} / {area_expr}) AS log_price",
    )


def compute_quarterly_growth(star: Star) -> DataFrame:
    """Compute the exact median price and its year-over-year growth per area and quarter."""
    sales_df = get_priced_sales(
        star.where("transaction_date IS NOT NULL"), ["area_name", "quarter"]
    )
    medians_df = exact_medians(
        sales_df.selectExpr("struct(area_name, quarter) AS key", "price AS value")
    )
    prior_year_median = """max(median_price) OVER (
        PARTITION BY area_name, month(quarter) ORDER BY year(quarter)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    quarterly_df = medians_df.selectExpr(
        "key.*", "row_count AS line_items", "median AS median_price"
    )
    return quarterly_df.selectExpr(
        "*", f"median_price / {prior_year_median} - 1 AS yearly_growth"
    )


def approx_quantiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate price quantiles per area and property type using bounded-size sketches."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_expr = (
        f"percentile_approx(price, array({fractions}), {QUANTILE_ACCURACY})"
    )
    agg_exprs = (
        f"{quantiles_expr}[{i}] AS p{percentile}"
        for i, percentile in enumerate(percentiles)
    )
    return (
        get_priced_sales(star, MARKET_COLUMNS)
        .groupBy(*MARKET_COLUMNS)
        .agg(*exprs(LINE_ITEMS, *agg_exprs))
    )


def find_outliers(star: Star, sigmas: float = 3.0) -> DataFrame:
    """Return sales whose price is an outlier for their area and property type.

    Uses iterative sigma clipping on log prices, because a value that is off by a factor of 100
    inflates the standard deviation enough to mask one that is off by 10.
    """
    sales_df = get_priced_sales(star, MARKET_COLUMNS).selectExpr(
        "fact_id",
        *MARKET_COLUMNS,
        "price AS price_per_sqft",
        f"{surrogate_key(MARKET_COLUMNS)} AS key",
        "log_price AS value",
    )
    return find_clipped_rows(sales_df, sigmas).drop("key", "value")
