"""Estimate sale values as a benchmark for reported values.

The log price per square metre is modelled as a time trend plus effects for the kind of property,
the area and the project. Effects are fitted in that order, each as the mean remaining residual,
shrunk towards zero. They are stored as DataFrames and applied with joins, so the number of
projects is not limited by a single machine's memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from deedmart.analytics.prices import get_priced_sales
from deedmart.functions import exprs
from deedmart.functions.conversions import day_of
from deedmart.operators.lookup import lookup
from deedmart.operators.star import Star
from deedmart.runtime import materialize

FACTORS = (("property_type_id", "is_offplan"), ("area_id",), ("project_id",))
# Pseudo-count of zero-residual sales per effect, which regularises projects with few sales.
PRIOR_SALES = 2
# Clip residuals from the trend to this magnitude to limit the influence of data entry errors.
MAX_LOG_RESIDUAL = 1.5
# The trend is flat beyond this many years from the as-of date, since some dates are decades off.
TREND_YEARS = 5
# Floating-point sums vary slightly with task order; rounding makes the model reproducible.
DECIMALS = 6


@dataclass(frozen=True)
class ValueModel:
    """A fitted model: a SQL ``trend`` for log price by date and one ``effects`` table per factor."""

    trend: str
    effects: tuple[DataFrame, ...]

    def predict(self, sales_df: DataFrame) -> DataFrame:
        """Add ``predicted_value`` to the sales. Null or unseen factor levels have zero effect."""
        fitted_df = sales_df.selectExpr("*", f"{self.trend} AS fitted")
        for factor, effect_df in zip(FACTORS, self.effects):
            fitted_df = _add_effect(fitted_df, factor, effect_df, spread_by="fact_id")
        prediction_expr = (
            "exp(fitted) * cast(actual_area_sqm AS double) AS predicted_value"
        )
        return fitted_df.selectExpr("* EXCEPT (fitted)", prediction_expr)


def fit_value_model(sales_df: DataFrame, as_of: date) -> ValueModel | None:
    """Fit a model on ``get_priced_sales`` output with ``is_offplan``; return None if it is empty."""
    years_expr = (
        f"datediff({day_of('transaction_date')}, DATE '{as_of.isoformat()}') / 365.25D"
    )
    years_expr = f"greatest(least({years_expr}, {TREND_YEARS}), -{TREND_YEARS})"
    # The added variance regularises the slope, so a few weeks of sales cannot imply a steep trend.
    ((slope, mean_years, mean_log_price),) = sales_df.selectExpr(
        f"covar_pop({years_expr}, log_price) / (var_pop({years_expr}) + 0.01D)",
        f"avg({years_expr})",
        "avg(log_price)",
    ).collect()
    if mean_log_price is None:
        return None
    intercept = mean_log_price - slope * mean_years
    trend_expr = f"({intercept:.{DECIMALS}f}D + {slope:.{DECIMALS}f}D * {years_expr})"

    residual_expr = f"greatest(least(log_price - {trend_expr}, {MAX_LOG_RESIDUAL}), -{MAX_LOG_RESIDUAL})"
    factor_cols = [name for factor in FACTORS for name in factor]
    residuals_df = materialize(
        sales_df.groupBy(*factor_cols).agg(
            *exprs(
                "count(*) AS sales", f"avg({residual_expr}) AS residual", "0D AS fitted"
            )
        )
    )
    shrunken_mean = f"sum(sales * (residual - fitted)) / (sum(sales) + {PRIOR_SALES})"
    effect_expr = f"round({shrunken_mean}, {DECIMALS}) AS effect"
    effects = []
    for factor in FACTORS:
        effects.append(
            materialize(residuals_df.groupBy(*factor).agg(*exprs(effect_expr)))
        )
        if factor != FACTORS[-1]:
            residuals_df = _add_effect(
                residuals_df, factor, effects[-1], spread_by="project_id"
            )
    return ValueModel(trend_expr, tuple(effects))


def estimate_values(star: Star, since: date) -> DataFrame:
    """Train on sales before ``since`` and return actual and predicted values from that date on."""
    cutoff = f"TIMESTAMP_NTZ '{since.isoformat()}'"
    train_df = get_priced_sales(
        star.where(f"transaction_date < {cutoff}"), ["is_offplan"]
    )
    holdout_df = get_priced_sales(
        star.where(f"transaction_date >= {cutoff}"), ["is_offplan"]
    )
    if model := fit_value_model(train_df, since):
        predictions_df = model.predict(holdout_df)
    else:
        predictions_df = holdout_df.limit(0).selectExpr(
            "*", "cast(NULL AS double) AS predicted_value"
        )
    actual_expr = "transaction_value_aed AS actual_value"
    return predictions_df.selectExpr("fact_id", actual_expr, "predicted_value")


def _add_effect(
    df: DataFrame, join_keys: Sequence[str], effect_df: DataFrame, spread_by: str
) -> DataFrame:
    return lookup(df, effect_df, join_keys, ["effect"], spread_by).selectExpr(
        "* EXCEPT (fitted, effect)", "fitted + coalesce(effect, 0) AS fitted"
    )
