"""A like-for-like monthly price index: log price = group effect + month effect, by least squares.

A group is one property type within one project, and there can be billions. Group fixed effects are
eliminated in closed form, leaving one normal equation per month. Groups contribute independently,
so tasks compute partial sums and only the month-by-month system is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedmart.analytics.prices import get_priced_sales
from deedmart.functions import exprs
from deedmart.functions.text import NOT_SPECIFIED
from deedmart.operators.star import Star
from deedmart.runtime import create_literal_df

_INDEX_SCHEMA = {"month": "date", "line_items": "bigint", "price_index": "double"}


def compute_monthly_index(star: Star) -> DataFrame:
    """Compute the sale count and price index for each month with sales (earliest month = 100).

    The index is null for months not transitively connected to the earliest by shared groups.
    """
    group_cols = ("project_name", "property_type")
    sales_df = get_priced_sales(
        star.where("transaction_date IS NOT NULL"), [*group_cols, "month"]
    )
    histories_df = (
        sales_df.where(f"project_name != '{NOT_SPECIFIED}'")
        .groupBy(*group_cols, "month")
        .agg(*exprs("count(*) AS sales", "sum(log_price) AS total"))
        .groupBy(*group_cols)
        .agg(*exprs("collect_list(struct(month, sales, total)) AS months"))
        .select("months")
    )
    equations = _build_normal_equations(histories_df).toArrow()
    return create_literal_df(
        star.fact.sparkSession, _solve_price_index(equations), _INDEX_SCHEMA
    )


def _build_normal_equations(histories_df: DataFrame) -> DataFrame:
    """Sum the normal equation terms over groups. Each history has at most one entry per month.

    ``overlap`` is the weight that shared groups give to the pair ``month``, ``other``. On the
    diagonal, ``sales`` counts the month's sales and ``excess`` sums their group-demeaned log prices.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["months"].flatten()
            group_idx = np.repeat(
                np.arange(len(batch)), batch["months"].value_lengths()
            )
            entry_months = entries.field("month").to_numpy(zero_copy_only=False)
            months, month_idx = np.unique(entry_months, return_inverse=True)
            counts = entries.field("sales").to_numpy()
            totals = entries.field("total").to_numpy()

            sales = np.zeros((len(batch), len(months)))
            sales[group_idx, month_idx] = counts
            shares = sales / sales.sum(axis=1, keepdims=True)
            overlap = sales.T @ shares
            demeaned_sums = (
                np.bincount(month_idx, totals) - np.bincount(group_idx, totals) @ shares
            )

            row_idx, col_idx = np.nonzero(overlap)
            yield pa.record_batch(
                {
                    "month": months[row_idx],
                    "other": months[col_idx],
                    "overlap": overlap[row_idx, col_idx],
                    "sales": sales.sum(axis=0)[row_idx] * (row_idx == col_idx),
                    "excess": demeaned_sums[row_idx] * (row_idx == col_idx),
                }
            )

    schema = "month date, other date, overlap double, sales double, excess double"
    sum_exprs = (f"sum({name}) AS {name}" for name in ("overlap", "sales", "excess"))
    return (
        histories_df.mapInArrow(compute_partial_sums, schema)
        .groupBy("month", "other")
        .agg(*exprs(*sum_exprs))
    )


def _solve_price_index(equations: pa.Table) -> list[dict]:
    """Solve the normal equations with the earliest month's effect fixed at 0; return index rows."""
    if equations.num_rows == 0:
        return []
    months, row_idx = np.unique(equations["month"].to_numpy(), return_inverse=True)
    col_idx = np.searchsorted(months, equations["other"].to_numpy())
    overlap = np.zeros((len(months), len(months)))
    overlap[row_idx, col_idx] = equations["overlap"].to_numpy()
    sales = np.bincount(row_idx, equations["sales"].to_numpy())
    demeaned_sums = np.bincount(row_idx, equations["excess"].to_numpy())

    non_base_idx = _find_reachable_months(overlap)[1:]
    effects = np.linalg.solve(
        (np.diag(sales) - overlap)[np.ix_(non_base_idx, non_base_idx)],
        demeaned_sums[non_base_idx],
    )
    price_index = {0: 100.0, **dict(zip(non_base_idx, 100 * np.exp(effects)))}
    return [
        {
            "month": str(month),
            "line_items": round(sales[i]),
            "price_index": price_index.get(i),
        }
        for i, month in enumerate(months)
    ]


def _find_reachable_months(overlap: np.ndarray) -> np.ndarray:
    """Return the indices of all months in the first month's connected component."""
    reachable = np.array([0])
    while len(expanded := np.flatnonzero(overlap[reachable].any(axis=0))) > len(
        reachable
    ):
        reachable = expanded
    return reachable
