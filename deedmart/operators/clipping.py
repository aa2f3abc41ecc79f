"""Iterative sigma clipping per group: remove outliers from the mean until convergence.

Each round is fully described by its lower and upper bounds, so rows are never rewritten: each group
only accumulates its per-round bounds. A pass aggregates a group into a bounded number of buckets:
one holding the moments of its core range, and one per distinct value outside it. A single task then
runs clipping rounds on those buckets until a bound falls inside the core, which never happens for
most groups. For the largest groups the core covers all values, so they advance one round per pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.operators.lookup import BY_TASK, skew_aware_join
from deedmart.runtime import cached, materialize

# Groups of up to SMALL_GROUP rows have no core range. Up to LARGE_GROUP, it is the middle 90%.
SMALL_GROUP = 10_000
LARGE_GROUP = 5_000_000
# Prevents floating-point error from clipping a group of identical values.
TOLERANCE = 1e-9

_WITHIN_BOUNDS = "value >= coalesce(low, value) AND value <= coalesce(high, value)"


def find_clipped_rows(df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return the clipped rows, with ``removed_in_round`` (1-based) and ``too_high`` added.

    ``df`` needs a non-null bigint group ``key`` and a finite double ``value``. Each round removes
    all values more than ``sigmas`` population standard deviations from their group's mean.
    """
    if sigmas < 1:
        raise ValueError(
            "Below one standard deviation a round could remove a whole group."
        )
    with cached(df.select("key", "value")) as values_df:
        state_df = materialize(_init_group_state(values_df))
        while not state_df.where("NOT settled").isEmpty():
            state_df = materialize(_run_clipping_pass(values_df, state_df, sigmas))

    out_of_bounds_expr = (
        "zip_with(lows, highs, (bottom, top) -> value < bottom OR value > top)"
    )
    return (
        _with_bounds(df, state_df)
        .where(f"NOT ({_WITHIN_BOUNDS})")
        .selectExpr(
            "*",
            f"cast(array_position({out_of_bounds_expr}, true) AS int) AS removed_in_round",
        )
        .selectExpr(
            *df.columns,
            "removed_in_round",
            "value > highs[removed_in_round - 1] AS too_high",
        )
    )


def _init_group_state(values_df: DataFrame) -> DataFrame:
    core_range_expr = f"""CASE WHEN count(*) > {LARGE_GROUP} THEN array(min(value), max(value))
        WHEN count(*) > {SMALL_GROUP} THEN percentile_approx(value, array(0.05, 0.95), 200) END"""
    empty_bounds = "cast(array() AS array<double>)"
    return (
        values_df.groupBy("key")
        .agg(*exprs(f"{core_range_expr} AS core"))
        .selectExpr(
            "*",
            f"{empty_bounds} AS lows",
            f"{empty_bounds} AS highs",
            "false AS settled",
        )
    )


def _with_bounds(df: DataFrame, state_df: DataFrame) -> DataFrame:
    bounds_df = state_df.selectExpr(
        "*", "array_max(lows) AS low", "array_min(highs) AS high"
    )
    return skew_aware_join(df, bounds_df, ["key"], BY_TASK)


def _run_clipping_pass(
    values_df: DataFrame, state_df: DataFrame, sigmas: float
) -> DataFrame:
    """Run one pass over the values, advancing each unconverged group by at least one round."""

    def clip_group(buckets: pa.Table) -> pa.Table:
        stat_columns = ("weight", "mean", "variance", "least", "most")
        remaining_stats = np.array([buckets[name].to_numpy() for name in stat_columns])
        lower_bounds, upper_bounds = [], []
        while True:
            weights, means, variances, min_values, max_values = remaining_stats
            mean = np.average(means, weights=weights)
            stddev = np.sqrt(
                np.average(variances + (means - mean) ** 2, weights=weights)
            )
            lower = mean - (sigmas * stddev + TOLERANCE)
            upper = mean + (sigmas * stddev + TOLERANCE)
            in_bounds = (min_values >= lower) & (max_values <= upper)
            if in_bounds.all():
                break
            lower_bounds.append(lower)
            upper_bounds.append(upper)
            if (min_values < max_values)[~in_bounds].any():
                break  # Moments cannot be split; the next pass recomputes them within the bounds.
            remaining_stats = remaining_stats[:, in_bounds]
        bounds_type = pa.list_(pa.float64())
        return pa.table(
            {
                "key": buckets["key"][:1],
                "new_lows": pa.array([lower_bounds], bounds_type),
                "new_highs": pa.array([upper_bounds], bounds_type),
                "finished": [bool(in_bounds.all())],
            }
        )

    buckets_df = (
        _with_bounds(values_df, state_df.where("NOT settled"))
        .where(_WITHIN_BOUNDS)
        .groupBy(
            *exprs("key", "if(value BETWEEN core[0] AND core[1], NULL, value) AS part")
        )
        .agg(
            *exprs(
                "count(*) AS weight",
                "avg(value) AS mean",
                "var_pop(value) AS variance",
                "min(value) AS least",
                "max(value) AS most",
            )
        )
    )
    new_bounds_df = buckets_df.groupBy("key").applyInArrow(
        clip_group,
        "key bigint, new_lows array<double>, new_highs array<double>, finished boolean",
    )
    return state_df.join(new_bounds_df, "key", "left").selectExpr(
        "key",
        "core",
        "coalesce(concat(lows, new_lows), lows) AS lows",
        "coalesce(concat(highs, new_highs), highs) AS highs",
        "coalesce(finished, true) AS settled",
    )
