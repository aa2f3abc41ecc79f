"""Exact per-group medians, including for groups far too large for one task.

Spark's ``median`` holds all of a group's values in one task's memory. This module instead tracks a
search range per group that is known to contain the median. A histogram of that range identifies the
bin containing the median, which becomes the next range. Each pass narrows the range by a factor of
about a thousand, and individual values are sorted only once few enough remain.
"""

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.operators.lookup import BY_TASK, skew_aware_join
from deedmart.runtime import materialize

MAX_SORTED_ROWS = 100_000
BINS = 1024

# Use log-scale bins so that an outlier does not push all other values into one bin.
_BIN = f"floor({BINS} * log1p((value - low) / low) / log1p((high - low) / low))"


def exact_medians(
    values_df: DataFrame, max_sorted_rows: int | None = None
) -> DataFrame:
    """Return the ``row_count`` and ``median`` of the positive ``value`` column for each ``key``.

    ``key`` must not be null, but may be a struct with null fields. The median of an even number
    of values is the mean of the two middle ones.
    """
    group_stats_df = values_df.groupBy("key").agg(
        *exprs("count(*) AS row_count", "min(value) AS low", "max(value) AS high")
    )
    # ``below`` counts values below the range; ``open`` counts those in it, or is 0 once converged.
    ranges_df = materialize(
        group_stats_df.selectExpr(
            "*", "0L AS below", "if(low < high, row_count, 0) AS open"
        )
    )
    while not ranges_df.where(f"open > {max_sorted_rows or MAX_SORTED_ROWS}").isEmpty():
        ranges_df = materialize(_narrow(values_df, ranges_df, _BIN))
    converged_df = _narrow(values_df, ranges_df, "value")
    return converged_df.selectExpr("key", "row_count", "(low + high) / 2 AS median")


def _narrow(values_df: DataFrame, ranges_df: DataFrame, bin_expr: str) -> DataFrame:
    """Narrow each unconverged range to the bin containing the group's middle values.

    If those span two bins, they are the maximum of one and the minimum of the next, so the range
    has converged. It also converges when all values in the bin are equal.
    """
    histogram_df = (
        skew_aware_join(values_df, ranges_df.where("open > 0"), ["key"], BY_TASK)
        .where("value BETWEEN low AND high")
        .groupBy(*exprs("key", "row_count", "below", f"{bin_expr} AS bin"))
        .agg(*exprs("count(*) AS size", "min(value) AS least", "max(value) AS most"))
    )
    median_bins_df = histogram_df.selectExpr(
        "*", "below + sum(size) OVER (PARTITION BY key ORDER BY bin) - size AS before"
    ).where("before <= row_count DIV 2 AND before + size >= (row_count + 1) DIV 2")
    narrowed_df = median_bins_df.groupBy("key", "row_count").agg(
        *exprs(
            "if(count(*) = 1, min(least), min(most)) AS low",
            "if(count(*) = 1, max(most), max(least)) AS high",
            "min(before) AS below",
            "if(count(*) = 1 AND min(least) < max(most), sum(size), 0) AS open",
        )
    )
    return narrowed_df.unionByName(ranges_df.where("open = 0"))
