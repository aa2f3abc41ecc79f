"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(dfs)
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in unioned_df.columns)
    )


def to_long(
    df: DataFrame, value_exprs: Mapping[str, str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot each row into one (``column_name``, ``value``) row per entry of ``value_exprs``."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in value_exprs.items())
    return df.selectExpr(
        *keep, f"stack({len(value_exprs)}, {stack_args}) AS (column_name, value)"
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    get_agg_exprs: Callable[[str], Iterable[str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``get_agg_exprs(column)``, returning one row per ``by`` group and ``column_name``.

    All columns are aggregated in a single pass, and only the result is unpivoted.
    """
    struct_exprs = (
        f"struct('{name}' AS column_name, {', '.join(get_agg_exprs(name))})"
        for name in columns
    )
    wide_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(struct_exprs)}) AS figures")
    )
    return wide_df.selectExpr(*by, "inline(figures)")


def add_placeholder_rows(
    df: DataFrame, column: str, values: Iterable[str]
) -> DataFrame:
    """Add an otherwise null row per value, so that grouping by ``column`` reports all of them."""
    values_sql = ", ".join(f"('{value}')" for value in values)
    return union_all(
        [df, df.sparkSession.sql(f"VALUES {values_sql} AS listed({column})")]
    )


def add_missing_text_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Add any of ``column_names`` missing from ``df`` as null string columns."""
    existing_columns = df.columns
    missing_exprs = [
        f"cast(NULL AS string) AS {name}"
        for name in column_names
        if name not in existing_columns
    ]
    return df.selectExpr("*", *missing_exprs) if missing_exprs else df
