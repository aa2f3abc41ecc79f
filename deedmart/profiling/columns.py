"""Staging column profiles: nulls, blanks, case variants, dependencies and failed conversions.

Most profiles first count the rows per distinct value. Map-side partial aggregation keeps frequent
values from causing skew, and the remaining work is done once per distinct value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from deedmart.functions import exprs
from deedmart.functions.conversions import (
    day_of,
    is_fractional,
    to_number,
    to_timestamp,
)
from deedmart.functions.measures import percentage
from deedmart.functions.text import fold, fold_filled, is_missing, optional_label
from deedmart.operators.reshape import (
    combine_single_rows,
    to_long,
    add_placeholder_rows,
)
from deedmart.schemas import CONVERTED_COLUMNS, DESCRIPTIVE_COLUMNS, EXPORT_COLUMNS

# Functional dependencies that the dimension design relies on, as (determinant, dependent) pairs.
DESIGN_DEPENDENCIES = (
    ("prop_sb_type_en", "prop_type_en"),
    ("procedure_en", "group_en"),
    ("project_en", "area_en"),
    ("project_en", "master_project_en"),
    ("area_en", "nearest_metro_en"),
)

_SPARSE_COLUMNS = {
    "metro": "nearest_metro_en",
    "mall": "nearest_mall_en",
    "landmark": "nearest_landmark_en",
    "master_project": "master_project_en",
}
_OPTIONAL_COLUMNS = {
    "subtype": "prop_sb_type_en",
    "project": "project_en",
    "rooms": "rooms_en",
}
_REQUIRED_COLUMNS = {
    "group": "group_en",
    "procedure": "procedure_en",
    "offplan": "is_offplan_en",
    "freehold": "is_free_hold_en",
    "usage": "usage_en",
    "area": "area_en",
}
_ROOMS_NA = "trim(rooms_en) = 'NA'"


def design_profile(staged: DataFrame) -> DataFrame:
    """Return one row of metrics behind the star schema's drop, default and normalization rules."""
    agg_exprs = ["count(*) AS total_rows"]
    for name, column in _SPARSE_COLUMNS.items():
        agg_exprs.append(f"count({column}) AS {name}_populated")
        agg_exprs.append(
            f"{percentage(f'count(*) - count({column})', 'count(*)')} AS {name}_null_pct"
        )
    for name, column in _OPTIONAL_COLUMNS.items():
        agg_exprs.append(f"count_if({is_missing(column)}) AS {name}_blank")
    agg_exprs.append(f"count_if({_ROOMS_NA}) AS rooms_na")
    for name, column in _REQUIRED_COLUMNS.items():
        agg_exprs.append(f"count(*) - count({column}) AS {name}_nulls")

    duplicate_numbers = staged.groupBy("transaction_number").count().where("count > 1")
    area_variants = case_variants(staged, "area_en")
    project_variants = case_variants(staged, "project_en", optional_label)
    return combine_single_rows(
        staged.selectExpr(*agg_exprs),
        duplicate_numbers.selectExpr("count(*) AS repeated_numbers"),
        area_variants.selectExpr("count(*) AS areas_with_variants"),
        project_variants.selectExpr("count(*) AS projects_with_variants"),
    )


def column_profile(
    staged: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return null, blank, NA and exact distinct counts and the maximum length per text column.

    A column is flagged as ``sparse`` if at least half of its values are null.
    """

    def count_where(condition: str) -> str:
        return f"coalesce(sum(if({condition}, count, 0)), 0)"

    by_value = to_long(staged, {name: name for name in columns}).groupBy(
        "column_name", "value"
    )
    row_count = count_where("true")
    null_count = count_where("value IS NULL")
    blank_count = count_where("trim(value) = ''")
    na_count = count_where(f"{fold('value')} IN ('NA', 'N/A')")
    return (
        add_placeholder_rows(by_value.count(), "column_name", columns)
        .groupBy("column_name")
        .agg(
            *exprs(
                f"{null_count} AS null_count",
                f"{percentage(null_count, row_count)} AS null_pct",
                f"{blank_count} AS blank_count",
                f"{na_count} AS na_count",
                "count(value) AS distinct_values",
                "max(length(value)) AS max_length",
                f"{row_count} > 0 AND 2 * {null_count} >= {row_count} AS sparse",
            )
        )
    )


def rooms_pattern(staged: DataFrame) -> DataFrame:
    """Count blank, ``NA`` and populated room layouts, with subtotals for land and units."""
    pattern = f"""CASE WHEN {is_missing("rooms_en")} THEN 'True Blank'
                       WHEN {_ROOMS_NA} THEN 'Literal NA' ELSE 'Populated' END"""
    return (
        staged.groupBy(expr(f"{pattern} AS rooms_en_pattern"))
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count_if(prop_type_en = 'Land') AS of_which_land",
                "count_if(prop_type_en = 'Unit') AS of_which_unit",
            )
        )
        .orderBy(desc("row_count"))
    )


def case_variants(
    staged: DataFrame, column: str, rule: Callable[[str], str] = fold
) -> DataFrame:
    """Return the values of ``column``, normalized by ``rule``, that have multiple raw spellings."""
    sort_key = "if(spelling IS NULL, NULL, struct(-count, spelling))"
    return (
        staged.groupBy(expr(f"{column} AS spelling"))
        .count()
        .groupBy(expr(f"{rule('spelling')} AS normalized"))
        .agg(
            *exprs(
                "count(spelling) AS casing_variants",
                "sum(count) AS row_count",
                f"min({sort_key}).spelling AS commonest_spelling",
            )
        )
        .where("casing_variants > 1")
    )


def variants_by_column(
    staged: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS
) -> DataFrame:
    """Count distinct raw and normalized values per column, and rows with a minority spelling."""
    values = to_long(staged, {name: name for name in columns}).where(
        "value IS NOT NULL"
    )
    variant_counts = (
        values.groupBy("column_name", "value")
        .count()
        .groupBy(*exprs("column_name", f"{fold('value')} AS folded"))
        .agg(*exprs("count(*) AS spellings", "sum(count) - max(count) AS minority"))
    )
    return (
        add_placeholder_rows(variant_counts, "column_name", columns)
        .groupBy("column_name")
        .agg(
            *exprs(
                "coalesce(sum(spellings), 0) AS raw_values",
                "count(folded) AS folded_values",
                "count_if(spellings > 1) AS values_with_variants",
                "coalesce(sum(minority), 0) AS minority_rows",
            )
        )
    )


def dependencies(
    staged: DataFrame, pairs: Sequence[tuple[str, str]] = DESIGN_DEPENDENCIES
) -> DataFrame:
    """Count functional dependency violations per column pair, on rows where both are populated."""
    pairs_by_name = {
        f"{determinant},{dependent}": (determinant, dependent)
        for determinant, dependent in pairs
    }
    stack_args = ", ".join(
        f"'{name}', {fold_filled(determinant)}, {fold_filled(dependent)}"
        for name, (determinant, dependent) in pairs_by_name.items()
    )
    determinant_counts = (
        staged.selectExpr(
            f"stack({len(pairs_by_name)}, {stack_args}) AS (pair, given, implied)"
        )
        .where("given IS NOT NULL AND implied IS NOT NULL")
        .groupBy("pair", "given", "implied")
        .count()
        .groupBy("pair", "given")
        .agg(*exprs("sum(count) AS row_count", "sum(count) - max(count) AS deviating"))
    )
    return (
        add_placeholder_rows(determinant_counts, "pair", pairs_by_name)
        .groupBy("pair")
        .agg(
            *exprs(
                "split_part(pair, ',', 1) AS determinant",
                "split_part(pair, ',', 2) AS dependent",
                "coalesce(sum(row_count), 0) AS rows_checked",
                "count(given) AS determinant_values",
                "count_if(deviating > 0) AS violating_values",
                "coalesce(sum(deviating), 0) AS violating_rows",
            )
        )
        .drop("pair")
    )


def conversion_audit(staged: DataFrame) -> DataFrame:
    """Count missing, valid, invalid and rounded values per export and typed column."""
    is_date = "column_name = 'instance_date'"
    as_date = to_timestamp("value")
    as_number = to_number("value")
    is_valid = f"if({is_date}, {as_date} IS NOT NULL, {as_number} IS NOT NULL)"
    values = to_long(
        staged, {name: name for name in CONVERTED_COLUMNS}, keep=["export_date"]
    )
    outcome_counts = (
        values.selectExpr(
            "*", f"{is_missing('value')} AS missing", f"{is_valid} AS valid"
        )
        .groupBy(
            *exprs(
                "export_date",
                "column_name",
                "missing",
                "valid",
                f"if(valid AND NOT {is_date}, {is_fractional('value')}, false) AS rounded",
                "if(missing OR valid, NULL, value) AS invalid",
            )
        )
        .count()
    )
    return outcome_counts.groupBy("export_date", "column_name").agg(
        *exprs(
            "sum(if(missing, count, 0)) AS missing_rows",
            "sum(if(valid, count, 0)) AS valid_rows",
            "sum(if(missing OR valid, 0, count)) AS invalid_rows",
            "sum(if(rounded, count, 0)) AS rounded_rows",
            "min(invalid) AS first_invalid",
        )
    )


def lateness(staged: DataFrame) -> DataFrame:
    """Return undated, future-dated and late-arriving row counts and the maximum lag per export.

    A row is late-arriving if it is dated on or before the previous export date.
    """
    day_expr = day_of(to_timestamp("instance_date"))
    daily_counts = staged.groupBy(*exprs("export_date", f"{day_expr} AS day")).count()
    previous_exports = (
        staged.select("export_date")
        .distinct()
        .selectExpr(
            "export_date", "lag(export_date) OVER (ORDER BY export_date) AS previous"
        )
    )
    return (
        daily_counts.join(previous_exports, "export_date")
        .groupBy("export_date")
        .agg(
            *exprs(
                "sum(count) AS row_count",
                "sum(if(day IS NULL, count, 0)) AS undated_rows",
                "sum(if(day > export_date, count, 0)) AS future_rows",
                "sum(if(day <= previous, count, 0)) AS late_rows",
                "count(DISTINCT if(day <= previous, trunc(day, 'month'), NULL)) AS late_months",
                "max(datediff(export_date, day)) AS max_lag_days",
            )
        )
    )
