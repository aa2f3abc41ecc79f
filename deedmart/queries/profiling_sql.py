"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``queries.profiling``."""

from deedmart.queries import common_sql as sql
from deedmart.queries.common_sql import (
    EXPORT_COLUMNS,
    ITEM_KEY,
    TRACKED_COLUMNS,
    fold,
    missing,
)


def _case_variants(column: str, normalized_expr: str, alias: str) -> str:
    return f"""
    SELECT {normalized_expr} AS {alias}, count({column}) AS casing_variants, sum(n)::BIGINT AS row_count,
           any_value({column} ORDER BY n DESC, {column}) AS commonest_spelling
    FROM (SELECT {column}, count(*) AS n FROM transactions_staging GROUP BY 1)
    GROUP BY 1 HAVING casing_variants > 1"""


CASE_VARIANTS_AREA = _case_variants("area_en", fold("area_en"), "normalized_area")
CASE_VARIANTS_PROJECT = _case_variants(
    "project_en", sql.label("project_en", "NOT SPECIFIED"), "normalized_project"
)


def _nulls(column: str) -> str:
    return f"count(*) FILTER ({column} IS NULL)"


def _sparsity(prefix: str, column: str) -> str:
    null_pct = sql.percent(_nulls(column), "count(*)")
    return f"count({column}) AS {prefix}_populated, {null_pct} AS {prefix}_null_pct"


REPEATED_TRANSACTION_NUMBERS = f"""
SELECT transaction_number, count(*) AS row_count, count(DISTINCT export_date) AS exports,
       count(DISTINCT {ITEM_KEY}) AS line_items
FROM transactions_staging GROUP BY 1 HAVING row_count > 1"""

PROFILE_STAGING = f"""
SELECT count(*) AS total_rows,
       {_sparsity("metro", "nearest_metro_en")},
       {_sparsity("mall", "nearest_mall_en")},
       {_sparsity("landmark", "nearest_landmark_en")},
       {_sparsity("master_project", "master_project_en")},
       count(*) FILTER ({missing("prop_sb_type_en")}) AS subtype_blank,
       count(*) FILTER ({missing("project_en")}) AS project_blank,
       count(*) FILTER ({missing("rooms_en")}) AS rooms_blank,
       count(*) FILTER (trim(rooms_en, ' ') = 'NA') AS rooms_na,
       {_nulls("group_en")} AS group_nulls, {_nulls("procedure_en")} AS procedure_nulls,
       {_nulls("is_offplan_en")} AS offplan_nulls, {_nulls("is_free_hold_en")} AS freehold_nulls,
       {_nulls("usage_en")} AS usage_nulls, {_nulls("area_en")} AS area_nulls,
       (SELECT count(*) FROM ({REPEATED_TRANSACTION_NUMBERS})) AS repeated_numbers,
       (SELECT count(*) FROM ({CASE_VARIANTS_AREA})) AS areas_with_variants,
       (SELECT count(*) FROM ({CASE_VARIANTS_PROJECT})) AS projects_with_variants
FROM transactions_staging"""

COLUMN_PROFILE = sql.union_all(
    f"""SELECT '{name}' AS column_name, {_nulls(name)} AS null_count,
               {sql.percent("null_count", "count(*)")} AS null_pct,
               count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
               count(*) FILTER ({fold(name)} IN ('NA', 'N/A')) AS na_count,
               count(DISTINCT {name}) AS distinct_values, max(length({name}))::INT AS max_length,
               count(*) > 0 AND null_count >= count({name}) AS sparse
        FROM transactions_staging""" for name in EXPORT_COLUMNS
)

ROOMS_PATTERN = """
SELECT CASE trim(coalesce(rooms_en, ''), ' ')
           WHEN '' THEN 'True Blank' WHEN 'NA' THEN 'Literal NA' ELSE 'Populated'
       END AS rooms_en_pattern,
       count(*) AS row_count, count(*) FILTER (prop_type_en = 'Land') AS of_which_land,
       count(*) FILTER (prop_type_en = 'Unit') AS of_which_unit
FROM transactions_staging GROUP BY 1"""

CASE_VARIANTS_BY_COLUMN = sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS raw_values,
               count(*) FILTER (place = 1) AS folded_values,
               count(*) FILTER (place = 2) AS values_with_variants,
               coalesce(sum(n) FILTER (place > 1), 0)::BIGINT AS minority_rows
        FROM (SELECT count(*) AS n,
                     row_number() OVER (PARTITION BY {fold(name)} ORDER BY count(*) DESC) AS place
              FROM transactions_staging WHERE {name} IS NOT NULL GROUP BY {name})"""
    for name in EXPORT_COLUMNS[2:]
    if name not in sql.NUMERIC_COLUMNS
)

COLUMN_DEPENDENCIES = sql.union_all(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
               coalesce(sum(n), 0)::BIGINT AS rows_checked,
               count(*) FILTER (place = 1) AS determinant_values,
               count(*) FILTER (place = 2) AS violating_values,
               coalesce(sum(n) FILTER (place > 1), 0)::BIGINT AS violating_rows
        FROM (SELECT count(*) AS n,
                     row_number() OVER (PARTITION BY {fold(determinant)} ORDER BY count(*) DESC) AS place
              FROM transactions_staging WHERE NOT {missing(determinant)} AND NOT {missing(dependent)}
              GROUP BY {fold(determinant)}, {fold(dependent)})"""
    for determinant, dependent in [
        ("prop_sb_type_en", "prop_type_en"),
        ("procedure_en", "group_en"),
        ("project_en", "area_en"),
        ("project_en", "master_project_en"),
        ("area_en", "nearest_metro_en"),
    ]
)


def _cast_audit(column: str, cast_expr: str, is_rounded: str) -> str:
    is_invalid = f"NOT {missing(column)} AND {cast_expr} IS NULL"
    return f"""
    SELECT export_date, '{column}' AS column_name, count(*) FILTER ({missing(column)}) AS missing_rows,
           count({cast_expr}) AS valid_rows, count(*) FILTER ({is_invalid}) AS invalid_rows,
           count({cast_expr}) FILTER ({is_rounded}) AS rounded_rows,
           min({column}) FILTER ({is_invalid}) AS first_invalid
    FROM transactions_staging GROUP BY export_date"""


CAST_AUDIT = sql.union_all(
    [_cast_audit("instance_date", sql.parse_timestamp("instance_date"), "false")]
    + [
        _cast_audit(n, sql.number(n), f"{sql.number(n, 'DOUBLE')} % 1 != 0")
        for n in sql.NUMERIC_COLUMNS
    ]
)

LATE_ROWS_BY_EXPORT = f"""
WITH dated AS (
    SELECT export_date, ({sql.parse_timestamp("instance_date")})::DATE AS day,
           (SELECT max(export_date) FROM transactions_staging
            WHERE export_date < staged.export_date) AS previous
    FROM transactions_staging AS staged)
SELECT export_date, count(*) AS row_count, count(*) - count(day) AS undated_rows,
       count(*) FILTER (day > export_date) AS future_rows,
       count(*) FILTER (day <= previous) AS late_rows,
       count(DISTINCT date_trunc('month', day)) FILTER (day <= previous) AS late_months,
       max(export_date - day)::INT AS max_lag_days
FROM dated GROUP BY export_date"""

_COMPARISON_COLUMNS = ", ".join(
    f"{sql.compared(name)} AS {name}" for name in TRACKED_COLUMNS
)

# Omits source_row_hash because its value is implementation-specific.
LINE_ITEM_FINGERPRINTS = f"""
SELECT {_COMPARISON_COLUMNS}, count(*) AS copies, min(export_date) AS first_export,
       max(export_date) AS last_export
FROM transactions_staging GROUP BY ALL"""

RECONCILE_STAGING_TO_FACT = f"""
WITH staged AS (
    SELECT export_date, {ITEM_KEY} AS item, min(export_date) OVER (PARTITION BY {ITEM_KEY}) AS first_export
    FROM transactions_staging)
SELECT export_date, count(*) AS staging_rows, count(*) - count(DISTINCT item) AS repeats_in_export,
       count(DISTINCT item) FILTER (first_export < export_date) AS already_loaded,
       count(DISTINCT item) FILTER (first_export = export_date) AS new_line_items,
       (SELECT count(DISTINCT item) FROM staged AS earlier
        WHERE earlier.export_date <= staged.export_date) AS fact_rows
FROM staged GROUP BY export_date"""

COLLISION_TRACE = f"""
SELECT transaction_number, instance_date, area_en, trans_value, sum(copies)::BIGINT AS staging_rows,
       count(*) AS line_items, {sql.varying_columns(sql.DEAL_TYPE_COLUMNS)} AS differing_columns
FROM ({LINE_ITEM_FINGERPRINTS})
GROUP BY {", ".join(name for name in TRACKED_COLUMNS if name not in sql.DEAL_TYPE_COLUMNS)} HAVING line_items > 1"""

FINGERPRINT_COLUMN_AUDIT = sql.union_all(
    f"""SELECT '{name}' AS column_name, {name in TRACKED_COLUMNS} AS tracked,
               count(DISTINCT {sql.identity(sorted({*TRACKED_COLUMNS} ^ {name}))}) AS line_items,
               line_items - count(DISTINCT {ITEM_KEY}) AS difference
        FROM transactions_staging""" for name in EXPORT_COLUMNS
)

DOUBLE_COUNTED_LINE_ITEMS = f"""
SELECT transaction_number, transaction_date, area_name, transaction_value_aed, line_items,
       transaction_value_aed * (line_items - 1) AS excess_value
FROM (SELECT * EXCLUDE (item), count(*) AS line_items FROM {sql.STAGED_ITEMS} GROUP BY ALL)
WHERE line_items > 1"""

# Compares all pairs of line items within a transaction. Omits the two fingerprint columns.
AMENDED_LINE_ITEMS = f"""
WITH items AS (
    SELECT {ITEM_KEY} AS item, {sql.number("trans_value")} AS value, min(export_date) AS export
    FROM transactions_staging WHERE NOT {missing("transaction_number")} GROUP BY ALL),
pairs AS (
    SELECT later.item, later.export AS later_export, other.item AS other,
           other.export AS earlier_export, other.value,
           [i FOR i IN range(1, 19) IF later.item[i] IS DISTINCT FROM other.item[i]] AS places
    FROM items AS later JOIN items AS other
      ON later.item[1] = other.item[1] AND other.export <= later.export),
neighbours AS (
    SELECT *, {TRACKED_COLUMNS}[places[1]] AS column_name, other[places[1]] AS earlier_value,
           item[places[1]] AS later_value,
           count(*) OVER way > count(DISTINCT nullif(earlier_export, later_export)) OVER way
               AS siblings
    FROM pairs WHERE len(places) = 1 WINDOW way AS (PARTITION BY item, places)),
earlier AS (
    SELECT *, count(DISTINCT column_name) OVER (PARTITION BY item) AS ways,
           coalesce(column_name IN {tuple(sql.NUMERIC_COLUMNS)}
                    AND {sql.number("earlier_value", "DECIMAL(38,10)")}
                      = {sql.number("later_value", "DECIMAL(38,10)")}, false) AS respelled
    FROM neighbours WHERE earlier_export < later_export
    QUALIFY row_number() OVER (
        PARTITION BY item, places ORDER BY earlier_export DESC, earlier_value NULLS FIRST) = 1)
SELECT item[1] AS transaction_number, column_name, earlier_value, later_value, earlier_export,
       later_export,
       if(respelled, 'respelled', if(siblings OR ways > 1, 'ambiguous', 'amended')) AS finding,
       if(finding = 'ambiguous', NULL, value) AS excess_value
FROM earlier
QUALIFY row_number() OVER (
    PARTITION BY item ORDER BY respelled DESC, earlier_export DESC, column_name) = 1"""
