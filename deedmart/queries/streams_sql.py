"""DuckDB SQL for the final results of ``queries.streams``, excluding generated IDs."""

from deedmart.queries import common_sql as sql
from deedmart.queries.loading_sql import PARSED_LINES
from deedmart.queries.modelling_sql import CLEAN_STAGING_ROWS as _CLEAN_ROWS

STREAM_LOAD_EXPORTS = f"""
SELECT file_name, count(*) FILTER (is_record) AS rows_staged,
       count(*) FILTER (NOT is_record) AS rows_rejected,
       count(DISTINCT transaction_number) FILTER (is_record) AS transaction_numbers
FROM {PARSED_LINES} GROUP BY file_name"""

STREAM_REFRESH_WAREHOUSE = f"""
SELECT transaction_number, transaction_date, transaction_value_aed, actual_area_sqm, area_name,
       project_name
FROM {sql.STAGED_ITEMS}"""

STREAM_DAILY_KPIS = f"""
SELECT transaction_date::DATE AS day, area_name, count(*) AS line_items,
       sum(transaction_value_aed) AS total_value, max(transaction_value_aed) AS max_value
FROM {sql.STAGED_ITEMS} GROUP BY 1, 2"""

_MONITORED_LABELS = {
    "dim_area": "area_name",
    "dim_rooms": "room_type",
    "dim_project": "project_name",
}
STREAM_UNKNOWN_MEMBERS = sql.union_all(
    f"""SELECT '{dimension}' AS dimension, {label} AS label, count(*) AS row_count,
               min(export_date) AS first_export, max(export_date) AS last_export
        FROM ({_CLEAN_ROWS}) ANTI JOIN {dimension} USING ({label})
        WHERE {label} IS NOT NULL GROUP BY {label}"""
    for dimension, label in _MONITORED_LABELS.items()
)

_REQUIRED_COLUMNS = ["area_en", "prop_type_en", *sql.DEAL_TYPE_COLUMNS]
STREAM_QUALITY_MONITOR = f"""
SELECT export_date, count(*) AS row_count,
       count(*) - count({sql.parse_timestamp("instance_date")}) AS bad_dates,
       count(*) - count({sql.number("trans_value")}) AS bad_values,
       count(*) - count({" || ".join(_REQUIRED_COLUMNS)}) AS orphan_rows, orphan_rows > 0 AS would_fail_gate
FROM transactions_staging GROUP BY export_date"""
