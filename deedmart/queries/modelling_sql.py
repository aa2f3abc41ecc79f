"""DuckDB SQL equivalents of ``queries.modelling``, excluding generated keys, IDs and hashes."""

from deedmart.queries import common_sql as sql
from deedmart.queries.common_sql import ALL_ITEMS, DIMENSIONS, STAGED_ITEMS


def _label_columns(dimension: str) -> str:
    return ", ".join(DIMENSIONS[dimension][1:])


def _select_members(dimension: str, source: str = STAGED_ITEMS) -> str:
    return f"SELECT DISTINCT {_label_columns(dimension)} FROM {source}"


def _labels_not_null(dimension: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in DIMENSIONS[dimension][1:])


CLEAN_STAGING_ROWS = (
    f"SELECT export_date, {sql.CLEANED_COLUMNS} FROM transactions_staging"
)

BUILD_DIM_AREA = _select_members("dim_area")
BUILD_DIM_PROPERTY_TYPE = _select_members("dim_property_type")
BUILD_DIM_TRANSACTION_TYPE = _select_members("dim_transaction_type")
BUILD_DIM_ROOMS = _select_members("dim_rooms")
BUILD_DIM_PROJECT = _select_members("dim_project")

_RESOLVED_LABELS = ", ".join(
    f"CASE WHEN {_labels_not_null(dimension)} THEN {name} END AS {name}"
    for dimension, (_, *labels) in DIMENSIONS.items()
    for name in labels
)
BUILD_WAREHOUSE = (
    f"SELECT {sql.FACT_ATTRIBUTES}, {_RESOLVED_LABELS} FROM {STAGED_ITEMS}"
)


def _key_lookup(dimension: str) -> str:
    key, *labels = DIMENSIONS[dimension]
    join_condition = " AND ".join(f"member.{name} = staged.{name}" for name in labels)
    return f"(SELECT min({key}) FROM {dimension} AS member WHERE {join_condition}) AS {key}"


LOOKUP_DIMENSION_KEYS = f"""
SELECT raw_number AS transaction_number, instance_date, export_date,
       {", ".join(map(_key_lookup, DIMENSIONS))}
FROM (SELECT transaction_number AS raw_number, instance_date, export_date, {sql.CLEANED_COLUMNS}
      FROM transactions_staging) AS staged"""

_GRAINS = {
    **{name: f"[{_label_columns(name)}]" for name in DIMENSIONS},
    "fact_transactions": "item",
}
REFRESH_WAREHOUSE = f"WITH items AS {ALL_ITEMS} " + sql.union_all(
    f"""SELECT '{table}' AS table_name,
               count(DISTINCT {grain}) FILTER (NOT from_delta) AS rows_before,
               count(DISTINCT {grain}) - rows_before AS rows_inserted,
               0::BIGINT AS rerun_inserted, count(DISTINCT {grain}) AS rows_after
        FROM items""" for table, grain in _GRAINS.items()
)

MERGE_DIMENSIONS = (
    f"WITH delta AS (SELECT {sql.CLEANED_COLUMNS} FROM transactions_delta) "
    + sql.union_all(
        f"""SELECT '{name}' AS dimension, {sql.label_slots(labels)}
        FROM ({_select_members(name, "delta")} EXCEPT {_select_members(name, name)})"""
        for name, (_, *labels) in DIMENSIONS.items()
    )
)

MERGE_FACT = f"""
SELECT {sql.FACT_ATTRIBUTES}, area_name, project_name FROM {ALL_ITEMS} WHERE from_delta"""

REFRESH_RESTART = f"""
SELECT area_name, count(*) AS fact_rows, count(*) AS distinct_fact_ids, count(*) AS distinct_hashes,
       sum(transaction_value_aed) AS total_value
FROM {ALL_ITEMS} GROUP BY area_name"""

_NULL_KEYS = " + ".join(f"(NOT ({_labels_not_null(name)}))::INT" for name in DIMENSIONS)
SCHEDULED_REFRESH_AND_VALIDATE = f"""
WITH items AS (
    SELECT {sql.ITEM_KEY}, {sql.CLEANED_COLUMNS}, min(export_date) AS first_export
    FROM transactions_staging GROUP BY ALL)
SELECT export_date, count(*) FILTER (first_export = export_date) AS fact_inserted,
       count(*) AS fact_rows, sum({_NULL_KEYS})::BIGINT AS orphan_keys,
       avg(transaction_value_aed) AS avg_value,
       if(orphan_keys = 0 AND avg_value > 0, 'SUCCEEDED', 'FAILED') AS validation_state
FROM (SELECT DISTINCT export_date FROM transactions_staging)
JOIN items ON first_export <= export_date
GROUP BY export_date"""

TRACK_NEW_COLUMN = f"""
SELECT transaction_number, transaction_date, transaction_value_aed,
       CASE WHEN from_delta THEN land_number END AS land_number, from_delta
FROM {ALL_ITEMS}"""

_NARROW_ITEM = sql.identity(
    [name for name in sql.TRACKED_COLUMNS if name != "group_en"]
)
WIDEN_FINGERPRINT = f"""
SELECT {sql.fold("area_en")} AS area_name, count(DISTINCT {_NARROW_ITEM}) AS rows_before,
       count(DISTINCT {sql.ITEM_KEY}) - rows_before AS rows_recovered,
       count(DISTINCT {sql.ITEM_KEY}) AS rows_after
FROM transactions_staging GROUP BY 1"""

KPI_SUMMARY_UPSERT = f"""
SELECT area_name, date_trunc('month', transaction_date)::DATE AS month, count(*) AS line_items,
       sum(transaction_value_aed) AS total_value,
       CASE WHEN bool_and(from_delta) THEN 'inserted'
            WHEN bool_or(from_delta) THEN 'updated' ELSE 'unchanged' END AS status
FROM {ALL_ITEMS} GROUP BY 1, 2"""

_PROJECT_METRO_COLUMNS = f"""{sql.label("project_en", "NOT SPECIFIED")} AS project_name,
    nullif({sql.fold("nearest_metro_en")}, '') AS metro, count(*) AS n"""
ADD_DIMENSION_COLUMN = f"""
SELECT project_name, any_value(metro ORDER BY n DESC, metro) AS nearest_metro, from_delta
FROM (SELECT {_PROJECT_METRO_COLUMNS}, false AS from_delta FROM transactions_staging GROUP BY 1, 2
      UNION ALL SELECT {_PROJECT_METRO_COLUMNS}, true FROM transactions_delta GROUP BY 1, 2)
GROUP BY project_name, from_delta
QUALIFY from_delta = min(from_delta) OVER (PARTITION BY project_name)"""

ADD_FINGERPRINT_COLUMN = f"""
WITH items AS (
    SELECT {sql.ITEM_KEY} AS item, {sql.CLEANED_COLUMNS}, {sql.fold("land_number")} AS land_number,
           false AS staged
    FROM transactions_delta UNION ALL SELECT *, NULL, true FROM {STAGED_ITEMS})
SELECT transaction_number, transaction_date, transaction_value_aed, land_number,
       CASE WHEN staged THEN 'staged'
            WHEN bool_or(staged) OVER (PARTITION BY item) THEN 'resent' ELSE 'new' END AS origin
FROM (SELECT * EXCLUDE (staged), bool_or(staged) AS staged FROM items GROUP BY ALL)"""


def _adopted_members_sql(dimension: str) -> str:
    key, *labels = DIMENSIONS[dimension]
    join_condition = " AND ".join(f"member.{name} = item.{name}" for name in labels)
    return f"""
    SELECT '{dimension}' AS dimension, {key} AS published_id, {sql.label_slots(labels)},
           (SELECT count(*) FROM fact_transactions WHERE {key} = member.{key}) AS published_facts,
           if({key} IS DISTINCT FROM min({key}) OVER (PARTITION BY {_label_columns(dimension)}), 0,
              (SELECT count(*) FROM items AS item WHERE {join_condition})) AS added_facts
    FROM (FROM {dimension} UNION
          SELECT NULL, * FROM ({_select_members(dimension, "items")}
                               EXCEPT {_select_members(dimension, dimension)})) AS member"""


ADOPT_PUBLISHED_WAREHOUSE = f"WITH items AS MATERIALIZED {STAGED_ITEMS} {sql.union_all(map(_adopted_members_sql, DIMENSIONS))}"

COMPACT_FACT_BY_MONTH = """
SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS line_items,
       min(fact_id) AS first_fact_id, max(fact_id) AS last_fact_id,
       sum(transaction_value_aed) AS total_value
FROM fact_transactions GROUP BY 1"""
