"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from deedmart.queries import common_sql as sql
from deedmart.queries.common_sql import DIMENSIONS

_KEYS = [key for key, *_ in DIMENSIONS.values()]

DUPLICATE_DIMENSION_KEYS = sql.union_all(
    f"""SELECT '{name}' AS dimension, {key} AS member_id, count(*) AS row_count
        FROM {name} GROUP BY {key} HAVING row_count > 1"""
    for name, (key, *_) in DIMENSIONS.items()
)

DUPLICATE_DIMENSION_LABELS = sql.union_all(
    f"""SELECT '{name}' AS dimension, {sql.label_slots([sql.fold(label) for label in labels])},
               count(*) AS row_count, count(DISTINCT {key}) AS key_count
        FROM {name} GROUP BY ALL HAVING row_count > 1"""
    for name, (key, *labels) in DIMENSIONS.items()
)

ORPHAN_KEYS_BY_DIMENSION = sql.union_all(
    f"""SELECT '{name}' AS dimension, count(*) - count({key}) AS null_keys,
               count({key}) AS unknown_keys, count(DISTINCT {key}) AS distinct_unknown_keys,
               sum(transaction_value_aed) AS orphan_value
        FROM fact_transactions ANTI JOIN {name} USING ({key})"""
    for name, (key, *_) in DIMENSIONS.items()
)

_COMPARISON_COLUMNS = [*sql.FACT_ATTRIBUTES.replace(",", " ").split(), *_KEYS]
DUPLICATE_FINGERPRINTS = f"""
SELECT source_row_hash, count(*) AS row_count, min(fact_id) AS first_fact_id,
       max(fact_id) AS last_fact_id, {sql.varying_columns(_COMPARISON_COLUMNS)} AS differing_columns
FROM fact_transactions GROUP BY source_row_hash HAVING row_count > 1"""

VALIDATE_WAREHOUSE = f"""
WITH figures AS (
    SELECT (SELECT count(*) FROM ({DUPLICATE_DIMENSION_KEYS})) AS duplicate_keys,
           sum(5 - list_count([{", ".join(_KEYS)}]))::BIGINT AS orphan_keys,
           (SELECT count(*) FROM ({DUPLICATE_FINGERPRINTS})) AS duplicate_fingerprints,
           count(*) AS fact_rows, avg(transaction_value_aed) AS avg_value
    FROM fact_transactions)
SELECT *,
       (duplicate_keys + orphan_keys + duplicate_fingerprints = 0 AND avg_value > 0) IS TRUE
           AS passed,
       CASE WHEN passed THEN printf(
           'All checks passed - %d rows, avg value %.0f AED', fact_rows, round(avg_value)
       ) END AS message
FROM figures"""

_EXPECTED_MAX_ROWS = {"dim_area": 267, "dim_project": 2963}
DIMENSION_DRIFT = sql.union_all(
    f"""SELECT '{name}' AS dimension, count(*) AS row_count,
               count(DISTINCT [{", ".join(map(sql.fold, labels))}]) AS distinct_members,
               count(DISTINCT {key}) FILTER (used IS NULL) AS unused_keys,
               {_EXPECTED_MAX_ROWS.get(name, "NULL")}::BIGINT AS expected_max,
               (row_count > expected_max) IS TRUE AS above_expected
        FROM {name}
        LEFT JOIN (SELECT DISTINCT {key}, true AS used FROM fact_transactions) USING ({key})"""
    for name, (key, *labels) in DIMENSIONS.items()
)


def _surviving_key(dimension: str) -> str:
    key, *labels = DIMENSIONS[dimension]
    key_mapping = f"""
        SELECT {key} AS old,
               min({key}) OVER (PARTITION BY {", ".join(map(sql.fold, labels))}) AS new
        FROM {dimension}"""
    return f"coalesce((SELECT min(new) FROM ({key_mapping}) WHERE old = f.{key}), f.{key}) AS {key}"


REPAIR_WAREHOUSE = f"""
SELECT min(fact_id) AS fact_id, * EXCLUDE (fact_id)
FROM (SELECT * REPLACE ({", ".join(map(_surviving_key, DIMENSIONS))}) FROM fact_transactions AS f)
GROUP BY ALL"""

_SCHEMA_BY_TABLE = {
    "transactions_staging": "raw",
    **dict.fromkeys(["fact_transactions", *DIMENSIONS], "dw"),
}
WAREHOUSE_INVENTORY = sql.union_all(
    f"""SELECT '{schema}' AS schema_name, '{table}' AS table_name,
               (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count, count(*) AS row_count
        FROM {table}""" for table, schema in _SCHEMA_BY_TABLE.items()
)

RECENT_TASK_RUNS = (
    "SELECT * FROM task_history ORDER BY scheduled_time DESC, run_id DESC LIMIT 10"
)

TASK_DAILY_STATUS = """
WITH runs AS (SELECT *, scheduled_time::DATE AS run_date FROM task_history),
days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM runs),
refreshes AS (
    SELECT run_date, scheduled_time AS refreshed, state AS refresh_state,
           count(*) OVER (PARTITION BY run_date) AS refresh_runs
    FROM runs WHERE task_name = 'TASK_REFRESH_DW'
    QUALIFY rank() OVER (PARTITION BY run_date ORDER BY scheduled_time DESC, run_id DESC) = 1),
validations AS (
    SELECT run_date, last(state ORDER BY scheduled_time, run_id) AS validation_state
    FROM runs JOIN refreshes USING (run_date)
    WHERE task_name = 'TASK_VALIDATE_DW' AND scheduled_time >= refreshed GROUP BY run_date),
states AS (
    SELECT run_date, coalesce(refresh_runs, 0) AS refresh_runs, refresh_state, validation_state,
           (refresh_state = 'SUCCEEDED' AND validation_state = 'SUCCEEDED') IS TRUE AS healthy
    FROM days LEFT JOIN refreshes USING (run_date) LEFT JOIN validations USING (run_date))
SELECT *, (SELECT min(today.run_date - run_date) FROM states
           WHERE healthy AND run_date <= today.run_date)::INT AS days_since_healthy
FROM states AS today"""
