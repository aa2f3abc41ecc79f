"""DuckDB SQL equivalents of ``queries.reporting``, using its default parameters."""

from deedmart.queries import common_sql as sql
from deedmart.queries.common_sql import DIMENSIONS, KPIS, STAR, price_per_sqft

_LABELS = ", ".join(label for _, *labels in DIMENSIONS.values() for label in labels)
_MONTH = "date_trunc('month', transaction_date)::DATE"

PUBLISH_STAR_VIEW = f"SELECT fact_id, {sql.FACT_ATTRIBUTES}, {_LABELS} FROM {STAR}"

KPI_TOTALS = f"""
SELECT {KPIS}, avg(transaction_value_aed) AS avg_value, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM fact_transactions"""

KPI_BY_AREA = f"""
WITH areas AS (SELECT area_name, {KPIS} FROM {STAR} GROUP BY area_name)
SELECT *, total_value::DOUBLE / (SELECT nullif(sum(total_value), 0) FROM areas) AS value_share,
       CASE WHEN total_value IS NOT NULL
            THEN (SELECT 1 + count(*) FROM areas WHERE total_value > area.total_value)
       END::INT AS value_rank
FROM areas AS area"""

KPI_BY_MONTH = f"""
WITH dated AS (SELECT *, {_MONTH} AS month FROM fact_transactions WHERE month IS NOT NULL),
months AS (SELECT month, {KPIS} FROM dated GROUP BY month)
SELECT this.*, this.total_value::DOUBLE / nullif(earlier.total_value, 0) - 1 AS value_change, ytd.*
FROM months AS this LEFT JOIN months AS earlier ON earlier.month = this.month - INTERVAL 1 MONTH,
LATERAL (SELECT sum(transaction_value_aed) AS ytd_value,
                count(DISTINCT transaction_number) AS ytd_transactions
         FROM dated WHERE month BETWEEN date_trunc('year', this.month) AND this.month) AS ytd"""

KPI_PROPERTY_TYPE_ROLLUP = f"""
SELECT (2 - grouping(property_type) - grouping(property_subtype))::INT AS level,
       property_type, property_subtype, {KPIS}
FROM {STAR} GROUP BY ROLLUP (property_type, property_subtype) HAVING line_items > 0"""

_SLICERS = "transaction_group, is_offplan, is_freehold, usage_type, year"
KPI_SLICER_CUBE = f"""
SELECT grouping({_SLICERS})::INT AS open_slicers, {_SLICERS}, {KPIS}
FROM (SELECT *, year(transaction_date)::INT AS year FROM {STAR})
GROUP BY CUBE ({_SLICERS}) HAVING line_items > 0"""

_OTHER_ROOMS = """coalesce(room_type, '')
    NOT IN ('STUDIO', '1 B/R', '2 B/R', '3 B/R', 'DATA NOT CAPTURED')"""
KPI_ROOMS_MATRIX = f"""
SELECT area_name, count(*) AS line_items,
       {price_per_sqft("room_type = 'STUDIO'")} AS studio,
       {price_per_sqft("room_type = '1 B/R'")} AS one_br,
       {price_per_sqft("room_type = '2 B/R'")} AS two_br,
       {price_per_sqft("room_type = '3 B/R'")} AS three_br,
       {price_per_sqft("room_type = 'DATA NOT CAPTURED'")} AS not_captured,
       {price_per_sqft(_OTHER_ROOMS)} AS other_rooms
FROM {STAR} GROUP BY area_name"""

KPI_SLICED = f"""
SELECT project_name, {KPIS} FROM {STAR}
WHERE transaction_group = 'SALES' AND is_offplan = 'OFF-PLAN' AND property_type = 'UNIT'
  AND room_type IN ('STUDIO', '1 B/R', '2 B/R') AND year(transaction_date) = 2026
GROUP BY project_name"""

_SLICER_PREDICATES = {
    "area_name": "area_name = 'ZELVARA QUAY'",
    "transaction_group": "transaction_group IN ('SALES', 'GIFTS')",
    "property_type": "property_type = 'UNIT'",
}
SLICER_OPTIONS = sql.union_all(
    f"""SELECT '{slicer}' AS slicer, {slicer} AS label, count(*) AS line_items,
               sum(transaction_value_aed) AS total_value,
               ({_SLICER_PREDICATES.get(slicer, "false")}) IS TRUE AS chosen
        FROM {STAR}
        WHERE {" AND ".join(predicate for other, predicate in _SLICER_PREDICATES.items() if other != slicer)}
        GROUP BY {slicer}""" for slicer in [*_SLICER_PREDICATES, "room_type"]
)

TOP_PROJECTS_BY_AREA = f"""
SELECT area_name,
       row_number() OVER (PARTITION BY area_name ORDER BY total_value DESC, project_name)::INT
           AS project_rank,
       * EXCLUDE (area_name)
FROM (SELECT area_name, project_name, {KPIS} FROM {STAR}
      WHERE area_name IS NOT NULL AND project_name != 'NOT SPECIFIED' GROUP BY 1, 2)
QUALIFY project_rank <= 5"""

MONTH_SLICE = f"SELECT * FROM fact_transactions WHERE {_MONTH} = DATE '2026-08-01'"

DRILL_THROUGH = f"""
SELECT fact_id, transaction_number, transaction_date, procedure_name, property_type,
       property_subtype, room_type, project_name, parking, transaction_value_aed, actual_area_sqm,
       CASE WHEN actual_area_sqm > 0
            THEN transaction_value_aed::DOUBLE / (actual_area_sqm::DOUBLE * 10.7639104)
       END AS price_per_sqft
FROM {STAR} WHERE area_name = 'ZELVARA QUAY' AND transaction_group = 'SALES'"""

_STORED_LABELS = sql.union_all(
    f"SELECT DISTINCT '{label}' AS attribute, {label} AS label FROM {name}"
    for name, (_, *labels) in DIMENSIONS.items()
    for label in labels
)
DISPLAY_LABELS = rf"""
SELECT *, coalesce(array_to_string(
    [if(i > 1 AND regexp_matches(label[i - 1], '\pL'), lower(label[i]), upper(label[i]))
     FOR i IN generate_series(1, length(label))], ''), '') AS display_label
FROM ({_STORED_LABELS}) WHERE label IS NOT NULL"""

MULTI_PROPERTY_TRANSACTIONS = f"""
SELECT transaction_number, count(*) AS line_items, count(DISTINCT area_id) AS areas,
       count(DISTINCT project_id) AS projects, sum(transaction_value_aed) AS total_value,
       sum(actual_area_sqm) AS total_area_sqm, min(transaction_date) AS first_date,
       first(fact_id ORDER BY transaction_value_aed DESC NULLS LAST, fact_id) AS largest_fact_id
FROM fact_transactions WHERE NOT {sql.missing("transaction_number")}
GROUP BY transaction_number HAVING line_items > 1"""

_GRANTS = f"""(
    SELECT {sql.fold("principal")} AS principal, area_id
    FROM rls_bridge WHERE NOT {sql.missing("principal")})"""
_VISIBLE_FACTS = f"""(
    SELECT * FROM {STAR}
    WHERE area_id IN (SELECT area_id FROM {_GRANTS} WHERE principal = 'VIEWER002'))"""

RLS_VISIBLE_LINE_ITEMS = f"""
SELECT fact_id, transaction_number, transaction_date, transaction_value_aed, area_name, project_name
FROM {_VISIBLE_FACTS}"""

RLS_KPIS_BY_PRINCIPAL = f"""
SELECT principal, count(DISTINCT area_id) AS granted_areas,
       {KPIS.replace("count(*)", "count(fact_id)")}
FROM (SELECT DISTINCT * FROM {_GRANTS}) LEFT JOIN fact_transactions USING (area_id)
GROUP BY principal"""

RLS_GRANT_AUDIT = f"""
WITH grants AS {_GRANTS},
areas AS (
    SELECT area_id AS id FROM dim_area UNION SELECT area_id FROM fact_transactions
    UNION SELECT area_id FROM grants),
figures AS (
    SELECT id AS area_id, (SELECT min(area_name) FROM dim_area WHERE area_id = id) AS area_name,
           id IN (SELECT area_id FROM dim_area) AS in_dimension,
           (SELECT count(DISTINCT principal) FROM grants WHERE area_id = id) AS principals,
           (SELECT count(*) - count(DISTINCT principal) FROM grants WHERE area_id = id)
               AS repeated_grants,
           (SELECT count(*) FROM fact_transactions WHERE area_id = id) AS line_items
    FROM areas WHERE id IS NOT NULL)
SELECT *, CASE WHEN principals > 0 THEN if(in_dimension, 'ok', 'unknown_area')
               ELSE if(line_items > 0, 'ungranted', 'ok') END AS finding
FROM figures"""

_FILTERED_FACTS = (
    f"(SELECT * FROM {_VISIBLE_FACTS} WHERE property_type IN ('UNIT', 'BUILDING'))"
)

SECURED_DASHBOARD_KPIS = f"""
SELECT {_MONTH} AS month, transaction_group, {KPIS} FROM {_FILTERED_FACTS} GROUP BY 1, 2"""


def _visual_sql(
    page: str, name: str, category: str = "NULL", series: str = "NULL"
) -> str:
    return f"""
    SELECT '{page}' AS page, '{name}' AS visual, {category}::VARCHAR AS category,
           {series}::VARCHAR AS series, {KPIS}
    FROM on_screen GROUP BY category, series"""


# Omits the caption, which is covered by ``DISPLAY_LABELS``.
DASHBOARD_PAGES = f"WITH on_screen AS {_FILTERED_FACTS} " + sql.union_all(
    [
        _visual_sql("overview", "cards"),
        _visual_sql("overview", "deal_groups", "transaction_group"),
        _visual_sql("trend", "months", _MONTH, "transaction_group"),
        _visual_sql("areas", "areas", "area_name"),
        _visual_sql("properties", "types", "property_type", "property_subtype"),
        _visual_sql("properties", "room_layouts", "room_type"),
        _visual_sql(
            "deals", "off_plan_by_year", "year(transaction_date)", "is_offplan"
        ),
        _visual_sql("deals", "tenure_by_usage", "usage_type", "is_freehold"),
        _visual_sql("projects", "top_projects", "project_name")
        + " ORDER BY total_value DESC NULLS LAST, category NULLS FIRST LIMIT 20",
    ]
)
