"""Persistent views for SQL and BI users: star schema tables, a joined view and a secured view.

The views are plain SQL over the stored tables. They reflect new loads and grant changes
immediately, and any session that shares the catalog can read them.
"""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from deedmart.functions.text import fold, is_missing
from deedmart.reports.details import STAR_VIEW
from deedmart.schemas import (
    AREA,
    DIMENSIONS,
    FACT_ATTRIBUTES,
    FACT_TABLE,
    LABELS,
    Dimension,
)
from deedmart.sources import catalog, filesystem
from deedmart.sources.warehouse import Warehouse

SECURED_VIEW = "secured_transactions"
GRANTS_VIEW = "rls_bridge"


def publish_star(
    spark: SparkSession, schema: str, location: str, table_paths: Mapping[str, str]
) -> None:
    """Publish a star schema's Parquet tables, given by name and path, along with ``STAR_VIEW``.

    If ``table_paths`` includes ``GRANTS_VIEW``, also create ``SECURED_VIEW``, which applies
    row-level security for the session user. To enforce it, grant users access to that view only.
    """
    catalog.publish_schema(spark, schema, location, table_paths)

    def qualify(table: str) -> str:
        return catalog.qualify_table_name(schema, table)

    def build_join_clause(dimension: Dimension) -> str:
        """Build a join like ``lookup_lazily``: one row per key, eligible for skew join handling."""
        label_aggs = ", ".join(
            f"min({label}) AS {label}" for label in dimension.label_names
        )
        key, alias = dimension.key, dimension.name
        members_sql = f"SELECT {key}, {label_aggs} FROM {qualify(alias)} GROUP BY {key}"
        return f"LEFT JOIN ({members_sql}) AS {alias} ON ~fact.{key} = ~{alias}.{key}"

    star_sql = (
        f"SELECT fact_id, {', '.join([*FACT_ATTRIBUTES, *LABELS])}"
        f" FROM {qualify(FACT_TABLE)} AS fact {' '.join(map(build_join_clause, DIMENSIONS))}"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {qualify(STAR_VIEW)} AS {star_sql}")
    if GRANTS_VIEW in table_paths:
        user_filter = f"{fold('principal')} = {fold('session_user()')} AND NOT {is_missing('principal')}"
        rls_filter = f"fact.{AREA.key} IN (SELECT {AREA.key} FROM {qualify(GRANTS_VIEW)} WHERE {user_filter})"
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualify(SECURED_VIEW)} AS {star_sql} WHERE {rls_filter}"
        )


def publish_warehouse(
    warehouse: Warehouse, schema: str, grants_path: str | None = None
) -> None:
    """Publish a warehouse with optional Parquet grants, and record it for ``republish_views``."""
    spark = warehouse.spark
    publications = _read_publications(warehouse)
    if grants_path:
        publications[schema] = filesystem.qualify_path(spark, grants_path)
    table_paths = {
        name: table.path for name, table in warehouse.pinned().star_tables().items()
    }
    if publications.setdefault(schema):
        table_paths[GRANTS_VIEW] = publications[schema]
    # Use a dedicated directory, because dropping a schema deletes its location.
    publish_star(spark, schema, f"{warehouse.root}/catalog", table_paths)
    filesystem.write_text(
        spark, f"{warehouse.root}/_published.json", json.dumps(publications)
    )


def republish_views(warehouse: Warehouse) -> None:
    """Point the warehouse's published views at its current generation."""
    for schema in _read_publications(warehouse):
        publish_warehouse(warehouse, schema)


def _read_publications(warehouse: Warehouse) -> dict[str, str | None]:
    text = filesystem.read_text(warehouse.spark, f"{warehouse.root}/_published.json")
    return json.loads(text or "{}")
