"""Row-level security based on a bridge table of grants (``principal``, ``area_id``).

Logins are normalized with ``fold`` before comparison. A user without grants sees no rows, rows with
a null area are hidden from all users, and duplicate grants never duplicate fact rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedmart.functions import exprs
from deedmart.functions.text import fold, is_missing
from deedmart.operators.lookup import BY_TASK, is_broadcastable, skew_aware_join
from deedmart.operators.reshape import union_all
from deedmart.operators.rollups import ROLLED_UP_KPIS, aggregate_by_cell
from deedmart.operators.star import Star
from deedmart.runtime import materialize
from deedmart.schemas import AREA


def apply_row_level_security(star: Star, bridge_df: DataFrame, login: str) -> Star:
    """Filter the star to the facts that ``login`` may see, securing any report built on it."""
    user_grants_df = (
        _normalize_grants(bridge_df)
        .withColumn("login", lit(login))
        .where(f"principal = {fold('login')}")
    )
    return replace(star, fact=_filter_by_grants(star.fact, user_grants_df))


@contextmanager
def signed_in(spark: SparkSession, login: str | None) -> Iterator[None]:
    """Set ``session_user()`` to ``login`` for queries that this thread runs within the block.

    A SQL gateway does this for each connection. Use it in a trusted application that reads the
    secured view on behalf of its users; without a login, that view returns no rows.
    """
    current_user = (
        spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    )
    previous_login = current_user.get()
    current_user.set(login or "")
    try:
        yield
    finally:
        current_user.set(previous_login)


def compute_kpis_by_principal(fact_df: DataFrame, bridge_df: DataFrame) -> DataFrame:
    """Compute the KPIs visible to each principal. Grants join to per-area totals, not fact rows."""
    grants_df = _normalize_grants(bridge_df).distinct()
    area_totals_df = aggregate_by_cell(
        _filter_by_grants(fact_df, grants_df), ["area_id"]
    )
    visible_df = skew_aware_join(area_totals_df, grants_df, ["area_id"], BY_TASK)
    return (
        union_all([visible_df, grants_df.selectExpr("principal", "area_id AS granted")])
        .groupBy("principal")
        .agg(*exprs("count(granted) AS granted_areas", *ROLLED_UP_KPIS))
    )


def audit_grants(star: Star, bridge_df: DataFrame) -> DataFrame:
    """Count principals, duplicate grants and facts per area; flag unknown and ungranted areas."""
    areas_df = star.members(AREA).selectExpr("area_id", "area_name", "true AS known")
    fact_counts_df = star.fact.groupBy("area_id").agg(*exprs("count(*) AS facts"))
    grants_df = (
        _normalize_grants(bridge_df)
        .groupBy("area_id", "principal")
        .agg(*exprs("count(*) - 1 AS repeats"))
    )
    finding = """CASE WHEN principals > 0 AND NOT in_dimension THEN 'unknown_area'
                      WHEN principals = 0 AND line_items > 0 THEN 'ungranted' ELSE 'ok' END"""
    return (
        union_all([areas_df, fact_counts_df, grants_df])
        .where("area_id IS NOT NULL")
        .groupBy("area_id")
        .agg(
            *exprs(
                "min(area_name) AS area_name",
                "count(known) > 0 AS in_dimension",
                "count(principal) AS principals",
                "coalesce(sum(repeats), 0) AS repeated_grants",
                "coalesce(sum(facts), 0) AS line_items",
            )
        )
        .selectExpr("*", f"{finding} AS finding")
    )


def _normalize_grants(bridge_df: DataFrame) -> DataFrame:
    valid_df = bridge_df.where(f"NOT {is_missing('principal')}")
    return valid_df.selectExpr(f"{fold('principal')} AS principal", "area_id")


def _filter_by_grants(fact_df: DataFrame, grants_df: DataFrame) -> DataFrame:
    """Filter facts to the granted areas. Distinct areas are few, so facts are rarely shuffled."""
    areas_df = grants_df.select("area_id")
    if not is_broadcastable(areas_df):
        areas_df = materialize(areas_df.distinct())
    return skew_aware_join(
        fact_df, areas_df, ["area_id"], "fact_id", "left_semi"
    ).select(*fact_df.columns)
