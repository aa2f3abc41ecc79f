"""Incremental refresh: insert new dimension members and line items into a warehouse.

Each step is append-only and determines what is missing from the stored tables alone. The refresh
is therefore idempotent, and an interrupted run can be completed by rerunning it.
"""

from functools import partial

from pyspark.sql import DataFrame

from deedmart.operators.dimensions import (
    add_modal_attributes,
    find_new_members,
    unstack_members,
    with_stored_keys,
)
from deedmart.operators.line_items import line_items, with_fact_ids
from deedmart.runtime import (
    run_concurrently,
    run_concurrently_by_name,
    scratch_scope,
    materialize_partitions,
)
from deedmart.schemas import DIMENSIONS, FACT_TABLE, Dimension
from deedmart.sources.table import Table
from deedmart.sources.warehouse import Warehouse


def refresh(warehouse: Warehouse, staged: DataFrame) -> dict[str, int]:
    """Merge ``staged`` into a possibly empty warehouse and return the inserted row count per table.

    Dimensions are written first, so readers never see orphaned facts. The fact query is built
    concurrently, but not executed until afterwards.
    """
    warehouse = warehouse.pinned()
    insert_counts, new_facts_df = run_concurrently(
        warehouse.spark,
        partial(merge_members, warehouse, staged),
        partial(_build_new_facts, warehouse, staged),
    )
    return {**insert_counts, FACT_TABLE: append_facts(warehouse, new_facts_df)}


def preview_refresh(warehouse: Warehouse, staged: DataFrame) -> dict[str, int]:
    """Count the rows ``refresh`` would insert per table, without modifying the star schema."""
    member_counts_df = (
        find_new_members(staged, warehouse.star().members).groupBy("dimension").count()
    )
    member_counts, fact_count = run_concurrently(
        warehouse.spark,
        member_counts_df.collect,
        _build_new_facts(warehouse, staged).count,
    )
    return (
        {dimension.name: 0 for dimension in DIMENSIONS}
        | dict(member_counts)
        | {FACT_TABLE: fact_count}
    )


def merge_members(warehouse: Warehouse, staged: DataFrame) -> dict[str, int]:
    """Insert new members into the five dimensions and return the inserted row count for each.

    A single scan of ``staged`` finds all new members. Existing dimensions with none are skipped.
    """

    def merge_dimension(dimension: Dimension) -> int:
        table = warehouse.dimension(dimension)
        if dimension.name not in new_members:
            # The first refresh creates the table even if there are no rows.
            return 0 if table.loads() else table.append(table.read().limit(0))
        members_df = unstack_members(new_members[dimension.name], dimension)
        return table.append(
            add_modal_attributes(
                members_df, staged, dimension, layout.describing(dimension)
            )
        )

    spark, layout = warehouse.spark, warehouse.layout
    merge_tasks = {
        dimension.name: partial(merge_dimension, dimension) for dimension in DIMENSIONS
    }
    with scratch_scope(spark):
        new_members = materialize_partitions(
            find_new_members(staged, warehouse.star().members), "dimension"
        )
        return run_concurrently_by_name(spark, merge_tasks)


def append_facts(warehouse: Warehouse, fact_df: DataFrame) -> int:
    """Append new facts and return the row count. Their dimension members must already exist."""
    if warehouse.layout.adopted_keys:
        fact_df = with_stored_keys(fact_df, warehouse.star().members)
    return warehouse.fact.append(fact_df)


def last_fact_id(fact_table: Table) -> int:
    """Return the highest fact ID, or 0 if the table is empty.

    IDs increase across loads, so the latest non-empty load holds the maximum.
    """
    for load_id in reversed(fact_table.loads()):
        if (
            max_id := fact_table.read_load(load_id)
            .selectExpr("max(fact_id)")
            .collect()[0][0]
        ):
            return max_id
    return 0


def _build_new_facts(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    fact_table = warehouse.fact
    layout = warehouse.layout
    items_df = line_items(
        staged, layout.identity, layout.extra_columns, layout.identifying
    )
    # Assign IDs before the anti-join. This stops Spark from pushing the join below the
    # fingerprint projection, which would compute the fingerprints twice.
    return warehouse.fingerprints.unseen(
        with_fact_ids(items_df, last_fact_id(fact_table))
    )
