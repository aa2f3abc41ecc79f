"""Baseline build: fully rebuild a warehouse's star schema from staged rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from deedmart.operators.dimensions import (
    derive_members,
    add_modal_attributes,
    unstack_members,
)
from deedmart.operators.line_items import line_items, with_fact_ids
from deedmart.runtime import (
    run_concurrently,
    run_concurrently_by_name,
    scratch_scope,
    sized_tasks,
    materialize_partitions,
)
from deedmart.schemas import DIMENSIONS, FACT_TABLE, Dimension
from deedmart.sources.warehouse import FactLayout, Warehouse


def build(
    warehouse: Warehouse, staged: DataFrame, layout: FactLayout | None = None
) -> dict[str, int]:
    """Write the five dimensions and the fact table, and return the row count of each.

    ``staged`` is scanned twice, concurrently: once for the fact table and once for all dimensions.
    The tables form a new generation, so readers see the previous one until all six are complete.
    ``layout`` defaults to the warehouse's current layout.
    """
    layout = replace(layout or warehouse.layout, adopted_keys=False)
    with sized_tasks(warehouse.spark, staged), warehouse.next_generation(
        layout
    ) as new_generation:
        fact_count, dimension_counts = run_concurrently(
            warehouse.spark,
            partial(_build_fact, new_generation, staged),
            partial(_build_dimensions, new_generation, staged),
        )
        return {FACT_TABLE: fact_count, **dimension_counts}


def build_dimension(
    warehouse: Warehouse,
    staged: DataFrame,
    dimension: Dimension,
    derived: DataFrame | None = None,
) -> int:
    """Populate an empty dimension with the members in ``staged`` and return the row count.

    Pass this dimension's precomputed members as ``derived`` to skip the scan that derives them.
    """
    if derived is None:
        derived = derive_members(staged, [dimension])
    members_df = unstack_members(derived, dimension)
    source_columns = warehouse.layout.describing(dimension)
    return warehouse.dimension(dimension).append(
        add_modal_attributes(members_df, staged, dimension, source_columns)
    )


def _build_dimensions(warehouse: Warehouse, staged: DataFrame) -> dict[str, int]:
    with scratch_scope(warehouse.spark):
        members_by_dimension = materialize_partitions(
            derive_members(staged), "dimension"
        )
        jobs = {
            dim.name: partial(
                build_dimension,
                warehouse,
                staged,
                dim,
                members_by_dimension.get(dim.name),
            )
            for dim in DIMENSIONS
        }
        return run_concurrently_by_name(warehouse.spark, jobs)


def _build_fact(warehouse: Warehouse, staged: DataFrame) -> int:
    layout = warehouse.layout
    line_items_df = line_items(
        staged, layout.identity, layout.extra_columns, layout.identifying
    )
    return warehouse.fact.append(with_fact_ids(line_items_df, last_id=0))
