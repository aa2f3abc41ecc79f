"""Schema evolution for an existing warehouse: add columns or widen the fingerprint."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lower

from deedmart.functions.keys import extend_fingerprint
from deedmart.operators.cleaning import get_cleaning_exprs, line_item_fingerprint
from deedmart.operators.dimensions import add_modal_attributes, foreign_key
from deedmart.operators.line_items import STORED_MONTH, line_items, with_fact_ids
from deedmart.operators.reshape import add_missing_text_columns
from deedmart.operators.sieve import prefilter_by_keys
from deedmart.plans.refresh import last_fact_id, merge_members
from deedmart.plans.rewrite import write_star_generation
from deedmart.runtime import scratch_scope, sized_tasks, materialize
from deedmart.schemas import (
    DIMENSIONS,
    FACT_ATTRIBUTES,
    FACT_MONTH,
    FACT_TABLE,
    FINGERPRINT,
    FOREIGN_KEYS,
    TRACKED_COLUMNS,
    Dimension,
)
from deedmart.sources.table import Table
from deedmart.sources.warehouse import FactLayout, Warehouse


def add_fact_column(warehouse: Warehouse, column: str) -> None:
    """Add a staged string column to the fact table, populated from the next refresh onward.

    No files are rewritten: existing rows read as null in the column and keep their IDs and
    fingerprints. It is excluded from the deduplication key, as otherwise every redelivered line
    item would be inserted again.
    """
    layout = warehouse.layout
    if column not in layout.extra_columns:
        warehouse.save_layout(
            replace(layout, extra_columns=(*layout.extra_columns, column))
        )


def add_identifying_column(warehouse: Warehouse, column: str) -> None:
    """Add a string column to the fact table and include it in the deduplication key.

    Existing facts keep their IDs and keys. Those that are null in the column also keep their
    fingerprints, so data is only rewritten if the fact table already has the column. From then on,
    a line item redelivered with a value in the column is treated as new.
    """
    layout = warehouse.layout
    if column in layout.identifying:
        return
    extra_columns = tuple(dict.fromkeys((*layout.extra_columns, column)))
    new_layout = replace(
        layout, extra_columns=extra_columns, identifying=(*layout.identifying, column)
    )
    if column in layout.extra_columns:
        star = warehouse.star()
        fingerprint_expr = extend_fingerprint(FINGERPRINT, [column])
        fact_df = star.fact.selectExpr(
            f"* EXCEPT ({FINGERPRINT})", f"{fingerprint_expr} AS {FINGERPRINT}"
        )
        write_star_generation(warehouse, replace(star, fact=fact_df), new_layout)
    else:
        warehouse.save_layout(new_layout)


def add_member_column(
    warehouse: Warehouse,
    staged_df: DataFrame,
    dimension: Dimension,
    column: str,
    source: str,
) -> None:
    """Add a dimension attribute holding each member's mode of the staged column ``source``.

    Existing members are backfilled from ``staged_df``; new ones are populated by the refresh that
    inserts them. The dimension's grain, keys and facts are unchanged. Does nothing if the column
    already exists.
    """
    layout = warehouse.layout
    table = warehouse.dimension(dimension)
    if column in layout.describing(dimension):
        return
    member_columns = (*layout.member_columns, (dimension.name, column, source))
    new_layout = replace(layout, member_columns=member_columns)
    members_df = add_modal_attributes(
        table.read(), staged_df, dimension, {column: source}
    )
    replace(table, columns={**table.columns, column: "string"}).rewrite(members_df)
    warehouse.save_layout(new_layout)


def widen_identity(
    warehouse: Warehouse,
    staged_df: DataFrame,
    identity: Sequence[str] = TRACKED_COLUMNS,
) -> dict[str, int]:
    """Add columns to the fingerprint and backfill line items previously dropped as duplicates.

    Existing rows keep their IDs and get the new fingerprint of their source row, so ``staged_df``
    must contain the full load history; unmatched rows keep their old fingerprint. Returns the
    number of rows inserted per table. If interrupted, rerun this before any other refresh.
    """
    old_layout = warehouse.layout
    new_layout = replace(old_layout, identity=tuple(identity))
    if dropped_columns := set(old_layout.identity) - set(new_layout.identity):
        raise ValueError(f"The new identity leaves out {sorted(dropped_columns)}.")
    if old_layout.adopted_keys:
        raise ValueError(
            "Adopted facts cannot be traced to staged rows; build anew instead."
        )

    spark, fact = warehouse.spark, warehouse.fact
    source_df = add_missing_text_columns(staged_df, new_layout.extra_columns)
    with scratch_scope(spark), sized_tasks(spark, fact.read(), staged_df):
        if new_layout != old_layout:
            fact.rewrite(
                _update_fingerprints(
                    fact.read(), _build_lineage_map(source_df, old_layout, new_layout)
                ),
                rebalance=False,
            )
            warehouse.save_layout(new_layout)
        insert_counts = merge_members(warehouse, staged_df)
        return {
            **insert_counts,
            FACT_TABLE: fact.append(
                _find_missing_line_items(fact, source_df, new_layout)
            ),
        }


def _fingerprint(layout: FactLayout) -> str:
    return extend_fingerprint(
        line_item_fingerprint(layout.identity), layout.identifying
    )


def _lineage_key(old_fingerprint: str) -> str:
    """Return the SQL for a 16-byte key that matches a fact to its candidate source rows.

    Several line items can share the old fingerprint, so the row content is hashed to disambiguate.
    """
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in (*FACT_ATTRIBUTES, *FOREIGN_KEYS)
    )
    return f"unhex(md5({old_fingerprint} || hex(xxhash64({hash_inputs}))))"


def _build_lineage_map(
    staged_df: DataFrame, old_layout: FactLayout, new_layout: FactLayout
) -> DataFrame:
    """Return distinct (month, lineage key, new fingerprint) rows, deduplicating map-side first."""
    projected_df = staged_df.selectExpr(
        *get_cleaning_exprs(*FACT_ATTRIBUTES),
        *(f"{foreign_key(dimension)} AS {dimension.key}" for dimension in DIMENSIONS),
        f"{_fingerprint(old_layout)} AS _narrow",
        f"unhex({_fingerprint(new_layout)}) AS _wide",
    )
    return projected_df.selectExpr(
        STORED_MONTH, f"{_lineage_key('_narrow')} AS _origin", "_wide"
    ).distinct()


def _update_fingerprints(fact_df: DataFrame, lineage_df: DataFrame) -> DataFrame:
    """Replace each fact's fingerprint with the new fingerprint of its source line item.

    Multiple matches are interchangeable, so the minimum is used. Facts and lineage rows are unioned
    and range-partitioned by month and lineage key so the result can be written without another
    shuffle; a join would spread each month across all tasks.
    """
    binary_hash_df = fact_df.selectExpr(
        f"* EXCEPT ({FINGERPRINT})", f"unhex({FINGERPRINT}) AS _narrow"
    )
    # Recompute each fact's lineage key after the shuffle to keep it out of the shuffled data.
    lineage_key = expr(f"coalesce(_origin, {_lineage_key('lower(hex(_narrow))')})")
    min_fingerprint = F.min("_wide").over(Window.partitionBy(FACT_MONTH, lineage_key))
    return (
        binary_hash_df.unionByName(lineage_df, allowMissingColumns=True)
        .repartitionByRange(FACT_MONTH, lineage_key)
        .withColumn(FINGERPRINT, lower(F.hex(coalesce(min_fingerprint, "_narrow"))))
        .where("_wide IS NULL")
        .select(fact_df.columns)
    )


def _find_missing_line_items(
    fact: Table, staged_df: DataFrame, layout: FactLayout
) -> DataFrame:
    """Return the line items in ``staged_df`` that are missing from ``fact``, with new IDs.

    Only fingerprints are compared, so few of the other staged rows are shuffled in full.
    """
    staged_key = f"unhex({_fingerprint(layout)})"
    stored_key = f"unhex({FINGERPRINT})"
    missing_keys_df = materialize(
        staged_df.selectExpr(f"{staged_key} AS _key", "false AS kept")
        .union(fact.read().selectExpr(stored_key, "true"))
        .groupBy("_key")
        .agg(expr("bool_or(kept) AS kept"))
        .where("NOT kept")
        .select("_key")
    )
    candidates_df = prefilter_by_keys(staged_df, staged_key, missing_keys_df, "_key")
    items_df = line_items(
        candidates_df, layout.identity, layout.extra_columns, layout.identifying
    )
    items_with_ids_df = with_fact_ids(items_df, last_fact_id(fact))
    return items_with_ids_df.join(
        missing_keys_df, expr(f"{stored_key} = _key"), "left_semi"
    )
