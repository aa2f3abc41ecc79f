"""Derive dimension members and resolve their surrogate keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from deedmart.functions.keys import surrogate_key
from deedmart.functions.text import any_null, fold_filled
from deedmart.operators.cleaning import get_cleaning_exprs
from deedmart.operators.lookup import lookup
from deedmart.operators.reshape import union_all, add_missing_text_columns
from deedmart.schemas import DIMENSIONS, FOREIGN_KEYS, LABELS, Dimension

Members = Callable[[Dimension], DataFrame]

LABEL_SLOTS = tuple(
    f"label_{position + 1}"
    for position in range(max(len(dim.labels) for dim in DIMENSIONS))
)


def derive_members(
    staged_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return each dimension's distinct label combinations, including nulls, with surrogate keys.

    All ``dimensions`` are derived in one scan. The output schema matches ``stack_members``.
    """
    stack_args, key_branches = [], []
    for dimension in dimensions:
        stack_args += [f"'{dimension.name}'", *_pad_labels(dimension.label_names)]
        used_slots = LABEL_SLOTS[: len(dimension.labels)]
        key_branches.append(f"WHEN '{dimension.name}' THEN {surrogate_key(used_slots)}")
    labels_df = staged_df.selectExpr(
        *get_cleaning_exprs(*(name for dim in dimensions for name in dim.label_names))
    )
    stacked_df = labels_df.selectExpr(
        f"stack({len(dimensions)}, {', '.join(stack_args)})"
    )
    members_df = stacked_df.toDF("dimension", *LABEL_SLOTS).distinct()
    return members_df.selectExpr(
        "*", f"CASE dimension {' '.join(key_branches)} END AS member_id"
    )


def find_new_members(staged_df: DataFrame, get_existing_members: Members) -> DataFrame:
    """Return the stacked members of ``staged_df`` whose labels are not yet in their dimension.

    Joining on labels rather than keys supports dimensions keyed by another system. It also makes a
    hash collision surface as a duplicate key in the quality gate, rather than dropping a member.
    """
    join_condition = " AND ".join(
        f"new.{name} <=> old.{name}" for name in (*LABEL_SLOTS, "dimension")
    )
    members_df = derive_members(staged_df).alias("new")
    return members_df.join(
        stack_members(get_existing_members).alias("old"),
        expr(join_condition),
        "left_anti",
    )


def add_modal_attributes(
    members_df: DataFrame,
    staged_df: DataFrame,
    dimension: Dimension,
    source_columns: Mapping[str, str],
) -> DataFrame:
    """Add a column per ``source_columns`` entry, holding the mode of each member's staged rows.

    Values are normalised, missing values are ignored, and ties resolve to the smallest value.
    """
    for attribute, source_column in source_columns.items():
        label_exprs = ", ".join(label.expression for label in dimension.labels)
        modes_df = (
            add_missing_text_columns(staged_df, [source_column])
            .selectExpr(
                f"array({label_exprs}) AS _member",
                f"{fold_filled(source_column)} AS value",
            )
            .where("value IS NOT NULL")
            .groupBy("_member", "value")
            .count()
            .groupBy("_member")
            .agg(expr(f"min(struct(-count, value)).value AS {attribute}"))
        )
        join_condition = array(*dimension.label_names) == col("_member")
        members_df = (
            members_df.drop(attribute)
            .join(modes_df, join_condition, "left")
            .drop("_member")
        )
    return members_df


def with_stored_keys(fact_df: DataFrame, get_members: Members) -> DataFrame:
    """Replace each computed key with the smallest stored key that has the same labels."""
    for dimension in DIMENSIONS:
        key = dimension.key
        key_mapping_df = get_members(dimension).selectExpr(
            f"{surrogate_key(dimension.label_names)} AS {key}", f"{key} AS _stored"
        )
        joined_df = lookup(
            fact_df, key_mapping_df, [key], ["_stored"], spread_by="fact_id"
        )
        fact_df = joined_df.drop(key).withColumnRenamed("_stored", key)
    return fact_df


def foreign_key(dimension: Dimension) -> str:
    """Return the SQL for a staged row's foreign key to a dimension built by ``derive_members``.

    Keys are computed from the labels, so loading the fact table needs no join. A row with a null
    label gets a null key, which the quality gate counts as an orphan.
    """
    key_expr = surrogate_key(label.expression for label in dimension.labels)
    return f"if({any_null(dimension.required_sources)}, NULL, {key_expr})"


def look_up_keys(
    staged_df: DataFrame, get_members: Members, passthrough_columns: list[str]
) -> DataFrame:
    """Look up each staged row's foreign keys in dimensions whose keys cannot be recomputed.

    Null labels never match. If several keys match a row's labels, the smallest is used.
    """
    df = staged_df.selectExpr(*passthrough_columns, *get_cleaning_exprs(*LABELS))
    for dimension in DIMENSIONS:
        # Staged rows have no id and may be exact duplicates, so salt hot keys by input partition.
        df = lookup(
            df,
            get_members(dimension),
            dimension.label_names,
            [dimension.key],
            "spark_partition_id()",
        )
    return df.selectExpr(*passthrough_columns, *FOREIGN_KEYS)


def stack_members(get_members: Members) -> DataFrame:
    """Union all dimensions into ``dimension``, null-padded label slots and ``member_id``."""

    def to_stacked_schema(dimension: Dimension) -> DataFrame:
        label_by_slot = dict(zip(LABEL_SLOTS, dimension.label_names))
        return get_members(dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            *(
                f"{label_by_slot.get(slot, 'cast(NULL AS string)')} AS {slot}"
                for slot in LABEL_SLOTS
            ),
            f"{dimension.key} AS member_id",
        )

    return union_all(map(to_stacked_schema, DIMENSIONS))


def unstack_members(stacked_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert stacked members, which must all belong to ``dimension``, to its column names."""
    used_slots = LABEL_SLOTS[: len(dimension.labels)]
    return stacked_df.select("member_id", *used_slots).toDF(
        dimension.key, *dimension.label_names
    )


def _pad_labels(labels: list[str]) -> list[str]:
    return labels + ["cast(NULL AS string)"] * (len(LABEL_SLOTS) - len(labels))
