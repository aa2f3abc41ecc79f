"""Warehouse diagnostics for data quality check failures and drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.text import fold
from deedmart.operators.dimensions import LABEL_SLOTS, stack_members
from deedmart.operators.reshape import to_long, union_all, add_placeholder_rows
from deedmart.operators.sieve import prefilter_duplicates
from deedmart.operators.star import Star
from deedmart.profiling.line_items import differing_columns
from deedmart.schemas import (
    AREA,
    DIMENSIONS,
    FACT_ATTRIBUTES,
    FINGERPRINT,
    FOREIGN_KEYS,
    PROJECT,
)

# Known row counts of two dimensions. Extra rows are new members or missed spelling variants.
EXPECTED_MAX_ROWS = {AREA.name: 267, PROJECT.name: 2963}

_DIMENSION_NAMES = [dimension.name for dimension in DIMENSIONS]
_MEMBER_KEY_COLUMNS = ["dimension", "member_id"]


def duplicate_keys(star: Star) -> DataFrame:
    """Return the surrogate keys that appear on more than one row of a dimension."""
    counts = (
        _union_dimension_keys(star)
        .groupBy(*_MEMBER_KEY_COLUMNS)
        .agg(*exprs("count(*) AS row_count"))
    )
    return counts.where("row_count > 1")


def duplicate_labels(star: Star) -> DataFrame:
    """Return the dimension members that are duplicated after label normalization.

    A ``key_count`` above one means the member is split across several surrogate keys.
    """
    return _count_normalized_members(star).where("row_count > 1")


def orphans(star: Star) -> DataFrame:
    """Count facts with a null or unmatched foreign key per dimension, and sum their value."""
    facts_by_key = _unpivot_fact_keys(star, "transaction_value_aed").groupBy(
        *_MEMBER_KEY_COLUMNS
    )
    unmatched = facts_by_key.agg(
        *exprs("count(*) AS facts", "sum(transaction_value_aed) AS value")
    ).join(_union_dimension_keys(star), _MEMBER_KEY_COLUMNS, "left_anti")
    return (
        add_placeholder_rows(unmatched, "dimension", _DIMENSION_NAMES)
        .groupBy("dimension")
        .agg(
            *exprs(
                "coalesce(sum(facts) FILTER (WHERE member_id IS NULL), 0) AS null_keys",
                "coalesce(sum(facts) FILTER (WHERE member_id IS NOT NULL), 0) AS unknown_keys",
                "count(member_id) AS distinct_unknown_keys",
                "sum(value) AS orphan_value",
            )
        )
    )


def duplicate_fingerprints(star: Star) -> DataFrame:
    """Return the fingerprints shared by multiple fact rows.

    Differing columns indicate a collision; identical rows indicate a duplicate load. Duplicates are
    detected on the fingerprint column alone, and other rows are filtered out before the shuffle.
    """
    return (
        prefilter_duplicates(star.fact, FINGERPRINT)
        .groupBy(FINGERPRINT)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "min(fact_id) AS first_fact_id",
                "max(fact_id) AS last_fact_id",
                f"{differing_columns([*FACT_ATTRIBUTES, *FOREIGN_KEYS])} AS differing_columns",
            )
        )
        .where("row_count > 1")
    )


def drift(star: Star, expected_max: Mapping[str, int] = EXPECTED_MAX_ROWS) -> DataFrame:
    """Count rows, distinct members and unused keys per dimension, and flag unexpected growth."""
    all_keys = union_all(
        [
            _union_dimension_keys(star),
            _unpivot_fact_keys(star).selectExpr("*", "true AS used"),
        ]
    )
    unused_keys = (
        all_keys.groupBy(*_MEMBER_KEY_COLUMNS)
        .agg(*exprs("count(used) AS uses"))
        .where("uses = 0")
    )
    limit_cases = " ".join(
        f"WHEN '{name}' THEN {expected_max.get(name, 'NULL')}"
        for name in _DIMENSION_NAMES
    )
    return (
        add_placeholder_rows(
            union_all([_count_normalized_members(star), unused_keys]),
            "dimension",
            _DIMENSION_NAMES,
        )
        .groupBy("dimension")
        .agg(
            *exprs(
                "coalesce(sum(row_count), 0) AS row_count",
                "count(key_count) AS distinct_members",
                "count(member_id) AS unused_keys",
                f"cast(CASE dimension {limit_cases} END AS bigint) AS expected_max",
            )
        )
        .selectExpr("*", "coalesce(row_count > expected_max, false) AS above_expected")
    )


def _union_dimension_keys(star: Star) -> DataFrame:
    return union_all(
        star.members(dim).selectExpr(
            f"'{dim.name}' AS dimension", f"{dim.key} AS member_id"
        )
        for dim in DIMENSIONS
    )


def _unpivot_fact_keys(star: Star, *passthrough: str) -> DataFrame:
    foreign_keys = {dimension.name: dimension.key for dimension in DIMENSIONS}
    return to_long(star.fact, foreign_keys, passthrough).toDF(
        *passthrough, *_MEMBER_KEY_COLUMNS
    )


def _count_normalized_members(star: Star) -> DataFrame:
    return (
        stack_members(star.members)
        .groupBy(
            *exprs("dimension", *(f"{fold(slot)} AS {slot}" for slot in LABEL_SLOTS))
        )
        .agg(*exprs("count(*) AS row_count", "count(DISTINCT member_id) AS key_count"))
    )
