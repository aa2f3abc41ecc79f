"""Repair a warehouse that had no quality controls, into a copy that can be validated before use.

Only issues with an unambiguous fix are repaired. Null or unknown keys and fingerprint collisions
require the source data, so those rows are copied as is and are still reported by the checks.
"""

from functools import partial

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.text import fold
from deedmart.operators.lookup import lookup
from deedmart.operators.star import Star
from deedmart.runtime import run_concurrently, materialize
from deedmart.schemas import DIMENSIONS, FACT_TABLE, FOREIGN_KEYS, Dimension
from deedmart.sources.dataset import table_path
from deedmart.sources.table import LOAD_ID


def repaired(star: Star) -> Star:
    """Return the star schema with members and facts deduplicated, preserving extra columns.

    Members with the same normalized labels are merged under their smallest key, and facts are
    remapped to that key. Facts loaded more than once keep their lowest ID.
    """

    def deduplicate_members(dimension: Dimension) -> DataFrame:
        normalized_df = _normalize_members(star, dimension)
        non_label_columns = [
            name for name in normalized_df.columns if name not in dimension.label_names
        ]
        min_exprs = exprs(*(f"min({name}) AS {name}" for name in non_label_columns))
        return (
            normalized_df.groupBy(*dimension.label_names)
            .agg(*min_exprs)
            .select(normalized_df.columns)
        )

    return Star(_repair_fact(star), deduplicate_members)


def write_repaired_star(star: Star, data_dir: str) -> None:
    """Repair a published star schema and write it as a dataset. Target tables must not exist."""
    star = repaired(star)
    tables = {
        FACT_TABLE: star.fact,
        **{dim.name: star.members(dim) for dim in DIMENSIONS},
    }
    writes = [
        partial(df.write.parquet, table_path(data_dir, name))
        for name, df in tables.items()
    ]
    run_concurrently(star.fact.sparkSession, *writes)


def _repair_fact(star: Star) -> DataFrame:
    fact_df = star.fact
    key_mappings = run_concurrently(
        fact_df.sparkSession,
        *(partial(_build_key_mapping, star, dim) for dim in DIMENSIONS),
    )
    for key, mapping_df in zip(FOREIGN_KEYS, key_mappings):
        fact_df = lookup(fact_df, mapping_df, [key], ["survivor"], spread_by="fact_id")
        fact_df = fact_df.selectExpr(
            f"* EXCEPT ({key}, survivor)", f"coalesce(survivor, {key}) {key}"
        )
    dedup_columns = star.fact.drop("fact_id", LOAD_ID).columns
    deduplicated_df = fact_df.groupBy(*dedup_columns).agg(
        *exprs("min(fact_id) AS fact_id")
    )
    return deduplicated_df.select("fact_id", *dedup_columns)


def _build_key_mapping(star: Star, dimension: Dimension) -> DataFrame:
    """Map each duplicate member's key to the ``survivor`` key with the same normalized labels."""
    member_expr = f"array({', '.join(dimension.label_names)}) AS member"
    keys_df = _normalize_members(star, dimension).selectExpr(member_expr, dimension.key)
    candidates_df = keys_df.withColumnRenamed(dimension.key, "survivor")
    matched_df = lookup(
        keys_df, candidates_df, ["member"], ["survivor"], spread_by=dimension.key
    )
    return materialize(matched_df.where(f"{dimension.key} != survivor").drop("member"))


def _normalize_members(star: Star, dimension: Dimension) -> DataFrame:
    normalized_labels = exprs(*map(fold, dimension.label_names))
    return star.members(dimension).withColumns(
        dict(zip(dimension.label_names, normalized_labels))
    )
