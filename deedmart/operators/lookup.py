"""Skew-tolerant joins against tables of any size. Lookups never duplicate input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, greatest, lit, struct

from deedmart.functions import exprs
from deedmart.runtime import estimated_bytes, materialize

# On-disk size; compressed columns take several times as much space in memory.
MAX_BROADCAST_BYTES = 16 * 2**20
ROWS_PER_SALT = 1_000_000
# Minimum fraction of rows per salt on very large inputs. Its inverse caps the number of hot keys.
MIN_SHARE_PER_SALT = 2**-18
# Salt expression for rows that may be exact duplicates. A retried task picks the same salt.
BY_TASK = "spark_partition_id()"


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast; false if its size is unknown."""
    return estimated_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise a join will shuffle it."""
    return broadcast(df) if is_broadcastable(df) else df


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    value_columns: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Left join ``value_columns`` from ``lookup_df`` onto ``rows``; unmatched rows get nulls.

    If several lookup rows match, each column takes its minimum. A small ``lookup_df`` is broadcast.
    A larger one is shuffled, and hot keys are salted across several tasks using the SQL expression
    ``spread_by``.
    """
    if is_broadcastable(lookup_df):
        return _broadcast_lookup(rows, lookup_df, join_keys, value_columns)
    return _salted_join(
        rows,
        _deduplicate_by_key(lookup_df, join_keys, value_columns),
        join_keys,
        spread_by,
        "left",
    )


def skew_aware_join(
    rows: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner, left or semi join ``right_df``, broadcasting it or salting hot keys like ``lookup``."""
    if is_broadcastable(right_df):
        return rows.join(broadcast(right_df), list(join_keys), how)
    return _salted_join(rows, right_df, join_keys, spread_by, how)


def lookup_lazily(
    rows: DataFrame, lookup_df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Join like ``lookup`` on one integer ``key``, with no eager job, scratch table or second pass.

    Hot keys are split by Spark's adaptive skew join. That applies only if both sides come straight
    from a shuffle, so the join uses the key's bitwise complement, by which neither side is
    partitioned yet.
    """
    if is_broadcastable(lookup_df):
        return _broadcast_lookup(rows, lookup_df, [key], value_columns)
    deduplicated_df = _deduplicate_by_key(lookup_df, [key], value_columns).selectExpr(
        f"~{key} AS complement", *value_columns
    )
    return rows.join(deduplicated_df, expr(f"~{key} = complement"), "left").drop(
        "complement"
    )


def _broadcast_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    # Coalesce to one partition so the aggregation needs no shuffle.
    deduplicated_df = _deduplicate_by_key(
        lookup_df.coalesce(1), join_keys, value_columns
    )
    return rows.join(broadcast(deduplicated_df), list(join_keys), "left")


def _salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str,
) -> DataFrame:
    hot_keys_df = broadcast(materialize(_find_hot_keys(rows, join_keys)))
    matches_hot_key = expr(f"struct({', '.join(join_keys)}) = hot_key")
    salted_df = rows.join(hot_keys_df, matches_hot_key, "left").selectExpr(
        *rows.columns, f"pmod(xxhash64({spread_by}), coalesce(salts, 1)) AS salt"
    )
    replicated_df = right_df.join(hot_keys_df, matches_hot_key, "left").selectExpr(
        *right_df.columns, "explode(sequence(0L, coalesce(salts, 1) - 1)) AS salt"
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def _deduplicate_by_key(
    df: DataFrame, join_keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*join_keys).agg(
        *exprs(*(f"min({name}) AS {name}" for name in value_columns))
    )


def _find_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return keys with too many rows for one task, as structs so that hot null keys also match."""
    key_counts_df = rows.groupBy(*join_keys).count()
    total_rows = key_counts_df.agg(F.sum("count")).scalar()
    num_salts = ceil(
        col("count") / greatest(total_rows * MIN_SHARE_PER_SALT, lit(ROWS_PER_SALT))
    )
    return key_counts_df.select(
        struct(*join_keys).alias("hot_key"), num_salts.alias("salts")
    ).where("salts > 1")
