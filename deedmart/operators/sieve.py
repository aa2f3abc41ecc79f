"""Prefilter a large table before a shuffle by broadcasting a Bloom filter of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from deedmart.operators.lookup import BY_TASK, lookup
from deedmart.runtime import estimated_bytes, materialize

# Must be a power of two. The filter has at most this many rows of two longs, for any key count.
WORDS = 2**21
# Up to this many keys, the false positive rate is about 5% or less.
SIEVE_CAPACITY = 10 * WORDS
# Tables up to this size are unlikely to saturate the filter, so the duplicate key count is skipped.
MAX_UNCOUNTED_BYTES = 2**30

_BITS = " | ".join(
    f"shiftleft(1L, cast(shiftright(sieve_hash, {shift}) & 63 AS int))"
    for shift in (40, 48, 56)
)


def prefilter_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate ``key``, plus a few false positives.

    Duplicates are detected on 8-byte hashes of ``key`` (a SQL expression; nulls compare equal), so
    unique rows need not be shuffled. Each duplicate hash sets three bits of one word (a blocked
    Bloom filter), and a row passes if its three bits are set. Falls back to a join when there are
    enough duplicate keys to saturate the filter.
    """
    hashed_df = rows.selectExpr("*", f"xxhash64({key}) AS sieve_hash")
    duplicate_hashes_df = (
        hashed_df.groupBy("sieve_hash")
        .agg(expr("count(*) AS copies"))
        .where("copies > 1")
    )
    if estimated_bytes(rows) > MAX_UNCOUNTED_BYTES:
        duplicate_hashes_df = materialize(duplicate_hashes_df)
        if duplicate_hashes_df.count() > SIEVE_CAPACITY:
            joined_df = lookup(
                hashed_df, duplicate_hashes_df, ["sieve_hash"], ["copies"], BY_TASK
            )
            return joined_df.where("copies IS NOT NULL").drop("sieve_hash", "copies")
    return _prefilter_by_hash(hashed_df, duplicate_hashes_df)


def prefilter_by_keys(
    rows: DataFrame, key: str, build_df: DataFrame, build_key: str
) -> DataFrame:
    """Return all rows whose ``key`` matches a ``build_key`` in ``build_df``, plus false positives.

    Both keys are SQL expressions and must have the same type. The false positive rate is low up to
    ``SIEVE_CAPACITY`` build-side keys and grows beyond that; there are no false negatives.
    """
    hashed_df = rows.selectExpr("*", f"xxhash64({key}) AS sieve_hash")
    return _prefilter_by_hash(
        hashed_df, build_df.selectExpr(f"xxhash64({build_key}) AS sieve_hash")
    )


def _prefilter_by_hash(rows: DataFrame, build_hashes_df: DataFrame) -> DataFrame:
    word_index_expr = f"(sieve_hash & {WORDS - 1})"
    bloom_filter_df = build_hashes_df.groupBy(
        expr(f"{word_index_expr} AS sieve_word")
    ).agg(expr(f"bit_or({_BITS}) AS sieve_bits"))
    might_contain = expr(
        f"{word_index_expr} = sieve_word AND ({_BITS}) & ~sieve_bits = 0"
    )
    return rows.join(broadcast(bloom_filter_df), might_contain, "left_semi").drop(
        "sieve_hash"
    )
