"""Deterministic keys, derived only from input values and therefore stable across runs and jobs.

Existing warehouses depend on these formulas: changing one requires a rebuild.
"""

from collections.abc import Iterable

from deedmart.functions.text import fold


def _encode_key_values(values: Iterable[str]) -> str:
    """Escape and concatenate strings so that distinct tuples have distinct encodings.

    Spark's hashes and ``concat_ws`` skip nulls, which would make ``('a', NULL)`` equal to
    ``(NULL, 'a')``. Here ``|`` starts a two-character escape sequence: ``||`` is a literal pipe,
    ``|0`` is null and ``|,`` separates values.
    """
    escaped = ", ".join(
        f"coalesce(replace({value}, '|', '||'), '|0')" for value in values
    )
    return f"concat_ws('|,', {escaped})"


def surrogate_key(labels: Iterable[str]) -> str:
    """Return the non-null bigint surrogate key of a dimension member."""
    return f"xxhash64({_encode_key_values(labels)})"


def fingerprint(values: Iterable[str]) -> str:
    """Return a row fingerprint as 32 hex digits.

    A collision would silently drop a row. With 64 bits, collisions become likely at a few billion
    rows; 128 bits keep the probability negligible for trillions.
    """
    return f"md5({_encode_key_values(values)})"


def extend_fingerprint(base: str, columns: Iterable[str]) -> str:
    """Extend the ``base`` fingerprint with additional string columns.

    Nulls are skipped, so rows that predate a column keep their fingerprints.
    """
    for name in columns:
        base = (
            f"if({name} IS NULL, {base}, {fingerprint([base, repr(name), fold(name)])})"
        )
    return base
