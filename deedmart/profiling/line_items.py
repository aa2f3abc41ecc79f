"""Profile how staged rows deduplicate into line items, and audit the fingerprint as the key."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.conversions import WHOLE_NUMBER, to_number
from deedmart.functions.keys import fingerprint
from deedmart.functions.text import is_missing, join_matching_names
from deedmart.operators.cleaning import (
    CLEANING_EXPRS,
    get_cleaning_exprs,
    compared,
    line_item_fingerprint,
)
from deedmart.operators.lookup import BY_TASK, lookup, skew_aware_join
from deedmart.operators.reshape import to_long, union_all, add_placeholder_rows
from deedmart.operators.sieve import prefilter_duplicates
from deedmart.runtime import materialize
from deedmart.schemas import (
    EXPORT_COLUMNS,
    FINGERPRINT,
    MEASURES,
    TRACKED_COLUMNS,
    TRANSACTION_TYPE,
)

_FINGERPRINT_EXPR = f"{line_item_fingerprint()} AS item"
_HASH_HALVES = ("high_bits", "low_bits")


def summarize_line_item_occurrences(staged: DataFrame) -> DataFrame:
    """Return each normalized line item with its row count, export date range and fingerprint."""
    return (
        _normalize_for_comparison(staged, TRACKED_COLUMNS, "export_date")
        .groupBy(*exprs(*TRACKED_COLUMNS))
        .agg(
            *exprs(
                "count(*) AS copies",
                "min(export_date) AS first_export",
                "max(export_date) AS last_export",
                f"{fingerprint(TRACKED_COLUMNS)} AS {FINGERPRINT}",
            )
        )
    )


def reconcile(staged: DataFrame) -> DataFrame:
    """Break down each export's row count into duplicates, already loaded and new line items."""
    item_occurrences = (
        staged.selectExpr(_FINGERPRINT_EXPR, "export_date")
        .groupBy("item")
        .agg(*exprs("sort_array(collect_set(export_date)) AS exports"))
        .selectExpr("posexplode(exports) AS (earlier_exports, export_date)")
    )
    export_counts = (
        union_all(
            [item_occurrences, staged.selectExpr("export_date", "true AS staged")]
        )
        .groupBy("export_date")
        .agg(
            *exprs(
                "count(staged) AS staging_rows",
                "count(staged) - count(earlier_exports) AS repeats_in_export",
                "count_if(earlier_exports > 0) AS already_loaded",
                "count_if(earlier_exports = 0) AS new_line_items",
            )
        )
    )
    running_total = "sum(new_line_items) OVER (ORDER BY export_date)"
    return export_counts.selectExpr("*", f"{running_total} AS fact_rows")


def repeated_numbers(staged: DataFrame) -> DataFrame:
    """Return the raw transaction numbers that appear on multiple rows.

    One distinct line item indicates a re-sent record; several indicate a bulk deal.
    """
    return (
        _filter_duplicate_candidates(staged)
        .selectExpr("transaction_number", "export_date", _FINGERPRINT_EXPR)
        .groupBy("transaction_number")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(DISTINCT export_date) AS exports",
                "count(DISTINCT item) AS line_items",
            )
        )
        .where("row_count > 1")
    )


def collisions(
    staged: DataFrame, left_out: Sequence[str] = tuple(TRANSACTION_TYPE.sources)
) -> DataFrame:
    """Find groups of line items that would collide if the fingerprint excluded ``left_out``.

    Each group lists the columns in which its line items differ.
    """
    key_columns = [name for name in TRACKED_COLUMNS if name not in left_out]
    display_columns = ("transaction_number", "instance_date", "area_en", "trans_value")
    group_keys = [name for name in display_columns if name in key_columns]
    item_counts = (
        _normalize_for_comparison(
            _filter_duplicate_candidates(staged, key_columns), TRACKED_COLUMNS
        )
        .groupBy(
            *exprs(f"{fingerprint(key_columns)} AS narrow", *group_keys, *left_out)
        )
        .count()
    )
    return (
        item_counts.groupBy("narrow", *group_keys)
        .agg(
            *exprs(
                "sum(count) AS staging_rows",
                "count(*) AS line_items",
                f"{differing_columns(left_out)} AS differing_columns",
            )
        )
        .where("line_items > 1")
        .drop("narrow")
    )


def double_counted(staged: DataFrame) -> DataFrame:
    """Find groups of line items that are identical after cleaning, with the overcounted value."""
    display_columns = (
        "transaction_number",
        "transaction_date",
        "area_name",
        "transaction_value_aed",
    )
    other_columns_hash = fingerprint(
        f"cast({name} AS string)"
        for name in CLEANING_EXPRS
        if name not in display_columns
    )
    excess_value = f"try_cast(try_multiply(transaction_value_aed, line_items - 1) AS {WHOLE_NUMBER})"
    return (
        _filter_duplicate_candidates(staged)
        .selectExpr(_FINGERPRINT_EXPR, *get_cleaning_exprs(*CLEANING_EXPRS))
        .selectExpr(*display_columns, f"{other_columns_hash} AS rest", "item")
        .groupBy(*display_columns, "rest")
        .agg(*exprs("count(DISTINCT item) AS line_items"))
        .where("line_items > 1")
        .selectExpr(*display_columns, "line_items", f"{excess_value} AS excess_value")
    )


def amendments(staged: DataFrame) -> DataFrame:
    """Find line items that differ in exactly one column from an item in an earlier export.

    Refreshes are insert-only, so the fact table holds both: ``source_row_hash`` and
    ``earlier_hash`` are their fingerprints, and ``excess_value`` is the earlier item's value.
    The ``finding`` is

    - ``respelled`` if the column holds the same number in a different format;
    - ``ambiguous`` if the deal has sibling lines that differ only in that column within one export,
      or if the item matches earlier items through several different columns; it may then be an
      additional line item, so it has no excess value;
    - ``amended`` otherwise.

    If several earlier items match, a ``respelled`` match takes precedence, then the most recent.
    """
    versions = materialize(_versions(staged))
    group_keys = ["column_name", *_HASH_HALVES]
    window_spec = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY first_export)"
    min_version = (
        f"min(struct(text, number, first_export, {FINGERPRINT}, value)) AS smallest"
    )
    previous_versions = (
        versions.groupBy(*group_keys, "first_export")
        .agg(*exprs("count(*) AS lines", min_version))
        .selectExpr(
            "*",
            f"lag(smallest) {window_spec} AS earlier",
            f"max(lines) {window_spec} AS siblings",
        )
        .where("earlier IS NOT NULL")
    )
    join_keys = [*group_keys, "first_export"]
    joined = lookup(
        versions,
        materialize(previous_versions),
        join_keys,
        ["earlier", "siblings"],
        spread_by=FINGERPRINT,
    )
    best_match = """min(struct(
        NOT coalesce(number = earlier.number, false) AS changed, -unix_date(earlier.first_export),
        column_name, text, siblings, earlier)) AS best"""
    finding = """CASE WHEN NOT best.changed THEN 'respelled'
                      WHEN best.siblings > 1 OR ways > 1 THEN 'ambiguous' ELSE 'amended' END"""
    return (
        joined.where("earlier IS NOT NULL")
        .groupBy("transaction_number", FINGERPRINT, "first_export")
        .agg(*exprs(best_match, "count(*) AS ways"))
        .selectExpr(
            "transaction_number",
            FINGERPRINT,
            f"best.earlier.{FINGERPRINT} AS earlier_hash",
            "best.column_name",
            "best.earlier.text AS earlier_value",
            "best.text AS later_value",
            "best.earlier.first_export AS earlier_export",
            "first_export AS later_export",
            f"{finding} AS finding",
            f"if({finding} = 'ambiguous', NULL, best.earlier.value) AS excess_value",
        )
    )


def column_audit(staged: DataFrame) -> DataFrame:
    """Count the line items that result from toggling each export column in the fingerprint.

    This needs 23 distinct counts. Unless the transaction number itself is excluded, rows can only
    merge or split within one number, so those deltas are computed only on rows that share a number.
    """
    deal_key = EXPORT_COLUMNS[0]
    total_counts = _count_identities(
        staged, {"all": _identity_sql(), deal_key: _identity_sql(deal_key)}
    )
    within_deal_deltas = _count_differences_within_deals(
        _filter_duplicate_candidates(staged)
    )
    counts = (
        add_placeholder_rows(
            union_all([total_counts, within_deal_deltas]), "column_name", EXPORT_COLUMNS
        )
        .groupBy("column_name")
        .agg(*exprs("coalesce(sum(count), 0) AS count"))
    )

    def count_sql(name: str) -> str:
        return f"max(if(column_name = '{name}', count, 0)) OVER ()"

    difference = f"count - if(column_name = '{deal_key}', {count_sql('all')}, 0)"
    return counts.selectExpr(
        "column_name",
        f"column_name IN {TRACKED_COLUMNS} AS tracked",
        f"{count_sql('all')} + {difference} AS line_items",
        f"{difference} AS difference",
    ).where(f"column_name IN {EXPORT_COLUMNS}")


def differing_columns(columns: Sequence[str]) -> str:
    """Build a SQL aggregate listing the columns that vary in a group, treating null as a value."""
    return join_matching_names(
        {c: f"min({c}) != max({c}) OR count({c}) NOT IN (0, count(*))" for c in columns}
    )


def _versions(staged: DataFrame) -> DataFrame:
    """Return a row per line item and varying column, for deals with new items in later exports.

    Each row has that column's ``text`` and ``number``, and the identity hash excluding the column.
    """
    deal_key, *mutable_columns = TRACKED_COLUMNS
    candidates = materialize(
        summarize_line_item_occurrences(
            _filter_duplicate_candidates(staged.where(f"NOT {is_missing(deal_key)}"))
        )
    )
    items = _with_identity_hashes(candidates, TRACKED_COLUMNS)
    deals = items.groupBy(deal_key).agg(
        *exprs(
            _varying_bitmask_sql(mutable_columns),
            "min(first_export) < max(first_export) AS grew",
        )
    )

    def version_sql(name: str) -> str:
        decimal_value = to_number(
            name if name in MEASURES else "string(NULL)", "decimal(38,10)"
        )
        hash_fields = ", ".join(
            f"{half} ^ {half}_of.{name} AS {half}" for half in _HASH_HALVES
        )
        return f"struct('{name}' AS column_name, {hash_fields}, {name} AS text, {decimal_value} AS number)"

    items_with_bitmask = lookup(
        items, materialize(deals.where("grew")), [deal_key], ["varying"], FINGERPRINT
    )
    return items_with_bitmask.where("varying > 0").selectExpr(
        deal_key,
        FINGERPRINT,
        "first_export",
        f"{CLEANING_EXPRS['transaction_value_aed']} AS value",
        _explode_varying_columns_sql(map(version_sql, mutable_columns)),
    )


def _count_differences_within_deals(staged: DataFrame) -> DataFrame:
    """Return signed counts that sum, per ``column_name``, to the line item delta from toggling it.

    A column that is constant within a deal has no effect on it, so each row is exploded only for
    the columns that vary in its deal.
    """
    deal_key, *other_columns = EXPORT_COLUMNS
    hashed = _with_identity_hashes(
        _normalize_for_comparison(staged, EXPORT_COLUMNS), EXPORT_COLUMNS
    )
    # Use the hash of the transaction number as a null-safe join key.
    row_hashes = materialize(
        hashed.drop(*EXPORT_COLUMNS).selectExpr("*", f"high_bits_of.{deal_key} AS deal")
    )
    varying_deals = materialize(
        row_hashes.groupBy("deal")
        .agg(*exprs(_varying_bitmask_sql(other_columns)))
        .where("varying > 0")
    )
    joined = skew_aware_join(row_hashes, varying_deals, ["deal"], BY_TASK)

    identity_structs = (
        f"struct('{name}' AS column_name, {_identity_sql(name)} AS item)"
        for name in other_columns
    )
    toggled_identities = joined.selectExpr(
        _explode_varying_columns_sql(identity_structs)
    ).select("column_name", "item.*")
    baseline_counts = (
        joined.select("varying", *_HASH_HALVES).distinct().groupBy("varying").count()
    )
    negated_count_structs = (
        f"struct('{name}' AS column_name, -count AS count)" for name in other_columns
    )
    toggled_counts = toggled_identities.distinct().groupBy("column_name").count()
    return toggled_counts.union(
        baseline_counts.selectExpr(_explode_varying_columns_sql(negated_count_structs))
    )


def _varying_bitmask_sql(columns: Sequence[str]) -> str:
    """Build the ``varying`` aggregate: a bitmask of the hashed columns that vary within a group."""
    bit_exprs = (
        f"if(min(high_bits_of.{name}) = max(high_bits_of.{name}), 0, {1 << bit_index})"
        for bit_index, name in enumerate(columns)
    )
    return f"{' + '.join(bit_exprs)} AS varying"


def _explode_varying_columns_sql(structs: Iterable[str]) -> str:
    """Build SQL that explodes the per-column ``structs`` whose bit is set in ``varying``."""
    return f"inline(filter(array({', '.join(structs)}), (_, place) -> getbit(varying, place) = 1))"


def _normalize_for_comparison(
    staged: DataFrame, columns: Sequence[str], *passthrough: str
) -> DataFrame:
    return staged.selectExpr(
        *(f"{compared(name)} AS {name}" for name in columns), *passthrough
    )


def _filter_duplicate_candidates(
    staged: DataFrame, key_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return a superset of the rows duplicated on ``key_columns``; most deals have only one row."""
    if "transaction_number" not in key_columns:
        return staged
    return prefilter_duplicates(staged, compared("transaction_number"))


def _with_identity_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the hashes that ``_identity_sql`` needs to rows already normalized for comparison.

    An identity hash is the XOR of one hash per tracked column, in two independent 64-bit halves.
    Adding or removing a column then takes one more XOR instead of rehashing the whole row.
    """

    def column_hashes_sql(half: str) -> str:
        hash_exprs = (
            f"xxhash64('{half} {c}', {c} IS NULL, {c}) AS {c}" for c in columns
        )
        return f"struct({', '.join(hash_exprs)}) AS {half}_of"

    def row_hash_sql(half: str) -> str:
        return (
            " ^ ".join(f"{half}_of.{name}" for name in TRACKED_COLUMNS) + f" AS {half}"
        )

    hashed = df.selectExpr("*", *map(column_hashes_sql, _HASH_HALVES))
    return hashed.selectExpr("*", *map(row_hash_sql, _HASH_HALVES))


def _identity_sql(toggled_column: str | None = None) -> str:
    """Build the identity hash SQL, adding ``toggled_column`` if untracked, else removing it."""
    hash_fields = (
        f"{half} ^ {half}_of.{toggled_column} AS {half}" if toggled_column else half
        for half in _HASH_HALVES
    )
    return f"struct({', '.join(hash_fields)})"


def _count_identities(
    staged: DataFrame, identity_exprs: Mapping[str, str]
) -> DataFrame:
    """Count the distinct values of each of ``identity_exprs``, keyed by ``column_name``."""
    hashed = _with_identity_hashes(
        _normalize_for_comparison(staged, EXPORT_COLUMNS), EXPORT_COLUMNS
    )
    distinct_identities = (
        to_long(hashed, identity_exprs).selectExpr("column_name", "value.*").distinct()
    )
    return distinct_identities.groupBy("column_name").count()
