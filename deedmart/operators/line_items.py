"""Transform staged rows into fact rows: fingerprint, deduplicate and assign ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.conversions import period_start
from deedmart.functions.keys import extend_fingerprint
from deedmart.functions.text import fold
from deedmart.operators.cleaning import get_cleaning_exprs, line_item_fingerprint
from deedmart.operators.dimensions import foreign_key
from deedmart.operators.reshape import add_missing_text_columns
from deedmart.schemas import (
    DIMENSIONS,
    FACT_MONTH,
    FINGERPRINT,
    FOREIGN_KEYS,
    MEASURES,
    TRACKED_COLUMNS,
)

STORED_MONTH = f"{period_start('month', 'transaction_date')} AS {FACT_MONTH}"


def line_items(
    staged_df: DataFrame,
    identity_columns: Sequence[str] = TRACKED_COLUMNS,
    extra_columns: Sequence[str] = (),
    extra_identity_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per line item, with all fact table columns except ``fact_id``.

    Map-side deduplication runs before the only shuffle, so heavy duplication causes no skew. Labels
    are also replaced with keys before the shuffle. Duplicates may differ in ``extra_columns`` that
    are not in ``extra_identity_columns``; the smallest normalised value is kept, or null if
    ``staged_df`` lacks the column.
    """
    fingerprint_expr = extend_fingerprint(
        line_item_fingerprint(identity_columns), extra_identity_columns
    )
    keyed_df = add_missing_text_columns(staged_df, extra_columns).selectExpr(
        f"{fingerprint_expr} AS {FINGERPRINT}",
        *get_cleaning_exprs("transaction_date", "transaction_number", "parking"),
        *MEASURES,
        *(f"{foreign_key(dimension)} AS {dimension.key}" for dimension in DIMENSIONS),
        *(f"{fold(name)} AS {name}" for name in extra_columns),
    )
    # These columns are functionally dependent on the full identity. Grouping by them too avoids a
    # string aggregate, which would make Spark use sort aggregation instead of hash aggregation.
    dependent_columns = [
        "transaction_date",
        "transaction_number",
        "parking",
        *MEASURES,
        *FOREIGN_KEYS,
    ]
    group_keys = (
        dependent_columns if set(identity_columns) >= set(TRACKED_COLUMNS) else []
    )
    deduplicated_df = keyed_df.groupBy(FINGERPRINT, *group_keys).agg(
        *exprs("count(*) AS _copies"),
        *exprs(
            *(
                f"first({name}) AS {name}"
                for name in dependent_columns
                if name not in group_keys
            )
        ),
        *exprs(*(f"min({name}) AS {name}" for name in extra_columns)),
    )
    return deduplicated_df.sortWithinPartitions(FINGERPRINT).selectExpr(
        f"* EXCEPT (_copies, {', '.join(MEASURES)})",
        STORED_MONTH,
        *get_cleaning_exprs(*MEASURES.values()),
    )


def with_fact_ids(line_items_df: DataFrame, last_id: int) -> DataFrame:
    """Assign unique ids above ``last_id``. Allowing gaps avoids a global sort and a second pass.

    Ids are sequential within a partition. ``line_items`` sorts each partition deterministically, so
    a task retried after executor loss assigns the same ids.
    """
    return line_items_df.selectExpr(
        f"{last_id}L + 1 + monotonically_increasing_id() AS fact_id", "*"
    )
