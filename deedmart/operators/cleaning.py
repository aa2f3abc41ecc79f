"""Cleaning expressions and line item deduplication keys for staged rows.

A transaction can cover many properties, so its number is not a unique key. A line item is
identified by all tracked columns together: normalised text, the trimmed transaction number, and
the raw date and numeric values.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from deedmart.functions.conversions import to_number, to_timestamp
from deedmart.functions.keys import fingerprint
from deedmart.functions.text import fold, parking_label
from deedmart.schemas import CONVERTED_COLUMNS, LABELS, MEASURES, TRACKED_COLUMNS

# SQL expressions that derive the fact table's attributes and labels from a staged row.
CLEANING_EXPRS = {
    "transaction_number": "trim(transaction_number)",
    "transaction_date": to_timestamp("instance_date"),
    **{measure: to_number(source) for source, measure in MEASURES.items()},
    "parking": parking_label("parking"),
    **{name: label.expression for name, label in LABELS.items()},
}


def get_cleaning_exprs(*names: str) -> list[str]:
    """Return aliased SQL select expressions for the given attributes and labels."""
    return [f"{CLEANING_EXPRS[name]} AS {name}" for name in names]


def clean_rows(staged_df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Normalise text and safely cast values in staged rows, without dropping any rows."""
    return staged_df.selectExpr(*keep, *get_cleaning_exprs(*CLEANING_EXPRS))


def compared(column: str) -> str:
    """Return the SQL expression used to compare line items on a source column."""
    if column == "transaction_number":
        return CLEANING_EXPRS[column]
    return column if column in CONVERTED_COLUMNS else fold(column)


def line_item_fingerprint(key_columns: Iterable[str] = TRACKED_COLUMNS) -> str:
    """Return the SQL expression for a staged row's line item fingerprint."""
    return fingerprint(map(compared, key_columns))
