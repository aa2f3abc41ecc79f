"""Detail reports on individual line items, transactions and labels."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from deedmart.functions import exprs, measures
from deedmart.functions.text import is_missing, proper_case
from deedmart.operators.reshape import to_long, union_all
from deedmart.operators.sieve import prefilter_duplicates
from deedmart.operators.star import Star, filter_month_range
from deedmart.schemas import DIMENSIONS, FACT_ATTRIBUTES, LABELS

STAR_VIEW = "transactions_star"
DRILL_LABELS = (
    "procedure_name",
    "property_type",
    "property_subtype",
    "room_type",
    "project_name",
)


def publish_view(star: Star, name: str = STAR_VIEW, display: bool = False) -> DataFrame:
    """Register and return the temporary view ``name``: every fact with all its dimension labels.

    Labels are returned as stored, or in Proper Case if ``display`` is true.
    """
    label_exprs = (
        f"{proper_case(label) if display else label} AS {label}" for label in LABELS
    )
    star.rows(LABELS).selectExpr(
        "fact_id", *FACT_ATTRIBUTES, *label_exprs
    ).createOrReplaceTempView(name)
    return star.fact.sparkSession.table(name)


def month_slice(fact_df: DataFrame, year: int, month: int) -> DataFrame:
    """Return the fact rows for one calendar month, using the stored local time."""
    return filter_month_range(fact_df, date(year, month, 1), months=1)


def drill_through(star: Star, cell: Mapping[str, object]) -> DataFrame:
    """Return the line items behind one KPI cell; ``cell`` maps each attribute to its value."""
    line_items_df = star.rows(
        DRILL_LABELS, slicers={name: [value] for name, value in cell.items()}
    )
    return line_items_df.selectExpr(
        "fact_id",
        "transaction_number",
        "transaction_date",
        *DRILL_LABELS,
        "parking",
        "transaction_value_aed",
        "actual_area_sqm",
        f"{measures.LINE_PRICE} AS price_per_sqft",
    )


def multi_property_deals(fact_df: DataFrame) -> DataFrame:
    """Return one aggregated row for each transaction with more than one line item."""
    keyed_df = fact_df.where(f"NOT {is_missing('transaction_number')}")
    value_sort_key = (
        "struct(transaction_value_aed IS NULL, -transaction_value_aed, fact_id)"
    )
    return (
        prefilter_duplicates(keyed_df, "transaction_number")
        .groupBy("transaction_number")
        .agg(
            *exprs(
                measures.LINE_ITEMS,
                "count(DISTINCT area_id) AS areas",
                "count(DISTINCT project_id) AS projects",
                measures.TOTAL_VALUE,
                "sum(actual_area_sqm) AS total_area_sqm",
                "min(transaction_date) AS first_date",
                f"min({value_sort_key}).fact_id AS largest_fact_id",
            )
        )
        .where("line_items > 1")
    )


def display_labels(star: Star) -> DataFrame:
    """Return every stored label with its Proper Case form, which is for display only."""
    labels_df = union_all(
        to_long(star.members(dimension), {name: name for name in dimension.label_names})
        for dimension in DIMENSIONS
    ).toDF("attribute", "label")
    distinct_df = labels_df.where("label IS NOT NULL").distinct()
    return distinct_df.selectExpr("*", f"{proper_case('label')} AS display_label")
