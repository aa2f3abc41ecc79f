"""The semantic model: a fact with its five dimensions, sliced and labelled on demand."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from deedmart.functions.conversions import period_start
from deedmart.operators.dimensions import Members
from deedmart.operators.lookup import lookup_lazily
from deedmart.schemas import DIMENSIONS, FACT_MONTH, LABELS

# Slicer choices: the values chosen per attribute. A slicer with nothing chosen passes every row.
Slicers = Mapping[str, Collection]

CALENDAR = {
    "year": "year(transaction_date)",
    "quarter": period_start("quarter", "transaction_date"),
    "month": period_start("month", "transaction_date"),
}
ATTRIBUTES = (*LABELS, *CALENDAR)

_MONTHS_PER_PERIOD = {"year": 12, "quarter": 3, "month": 1}


@dataclass(frozen=True)
class Star:
    """A fact, and a function that gives the rows of each dimension.

    Nothing is assumed to enforce keys: dimension rows may repeat, and a fact's key may be null or
    unknown. Every fact still counts exactly once, with null labels where no member is found.
    """

    fact: DataFrame
    members: Members

    def where(self, condition: Column | str) -> "Star":
        """The star of the facts that meet a condition on the fact's own columns."""
        return replace(self, fact=self.fact.where(condition))

    def rows(
        self, attributes: Iterable[str] = (), slicers: Slicers | None = None
    ) -> DataFrame:
        """The facts that pass ``slicers``, with ``attributes`` (labels or calendar parts) added.

        Only the dimensions that are named get joined, and each slicer applies before the next join.
        """
        slicers = {name: values for name, values in (slicers or {}).items() if values}
        wanted = {*attributes, *slicers}
        if unknown := wanted.difference(ATTRIBUTES):
            raise ValueError(
                f"Unknown attributes {sorted(unknown)}; choose from {ATTRIBUTES}."
            )

        rows = self.fact
        for period in CALENDAR:
            if period in wanted:
                rows = rows.selectExpr("*", f"{CALENDAR[period]} AS {period}")
                rows = _apply_slicers(rows, slicers, [period])
            if period in slicers and None not in slicers[period]:
                rows = filter_month_range(
                    rows, *_get_covering_month_range(period, slicers[period])
                )
        for dimension in DIMENSIONS:
            if labels := [name for name in dimension.label_names if name in wanted]:
                rows = lookup_lazily(
                    rows, self.members(dimension), dimension.key, labels
                )
                rows = _apply_slicers(rows, slicers, labels)
        return rows


def filter_month_range(fact: DataFrame, start: date, months: int) -> DataFrame:
    """The facts of some ``months`` from ``start``, the first day of a month, on.

    They are asked for as a range of the stored month, so that no other month's files are opened. A
    fact without that column has to be scanned whole.
    """
    column = FACT_MONTH if FACT_MONTH in fact.columns else "transaction_date"
    first = f"DATE '{start.isoformat()}'"
    return fact.where(
        f"{column} >= {first} AND {column} < add_months({first}, {months:d})"
    )


def is_chosen(attribute: str, values: Collection) -> Column:
    """Whether a row's attribute is among ``values``. A null one is only if ``None`` is chosen."""
    if isinstance(values, str):
        raise TypeError(
            f"Give the choices for {attribute} as a list, not as one string."
        )
    listed = expr(attribute).isin([value for value in values if value is not None])
    return listed | isnull(attribute) if None in values else listed


def _apply_slicers(
    rows: DataFrame, slicers: Slicers, attributes: Iterable[str]
) -> DataFrame:
    for name in attributes:
        if name in slicers:
            rows = rows.where(is_chosen(name, slicers[name]))
    return rows


def _get_covering_month_range(period: str, chosen: Collection) -> tuple[date, int]:
    """The start and the number of months of the stretch that covers all chosen periods."""
    starts = [
        date(int(value), 1, 1) if period == "year" else date.fromisoformat(str(value))
        for value in chosen
    ]
    first, last = min(starts), max(starts)
    return (
        first,
        12 * (last.year - first.year)
        + last.month
        - first.month
        + _MONTHS_PER_PERIOD[period],
    )
