"""Semantic model measures shared by all reports."""

SQFT_PER_SQM = "10.7639104D"

# A line item has a price when it has a value and a positive area.
HAS_PRICE = "transaction_value_aed IS NOT NULL AND actual_area_sqm > 0"
PRICED_VALUE = f"if({HAS_PRICE}, cast(transaction_value_aed AS double), NULL)"
PRICED_AREA = f"if({HAS_PRICE}, cast(actual_area_sqm AS double), NULL)"


def per_sqft(value: str, area_sqm: str) -> str:
    """Return the value per square foot, given an area in square metres."""
    return f"{value} / ({area_sqm} * {SQFT_PER_SQM})"


def percentage(part: str, total: str) -> str:
    """Return ``100 * part / total``, rounded half up to two decimals using integer arithmetic."""
    basis_points = f"(20000 * ({part}) + {total}) DIV nullif(2 * {total}, 0)"
    return f"cast(({basis_points}) * 0.01 AS decimal(5,2))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when the denominator is zero."""
    return f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"


LINE_PRICE = per_sqft(PRICED_VALUE, PRICED_AREA)

LINE_ITEMS = "count(*) AS line_items"
TRANSACTIONS = "count(DISTINCT transaction_number) AS transactions"
TOTAL_VALUE = "sum(transaction_value_aed) AS total_value"
PRICE_PER_SQFT = (
    per_sqft(f"sum({PRICED_VALUE})", f"sum({PRICED_AREA})") + " AS price_per_sqft"
)

# The four measures shown on every KPI card.
KPIS = (LINE_ITEMS, TRANSACTIONS, TOTAL_VALUE, PRICE_PER_SQFT)
