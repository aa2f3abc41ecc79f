"""Shared DuckDB SQL fragments that reimplement the library's rules without importing them."""

EXPORT_COLUMNS = """transaction_number instance_date group_en procedure_en is_offplan_en
    is_free_hold_en usage_en area_en prop_type_en prop_sb_type_en trans_value procedure_area
    actual_area rooms_en parking nearest_metro_en nearest_mall_en nearest_landmark_en total_buyer
    total_seller master_project_en project_en""".split()
NUMERIC_COLUMNS = [
    "trans_value",
    "procedure_area",
    "actual_area",
    "total_buyer",
    "total_seller",
]
DEAL_TYPE_COLUMNS = [
    "group_en",
    "procedure_en",
    "is_offplan_en",
    "is_free_hold_en",
    "usage_en",
]
TRACKED_COLUMNS = [
    name for name in EXPORT_COLUMNS if not name.startswith(("nearest_", "master_"))
]
# Each dimension's surrogate key, followed by its label columns.
DIMENSIONS = {
    "dim_area": ["area_id", "area_name"],
    "dim_property_type": ["property_type_id", "property_type", "property_subtype"],
    "dim_transaction_type": [
        "transaction_type_id",
        "transaction_group",
        "procedure_name",
        "is_offplan",
        "is_freehold",
        "usage_type",
    ],
    "dim_rooms": ["room_id", "room_type"],
    "dim_project": ["project_id", "project_name"],
}


def union_all(selects) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def fold(text: str) -> str:
    """Build SQL that normalizes ``text`` by trimming spaces only and converting to uppercase."""
    return f"upper(trim({text}, ' '))"


def missing(text: str) -> str:
    """Build a predicate that is true when ``text`` is null or blank."""
    return f"({text} IS NULL OR trim({text}, ' ') = '')"


def label(text: str, blank_label: str, na_markers: str = "NULL") -> str:
    """Build SQL that normalizes ``text`` and maps blanks and ``na_markers`` to default labels."""
    return f"""CASE WHEN {missing(text)} THEN '{blank_label}'
        WHEN {fold(text)} IN ({na_markers}) THEN 'DATA NOT CAPTURED' ELSE {fold(text)} END"""


def number(text: str, decimal_type: str = "DECIMAL(38,0)") -> str:
    """Build SQL that casts ``text`` to ``decimal_type``, or null if it is not a valid number."""
    is_valid = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return (
        f"CASE WHEN {is_valid} THEN try_cast(trim({text}, ' ') AS {decimal_type}) END"
    )


def parse_timestamp(text: str) -> str:
    """Build SQL that parses a timestamp, or null if it does not round-trip to the same string."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to two decimal places."""
    return (
        f"(round(10000 * ({numerator}) / nullif({denominator}, 0)) / 100)::DECIMAL(5,2)"
    )


def compared(column: str) -> str:
    """Build SQL that normalizes an export column for line item comparison."""
    if column == "transaction_number":
        return "trim(transaction_number, ' ')"
    return column if column in ["instance_date", *NUMERIC_COLUMNS] else fold(column)


def identity(columns: list[str]) -> str:
    """Build a composite key from the normalized values of ``columns``."""
    return f"[{', '.join(map(compared, columns))}]"


def varying_columns(columns: list[str]) -> str:
    """Build a SQL aggregate listing the columns with more than one distinct value in a group."""
    name_exprs = (
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in columns
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


ITEM_KEY = identity(TRACKED_COLUMNS)
FACT_ATTRIBUTES = """transaction_number, transaction_date, transaction_value_aed,
    procedure_area_sqm, actual_area_sqm, total_buyers, total_sellers, parking"""
CLEANED_COLUMNS = f"""
    trim(transaction_number, ' ') AS transaction_number,
    {parse_timestamp("instance_date")} AS transaction_date,
    {number("trans_value")} AS transaction_value_aed,
    {number("procedure_area")} AS procedure_area_sqm,
    {number("actual_area")} AS actual_area_sqm,
    {number("total_buyer")} AS total_buyers,
    {number("total_seller")} AS total_sellers,
    {label("parking", "NOT APPLICABLE", "'NA', 'N/A'")} AS parking,
    {fold("area_en")} AS area_name,
    {fold("prop_type_en")} AS property_type,
    {label("prop_sb_type_en", "NOT SPECIFIED")} AS property_subtype,
    {fold("group_en")} AS transaction_group,
    {fold("procedure_en")} AS procedure_name,
    {fold("is_offplan_en")} AS is_offplan,
    {fold("is_free_hold_en")} AS is_freehold,
    {fold("usage_en")} AS usage_type,
    {label("rooms_en", "NOT APPLICABLE", "'NA'")} AS room_type,
    {label("project_en", "NOT SPECIFIED")} AS project_name"""

STAGED_ITEMS = (
    f"(SELECT DISTINCT {ITEM_KEY} AS item, {CLEANED_COLUMNS} FROM transactions_staging)"
)
ALL_ITEMS = f"""(
    SELECT * EXCLUDE (from_delta, land_number), bool_and(from_delta) AS from_delta,
           min(land_number) AS land_number
    FROM (SELECT {ITEM_KEY} AS item, {CLEANED_COLUMNS}, true AS from_delta, {fold("land_number")} AS land_number
          FROM transactions_delta
          UNION ALL SELECT *, false, NULL FROM {STAGED_ITEMS})
    GROUP BY ALL)"""

_JOINS = "\n".join(
    f"LEFT JOIN (SELECT DISTINCT * FROM {name}) USING ({key})"
    for name, (key, *_) in DIMENSIONS.items()
)
STAR = f"(SELECT * FROM fact_transactions {_JOINS})"


def price_per_sqft(condition: str = "true") -> str:
    """Build a SQL aggregate for the price per square foot of the rows matching ``condition``."""
    row_filter = (
        f"transaction_value_aed IS NOT NULL AND actual_area_sqm > 0 AND {condition}"
    )
    return f"""(sum(transaction_value_aed) FILTER ({row_filter}))::DOUBLE
        / ((sum(actual_area_sqm) FILTER ({row_filter}))::DOUBLE * 10.7639104)"""


KPIS = f"""count(*) AS line_items, count(DISTINCT transaction_number) AS transactions,
    sum(transaction_value_aed) AS total_value, {price_per_sqft()} AS price_per_sqft"""


def label_slots(labels: list[str]) -> str:
    """Build a select list aliasing ``labels`` as ``label_1`` to ``label_5``, padded with nulls."""
    padded = [*labels, *["NULL::VARCHAR"] * (5 - len(labels))]
    return ", ".join(f"{expr} AS label_{index}" for index, expr in enumerate(padded, 1))
