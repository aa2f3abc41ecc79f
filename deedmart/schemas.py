"""Explicit schemas for the CSV exports and warehouse tables. No schema is inferred from data."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from deedmart.functions.conversions import WHOLE_NUMBER
from deedmart.functions.text import fold, optional_label, rooms_label

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def validate_new_column_names(names: Iterable[str], reserved: Collection[str]) -> None:
    """Raise ``ValueError`` if any name is ``reserved`` or is not a lower-case identifier."""
    for name in names:
        if name in reserved or not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a free, lower-case column name.")


@dataclass(frozen=True)
class ExportField:
    """A CSV export field with its type and length constraints in the typed raw table."""

    name: str
    raw_type: str = "string"
    max_length: int | None = None


# The fields of an export, in file order.
EXPORT_FIELDS = (
    ExportField("transaction_number", max_length=100),
    ExportField("instance_date", "timestamp_ntz"),
    ExportField("group_en", max_length=100),
    ExportField("procedure_en", max_length=150),
    ExportField("is_offplan_en", max_length=50),
    ExportField("is_free_hold_en", max_length=50),
    ExportField("usage_en", max_length=100),
    ExportField("area_en", max_length=150),
    ExportField("prop_type_en", max_length=100),
    ExportField("prop_sb_type_en", max_length=100),
    ExportField("trans_value", "decimal(18,2)"),
    ExportField("procedure_area", "decimal(18,2)"),
    ExportField("actual_area", "decimal(18,2)"),
    ExportField("rooms_en", max_length=100),
    ExportField("parking", max_length=100),
    ExportField("nearest_metro_en", max_length=150),
    ExportField("nearest_mall_en", max_length=150),
    ExportField("nearest_landmark_en", max_length=150),
    ExportField("total_buyer", WHOLE_NUMBER),
    ExportField("total_seller", WHOLE_NUMBER),
    ExportField("master_project_en", max_length=250),
    ExportField("project_en", max_length=250),
)
EXPORT_COLUMNS = tuple(field.name for field in EXPORT_FIELDS)

# Maps numeric export columns to fact table measures.
MEASURES = {
    "trans_value": "transaction_value_aed",
    "procedure_area": "procedure_area_sqm",
    "actual_area": "actual_area_sqm",
    "total_buyer": "total_buyers",
    "total_seller": "total_sellers",
}
CONVERTED_COLUMNS = ("instance_date", *MEASURES)
DESCRIPTIVE_COLUMNS = tuple(
    name
    for name in EXPORT_COLUMNS
    if name not in ("transaction_number", *CONVERTED_COLUMNS)
)

# Too often null to model, so excluded from the star schema and the line item fingerprint.
SPARSE_COLUMNS = (
    "nearest_metro_en",
    "nearest_mall_en",
    "nearest_landmark_en",
    "master_project_en",
)
TRACKED_COLUMNS = tuple(name for name in EXPORT_COLUMNS if name not in SPARSE_COLUMNS)


@dataclass(frozen=True)
class Label:
    """A dimension label column with its source export column and cleaning rule."""

    name: str
    source: str
    rule: Callable[[str], str] = fold

    @property
    def expression(self) -> str:
        """The SQL expression that derives the label from a staged row."""
        return self.rule(self.source)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a bigint surrogate key and the labels that form its natural key."""

    name: str
    key: str
    labels: tuple[Label, ...]

    @property
    def label_names(self) -> list[str]:
        return [label.name for label in self.labels]

    @property
    def sources(self) -> list[str]:
        return [label.source for label in self.labels]

    @property
    def required_sources(self) -> list[str]:
        """Source columns with no default label. A row with a null in one matches no member."""
        return [label.source for label in self.labels if label.rule is fold]

    @property
    def columns(self) -> Columns:
        return {self.key: "bigint", **dict.fromkeys(self.label_names, "string")}


AREA = Dimension("dim_area", "area_id", (Label("area_name", "area_en"),))
PROPERTY_TYPE = Dimension(
    "dim_property_type",
    "property_type_id",
    (
        Label("property_type", "prop_type_en"),
        Label("property_subtype", "prop_sb_type_en", optional_label),
    ),
)
TRANSACTION_TYPE = Dimension(
    "dim_transaction_type",
    "transaction_type_id",
    (
        Label("transaction_group", "group_en"),
        Label("procedure_name", "procedure_en"),
        Label("is_offplan", "is_offplan_en"),
        Label("is_freehold", "is_free_hold_en"),
        Label("usage_type", "usage_en"),
    ),
)
ROOMS = Dimension(
    "dim_rooms", "room_id", (Label("room_type", "rooms_en", rooms_label),)
)
PROJECT = Dimension(
    "dim_project", "project_id", (Label("project_name", "project_en", optional_label),)
)
# The project dimension grows with the fact table, so it is joined last.
DIMENSIONS = (AREA, PROPERTY_TYPE, TRANSACTION_TYPE, ROOMS, PROJECT)
LABELS = {label.name: label for dimension in DIMENSIONS for label in dimension.labels}
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
REQUIRED_COLUMNS = tuple(
    name for dimension in DIMENSIONS for name in dimension.required_sources
)

RECORD: Columns = dict.fromkeys(EXPORT_COLUMNS, "string")
STAGING: Columns = {**RECORD, "export_date": "date"}
TYPED_RAW: Columns = {field.name: field.raw_type for field in EXPORT_FIELDS}

# Load audit tables.
LANDED_FILE: Columns = {
    "path": "string",
    "size_bytes": "bigint",
    "modified_millis": "bigint",
}
QUARANTINE: Columns = {
    "file_name": "string",
    "position": "bigint",
    "line": "string",
    "reason": "string",
    "column_name": "string",
}
LOAD_REPORT: Columns = {
    "file_name": "string",
    "rows_parsed": "bigint",
    "rows_loaded": "bigint",
    "errors_seen": "bigint",
    "first_error": "string",
    "rows_before": "bigint",
    "rows_after": "bigint",
}
NULL_PROFILE: Columns = {
    "file_name": "string",
    "column_name": "string",
    "null_count": "bigint",
    "null_pct": "decimal(5,2)",
    "na_count": "bigint",
}
RECORD_COUNTS: Columns = {
    "file_name": "string",
    "data_lines": "bigint",
    "records": "bigint",
    "repeated_numbers": "bigint",
}

FACT_TABLE = "fact_transactions"
FINGERPRINT = "source_row_hash"
FACT_ATTRIBUTES: Columns = {
    "transaction_number": "string",
    "transaction_date": "timestamp_ntz",
    **dict.fromkeys(MEASURES.values(), WHOLE_NUMBER),
    "parking": "string",
}
FACT: Columns = {
    "fact_id": "bigint",
    **FACT_ATTRIBUTES,
    **dict.fromkeys(FOREIGN_KEYS, "bigint"),
    FINGERPRINT: "string",
}
# Fact tables built by this package are partitioned by month start date.
FACT_MONTH = "transaction_month"
STORED_FACT: Columns = {**FACT, FACT_MONTH: "date"}

GRANTS: Columns = {"principal": "string", "area_id": "bigint"}

# Task names and states as they appear in the run history.
REFRESH_TASK = "TASK_REFRESH_DW"
VALIDATE_TASK = "TASK_VALIDATE_DW"
EXECUTING = "EXECUTING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
TASK_RUNS: Columns = {
    "run_id": "bigint",
    "task_name": "string",
    "state": "string",
    "scheduled_time": "timestamp_ntz",
    "completed_time": "timestamp_ntz",
    "error_message": "string",
}
