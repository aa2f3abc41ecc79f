"""Parse CSV lines into string records, and convert those records to typed rows.

Parsed lines keep their input columns and gain the export's fields, a ``reason`` and a
``column_name``. A line with a null ``reason`` is accepted; any other is rejected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from deedmart.functions.conversions import to_number, to_timestamp
from deedmart.schemas import EXPORT_COLUMNS, EXPORT_FIELDS, ExportField, to_ddl

ACCEPTED = "reason IS NULL"
REJECTED = "reason IS NOT NULL"
MALFORMED = "malformed"

# RFC 4180: a field is either fully quoted, with inner quotes doubled, or has no quotes or commas.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_STRIP_CARRIAGE_RETURN = (
    r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line"
)

# Lines never contain a line feed, so setting an option to one disables it. As a result, only
# unquoted empty fields are null, and a quote can only be escaped by another quote.
_CSV_OPTIONS = r"""map('escape', '"', 'emptyValue', '',
    'nullValue', '\n', 'lineSep', '\n', 'charToEscapeQuoteEscaping', '\n')"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest with ``split_fields``."""
    return split_fields(lines.where(r"ltrim(line) NOT IN ('', '\r')"))


def split_fields(lines: DataFrame, fields: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Split each ``line`` into string ``fields`` by position, dropping a trailing carriage return.

    An empty field is null unless it is quoted. A line with invalid quoting or the wrong number of
    fields is marked ``malformed`` and gets null fields.
    """
    line_pattern = rf"^(?:{_FIELD},){{{len(fields) - 1}}}+{_FIELD}\z"
    record_expr = (
        f"from_csv(line, '{to_ddl(dict.fromkeys(fields, 'string'))}', {_CSV_OPTIONS})"
    )
    return (
        lines.selectExpr("* EXCEPT (line)", _STRIP_CARRIAGE_RETURN)
        .selectExpr(
            "*", f"if(line RLIKE r'{line_pattern}', NULL, '{MALFORMED}') AS reason"
        )
        # Inside a generator the parser runs once per line; in a projection, it would be duplicated
        # into every downstream predicate on a field.
        .selectExpr("*", f"inline(array(if({ACCEPTED}, {record_expr}, NULL)))")
        .selectExpr("*", "cast(NULL AS string) AS column_name")
    )


def split_any_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a variable-length ``fields`` array; null if its quoting is invalid."""
    raw_fields_expr = f"regexp_extract_all(line || ',', r'({_FIELD}),', 1)"
    unquote_expr = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    value_expr = (
        f"""if(startswith(field, '"'), {unquote_expr}, if(field = '', NULL, field))"""
    )
    is_well_formed = rf"line RLIKE r'^(?:{_FIELD},)*+{_FIELD}\z'"
    fields_expr = f"if({is_well_formed}, transform({raw_fields_expr}, field -> {value_expr}), NULL) AS fields"
    return lines.selectExpr("* EXCEPT (line)", _STRIP_CARRIAGE_RETURN).selectExpr(
        "*", fields_expr
    )


def name_fields(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Map each line's ``fields`` to ``columns`` using its file's header, case-insensitively.

    ``headers`` has one row per ``path``. Columns missing from the header are null. A line is
    malformed if the header is invalid or their field counts differ.
    """
    column_positions_df = headers.selectExpr(
        "path", "if(ltrim(line) = '', NULL, fields) AS names"
    ).selectExpr(
        "path",
        "size(names) AS width",
        f"transform(array({', '.join(map(repr, columns))}), wanted ->"
        " int(array_position(transform(names, name -> lower(name)), wanted)) - 1) AS places",
    )
    return lines.join(broadcast(column_positions_df), "path").selectExpr(
        "* EXCEPT (fields, width, places)",
        f"if(size(fields) = width AND width > 0, NULL, '{MALFORMED}') AS reason",
        *(
            f"get(fields, places[{index}]) AS {name}"
            for index, name in enumerate(columns)
        ),
        "cast(NULL AS string) AS column_name",
    )


def check_types(parsed_df: DataFrame) -> DataFrame:
    """Mark records that violate the raw schema as rejected, naming the first invalid column."""
    case_branches = " ".join(map(_type_error_branch, EXPORT_FIELDS))
    return parsed_df.selectExpr("*", f"CASE {case_branches} END AS misfit").selectExpr(
        "* EXCEPT (reason, column_name, misfit)",
        "coalesce(reason, misfit[0]) AS reason",
        "misfit[1] AS column_name",
    )


def typed_rows(checked: DataFrame) -> DataFrame:
    """Return the records that ``check_types`` accepted, with dates and numbers converted."""
    return checked.where(ACCEPTED).selectExpr(
        "file_name",
        *(f"{_conversion_expr(field)} AS {field.name}" for field in EXPORT_FIELDS),
    )


def _conversion_expr(field: ExportField) -> str:
    if field.raw_type == "string":
        return field.name
    if field.raw_type == "timestamp_ntz":
        return to_timestamp(field.name)
    return to_number(field.name, field.raw_type)


def _type_error_branch(field: ExportField) -> str:
    """Build the CASE branch that returns the rejection reason and column for an invalid value."""
    if field.raw_type == "string":
        reason = "too_long"
        condition = f"length({field.name}) > {field.max_length}"
    else:
        reason = "bad_date" if field.raw_type == "timestamp_ntz" else "bad_number"
        condition = f"{field.name} IS NOT NULL AND {_conversion_expr(field)} IS NULL"
    return f"WHEN {condition} THEN array('{reason}', '{field.name}')"
