"""DuckDB SQL equivalents of the queries in ``queries.loading``."""

from deedmart.queries import common_sql as sql
from deedmart.queries.common_sql import EXPORT_COLUMNS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_FIELDS = ", ".join(
    f"fields[{i}] AS {name}" for i, name in enumerate(EXPORT_COLUMNS, 1)
)

PARSED_LINES = f"""(
    WITH lines AS (
        SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
        FROM export_lines WHERE line_no != 1),
    split AS (
        SELECT *, regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1) AS raw
        FROM lines WHERE trim(line, ' ') != ''),
    unquoted AS (
        SELECT *, len(raw) = 22 AND array_to_string(raw, ',') = line AS is_record,
               [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
                FOR f IN raw] AS fields
        FROM split)
    SELECT file_name, line_no, line, is_record, {_FIELDS} FROM unquoted)"""


def _cast_column(name: str) -> str:
    if name in sql.NUMERIC_COLUMNS:
        return sql.number(
            name, "DECIMAL(38,0)" if name.startswith("total") else "DECIMAL(18,2)"
        )
    return sql.parse_timestamp(name) if name == "instance_date" else name


def _failure(name: str) -> str:
    if _cast_column(name) != name:
        reason = "bad_number" if name in sql.NUMERIC_COLUMNS else "bad_date"
        return f"WHEN {name} IS NOT NULL AND {_cast_column(name)} IS NULL THEN ['{reason}', '{name}']"
    max_lengths = dict(
        procedure=150, area=150, nearest=150, master=250, project=250
    ) | {"is": 50}
    max_length = max_lengths.get(name.split("_")[0], 100)
    return f"WHEN length({name}) > {max_length} THEN ['too_long', '{name}']"


CHECKED_LINES = f"""(
    SELECT *, CASE WHEN NOT is_record THEN ['malformed', NULL]
                   {" ".join(map(_failure, EXPORT_COLUMNS))} END AS failure
    FROM {PARSED_LINES})"""

LOAD_RAW_TRANSACTIONS = f"""
SELECT {", ".join(f"{_cast_column(name)} AS {name}" for name in EXPORT_COLUMNS)}
FROM {CHECKED_LINES} WHERE failure IS NULL"""

LOAD_STAGING = (
    f"SELECT * EXCLUDE (line_no, line, is_record) FROM {PARSED_LINES} WHERE is_record"
)

EXPORTS_TO_KPIS = f"""
SELECT area_name, {sql.KPIS}
FROM (SELECT DISTINCT {sql.ITEM_KEY}, {sql.CLEANED_COLUMNS} FROM ({LOAD_STAGING}))
GROUP BY area_name"""

_FIELDS_BY_HEADER = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}"
    for name in [*EXPORT_COLUMNS, "land_number"]
)
INGEST_CHANGING_EXPORTS = f"""
WITH lines AS (
    SELECT file_name, line_no,
           regexp_replace(if(line_no = 1, ltrim(line, chr(65279)), line), '\\r$', '') AS text
    FROM export_lines),
split AS (
    SELECT file_name, line_no, regexp_extract_all(text || ',', '({_FIELD_PATTERN}),', 1) AS raw,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN raw] AS fields
    FROM lines WHERE trim(text, ' ') != '' AND array_to_string(raw, ',') = text),
headers AS (SELECT file_name, [lower(f) FOR f IN fields] AS names FROM split WHERE line_no = 1),
records AS (
    SELECT {_FIELDS_BY_HEADER} FROM split JOIN headers USING (file_name)
    WHERE line_no != 1 AND len(fields) = len(names))
SELECT transaction_number, transaction_date, transaction_value_aed, area_name, land_number
FROM (SELECT {sql.ITEM_KEY}, {sql.CLEANED_COLUMNS}, min({sql.fold("land_number")}) AS land_number
      FROM records GROUP BY ALL)"""

# Omits first_error because the message text is implementation-specific.
LOAD_REPORT = f"""
SELECT file_name, count(line) AS rows_parsed, count(line) - count(failure) AS rows_loaded,
       count(failure) AS errors_seen,
       (sum(count(line) - count(failure)) OVER files - rows_loaded)::BIGINT AS rows_before,
       (sum(count(line) - count(failure)) OVER files)::BIGINT AS rows_after
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN {CHECKED_LINES} USING (file_name)
GROUP BY file_name WINDOW files AS (ORDER BY file_name)"""

LOAD_REJECTS = f"""
SELECT file_name, line, failure[1] AS reason, failure[2] AS column_name
FROM {CHECKED_LINES} WHERE failure IS NOT NULL"""

EXPORT_FILE_STATS = f"""
WITH files AS (
    SELECT file_name, sum(strlen(line) + 1)::BIGINT AS size_bytes,
           min(line) FILTER (line_no = 1) AS header
    FROM export_lines GROUP BY file_name)
SELECT file_name, size_bytes, count(line) AS data_lines, count(*) FILTER (is_record) AS records,
       coalesce(len(string_split(header, ',')), 0)::INT AS header_fields,
       lower(translate(header, chr(65279) || chr(13) || '"', ''))
           IS NOT DISTINCT FROM '{",".join(EXPORT_COLUMNS)}' AS header_ok,
       records - count(DISTINCT [transaction_number]) FILTER (is_record) AS repeated_numbers
FROM files LEFT JOIN {PARSED_LINES} USING (file_name)
GROUP BY file_name, size_bytes, header"""

EXPORT_NULL_PROFILE = f"""
SELECT file_name, column_name, count(*) FILTER (coalesce(value, '') = '') AS null_count,
       {sql.percent("null_count", "count(*)")} AS null_pct,
       count(*) FILTER (value = 'NA') AS na_count
FROM ({LOAD_STAGING}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(EXPORT_COLUMNS)}))
GROUP BY file_name, column_name HAVING null_count + na_count > 0"""

LATEST_LOADED_ROWS = f"""
SELECT transaction_number, instance_date, area_en, trans_value, rooms_en, parking
FROM ({LOAD_RAW_TRANSACTIONS})
ORDER BY instance_date DESC NULLS FIRST, transaction_number, area_en, trans_value, rooms_en, parking
LIMIT 5"""
