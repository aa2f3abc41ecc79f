"""Loaders that append CSV exports to the all-string staging table or the typed raw table.

Invalid lines are quarantined and never fail a load. Source files are not moved or modified. The
landing zone tracks loaded files instead, and later runs skip the unchanged ones. The load history
is written last and acts as the commit: an interrupted load is retried under the same load ID,
overwriting any partial output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr

from deedmart import schemas
from deedmart.functions import exprs
from deedmart.operators import records
from deedmart.operators.records import ACCEPTED, MALFORMED, REJECTED
from deedmart.operators.reshape import union_all
from deedmart.profiling import exports as export_profile
from deedmart.runtime import run_concurrently, scratch_scope, materialize
from deedmart.sources.export_files import (
    drop_headers,
    find_header_positions,
    select_headers,
    read_new_files,
)
from deedmart.sources.landing_zone import LandingZone
from deedmart.sources.table import LOAD_ID, Table

PREVIEW_COLUMNS = (
    "transaction_number",
    "instance_date",
    "area_en",
    "trans_value",
    "rooms_en",
    "parking",
)


@dataclass(frozen=True)
class RowFormat:
    """A landing table's schema and the steps that parse lines into its rows.

    ``split`` parses each line independently. ``screen`` takes the parsed data lines and headers
    and determines which lines are accepted. ``to_rows`` converts the accepted lines to rows.
    """

    columns: schemas.Columns
    split: Callable[[DataFrame], DataFrame]
    to_rows: Callable[[DataFrame], DataFrame]
    screen: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def build_text_format(
    extra_columns: Sequence[str] = (), by_header: bool = False
) -> RowFormat:
    """Build the staging format for files with ``extra_columns`` after the standard fields.

    With ``by_header``, fields are mapped by header name, so a file may have any subset of these
    columns in any order. The export date comes from the file name, falling back to the load date.
    """
    schemas.validate_new_column_names(
        extra_columns, {*schemas.STAGING, *schemas.QUARANTINE, LOAD_ID}
    )
    file_date_expr = r"try_cast(regexp_substr(file_name, r'\d{4}-\d\d-\d\d') AS date)"
    export_date_expr = f"coalesce({file_date_expr}, current_date()) AS export_date"
    columns = {**schemas.STAGING, **dict.fromkeys(extra_columns, "string")}
    fields = (*schemas.EXPORT_COLUMNS, *extra_columns)

    def to_rows(validated_df: DataFrame) -> DataFrame:
        return validated_df.where(ACCEPTED).selectExpr("*", export_date_expr)

    if by_header:
        map_by_header = partial(records.name_fields, columns=fields)
        return RowFormat(columns, records.split_any_fields, to_rows, map_by_header)
    return RowFormat(columns, partial(records.split_fields, fields=fields), to_rows)


ALL_TEXT = build_text_format()
TYPED = RowFormat(
    schemas.TYPED_RAW,
    lambda lines_df: records.check_types(records.split_fields(lines_df)),
    records.typed_rows,
)


def load_new_files(
    zone: LandingZone,
    source_path: str,
    row_format: RowFormat = ALL_TEXT,
    profile: bool = False,
) -> int:
    """Load new or modified files from ``source_path`` and return the load ID.

    If there are none, no load is created and the returned ID reads as empty. Raises
    ``FileNotFoundError`` if ``source_path`` does not exist.
    """
    if lines_df := read_new_files(
        zone.spark, source_path, loaded=zone.committed_files()
    ):
        return load_lines(zone, lines_df, row_format, profile)
    zone.ensure_table(row_format.columns)
    return zone.history.next_load()


def load_lines(
    zone: LandingZone, lines_df: DataFrame, row_format: RowFormat, profile: bool = False
) -> int:
    """Append the lines of complete files to the landing zone as one load and return its ID.

    The files are read and parsed once, into a scratch table from which all outputs are derived.
    With ``profile``, each export's nulls and duplicate transaction numbers are recorded first.
    """
    zone.ensure_table(row_format.columns)
    load_id = zone.history.next_load()
    if zone.transactions.next_load() > load_id + 1:
        raise RuntimeError(
            f"The load history of {zone.root} lacks loads that its table holds."
        )

    def write_tables(*outputs: tuple[Table, DataFrame]) -> None:
        writes = (partial(table.overwrite_load, df, load_id) for table, df in outputs)
        run_concurrently(zone.spark, *writes)

    parsed_df = row_format.split(lines_df)
    if not row_format.screen:
        parsed_df = parsed_df.withColumn("line", expr(f"if({REJECTED}, line, NULL)"))
    with scratch_scope(zone.spark):
        parsed_df = materialize(parsed_df)
        files_df = find_header_positions(parsed_df)
        validated_df = drop_headers(parsed_df, files_df).where(
            "ltrim(line) IS DISTINCT FROM ''"
        )
        if row_format.screen:
            validated_df = row_format.screen(
                validated_df, select_headers(parsed_df, files_df)
            )
        if profile:
            profile_input_df = validated_df.withColumn(
                "reason", expr(f"if(reason = '{MALFORMED}', '', NULL)")
            )
            write_tables(
                (zone.null_profile, export_profile.null_profile(profile_input_df)),
                (zone.record_counts, export_profile.record_counts(profile_input_df)),
            )
        write_tables(
            (zone.transactions, row_format.to_rows(validated_df)),
            (zone.quarantine, validated_df.where(REJECTED)),
            (zone.files, files_df),
        )
        zone.history.commit_load(_build_load_report(zone, load_id, files_df), load_id)
    return load_id


def latest_rows(typed_df: DataFrame, limit: int = 5) -> DataFrame:
    """Preview the latest rows of the typed table. Null dates sort first, as they need review."""
    tiebreakers = [
        asc_nulls_last(name) for name in PREVIEW_COLUMNS if name != "instance_date"
    ]
    preview_df = typed_df.select(*PREVIEW_COLUMNS)
    return preview_df.orderBy(desc_nulls_first("instance_date"), *tiebreakers).limit(
        limit
    )


def _build_load_report(
    zone: LandingZone, load_id: int, files_df: DataFrame
) -> DataFrame:
    """Return one row of load metrics per export file, computed from the written data.

    The before and after row counts are reported as if files were loaded one by one in name order.
    """
    loaded_counts_df = zone.transactions.read_load(load_id).groupBy("file_name").count()
    error_expr = "concat(concat_ws(' in ', reason, column_name), ': ', line)"
    errors_df = zone.quarantine.read_load(load_id).selectExpr(
        "file_name", f"struct(position, {error_expr} AS text) AS error"
    )
    file_metrics_df = (
        union_all([loaded_counts_df, errors_df, files_df.select("file_name")])
        .groupBy("file_name")
        .agg(
            *exprs(
                "coalesce(sum(count), 0) + count(error) AS rows_parsed",
                "coalesce(sum(count), 0) AS rows_loaded",
                "count(error) AS errors_seen",
                "min(error).text AS first_error",
            )
        )
    )
    # The unpartitioned window has one row per file, so it is no larger than the file listing.
    prior_row_count = zone.committed_rows().count() if load_id else 0
    running_total = f"{prior_row_count} + sum(rows_loaded) OVER (ORDER BY file_name)"
    count_exprs = (
        f"{running_total} - rows_loaded AS rows_before",
        f"{running_total} AS rows_after",
    )
    return file_metrics_df.selectExpr("*", *count_exprs)
