"""Test data builders and assertion helpers. All names and values are synthetic."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from deedmart import schemas
from deedmart.runtime import create_literal_df
from deedmart.sources.dataset import TABLES

HEADER = ",".join(schemas.EXPORT_COLUMNS).upper()


def make_record(number: str | None = "S-1", **overrides) -> dict:
    """Build a valid staging record with optional column overrides."""
    return {
        **dict.fromkeys(schemas.EXPORT_COLUMNS),
        "transaction_number": number,
        "instance_date": "2026-09-01 10:00:00",
        "group_en": "Sales",
        "procedure_en": "Sell",
        "is_offplan_en": "Ready",
        "is_free_hold_en": "Free Hold",
        "usage_en": "Residential",
        "area_en": "Harbour",
        "prop_type_en": "Unit",
        "prop_sb_type_en": "Flat",
        "trans_value": "1000",
        "procedure_area": "50",
        "actual_area": "50",
        "rooms_en": "1 B/R",
        "parking": "P-1",
        "total_buyer": "1",
        "total_seller": "1",
        "project_en": "Palm Court",
        "export_date": date(2026, 9, 20),
        **overrides,
    }


def make_csv_line(number: str | None = "S-1", **overrides) -> str:
    """Build a record as a CSV line. Fields are not escaped, so quote them where needed."""
    fields = make_record(number, **overrides)
    return ",".join(fields[name] or "" for name in schemas.EXPORT_COLUMNS)


def write_export(
    path: Path, *lines: str, header: str = HEADER, ending: str = "\n"
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in (header, *lines)).encode())
    return path


def make_staged_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Build a staging DataFrame, adding any extra record fields as string columns."""
    extra_columns = {
        name: "string"
        for record in records
        for name in record
        if name not in schemas.STAGING
    }
    return create_literal_df(spark, records, {**schemas.STAGING, **extra_columns})


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows jobs read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def fact(fact_id: int, **overrides) -> dict:
    """Build a valid published fact row with optional overrides. Foreign keys default to 1."""
    return {
        "fact_id": fact_id,
        "transaction_number": f"S-{fact_id}",
        "transaction_date": datetime(2026, 1, 15),
        "transaction_value_aed": 1000,
        "procedure_area_sqm": 50,
        "actual_area_sqm": 50,
        "total_buyers": 1,
        "total_sellers": 1,
        "parking": "P-1",
        **dict.fromkeys(schemas.FOREIGN_KEYS, 1),
        "source_row_hash": fact_id,
        **overrides,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting ``columns`` if given."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


@contextmanager
def stop(owner, name: str, when=lambda *_: True, after: bool = False) -> Iterator[None]:
    """Inject a failure before or ``after`` a call to ``owner.name``; expect the block to raise."""
    original = getattr(owner, name)

    def inject_failure(*args):
        if not when(*args):
            return original(*args)
        if after:
            original(*args)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a dataset."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
