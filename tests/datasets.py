"""Builders for small test datasets. All data is synthetic, and much is deliberately malformed."""

import random
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedmart import schemas
from deedmart.sources.dataset import TABLES
from tests.support import HEADER, make_csv_line, fact, make_record

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,0)": pa.decimal128(38, 0),
}

VALID_DIMENSIONS = {
    "dim_area": [(1, "ZELVARA QUAY"), (2, "HARBOUR")],
    "dim_property_type": [
        (1, "UNIT", "FLAT"),
        (2, "BUILDING", "VILLA"),
        (3, "UNIT", "SHOP"),
    ],
    "dim_transaction_type": [
        (1, "SALES", "SELL", "OFF-PLAN", "FREE HOLD", "RESIDENTIAL"),
        (2, "SALES", "SELL", "READY", "FREE HOLD", "RESIDENTIAL"),
        (3, "GIFTS", "GRANT", "READY", "NON FREE HOLD", "COMMERCIAL"),
    ],
    "dim_rooms": [
        (1, "1 B/R"),
        (2, "STUDIO"),
        (3, "DATA NOT CAPTURED"),
        (4, "NOT APPLICABLE"),
    ],
    "dim_project": [(1, "PALM COURT"), (2, "NOT SPECIFIED")]
    + [(project_id, f"TOWER {project_id}") for project_id in range(3, 12)],
}

_EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "NA",
    " na ",
    "N/A",
    "\t",
    "Côte",
    "CÔTE ",
    "a|,b",
    'x, "y"',
    "😀",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "1000.0",
    "12.5",
    "-12.5",
    " 7 ",
    "1e3",
    "1,250",
    "NaN",
    "\t5",
    "0",
]
_EDGE_CASE_NUMBERS += ["1" + "0" * 25, "9" * 39]
_EDGE_CASE_DATES = [
    None,
    "",
    "2026-02-30 00:00:00",
    "2026-09-01",
    "2026-9-01 10:00:00",
    " 2026-09-01 10:00:00",
    "2026-03-08 02:30:00",
    "0001-01-01 00:00:00",
    "1970-01-01 00:00:00",
    "9999-12-31 23:59:59",
]


def write_dataset(folder: Path, **tables: Sequence) -> str:
    """Write the given rows (tuples or dicts) as a Parquet dataset; omitted tables are empty."""
    for name, columns in TABLES.items():
        input_rows = tables.get(name, [])
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row))
            for row in input_rows
        ]
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write low-cardinality edge-case data with many nulls, ties, exact and near duplicates."""
    rng = random.Random(seed)
    staging = _make_edge_case_records(rng, 300)
    delta = [
        {**row, "land_number": rng.choice([None, "", " l-2", "L-10"])}
        for row in rng.sample(staging, 30) + 2 * _make_edge_case_records(rng, 50)
    ]
    return write_dataset(
        folder,
        transactions_staging=staging,
        transactions_delta=delta,
        export_lines=_make_edge_case_export_lines(rng),
        fact_transactions=[
            _make_edge_case_fact(rng, fact_id) for fact_id in range(1, 601)
        ],
        rls_bridge=[
            *[
                ("viewer002", 1),
                (" Viewer002", 1),
                ("VIEWER002 ", 99),
                ("viewer002", None),
            ],
            *[
                ("ana", 1),
                ("ana", 2),
                ("ana", 3),
                ("bo", None),
                ("cy", 77),
                (" ", 4),
                (None, 4),
            ],
        ],
        task_history=[_make_edge_case_run(rng, run_id) for run_id in range(60)],
        **_make_edge_case_dimensions(),
    )


def _make_edge_case_dimensions() -> dict[str, list[tuple]]:
    extra_rows = {
        "dim_area": [
            (3, None),
            (4, ""),
            (5, "Harbour "),
            (-6, "HARBOUR"),
            (7, "CÔTE D'OR"),
        ],
        "dim_property_type": [(4, None, "FLAT"), (5, "LAND", "NOT SPECIFIED")],
        "dim_transaction_type": [(4, "SALES", None, None, "", "RESIDENTIAL")],
        "dim_rooms": [(5, "n/a")],
        "dim_project": [(12, "TOWER 3"), (13, "2ND\tAVENUE")],
    }
    return {
        name: [*rows, rows[0], *extra_rows[name]]
        for name, rows in VALID_DIMENSIONS.items()
    }


def _make_edge_case_records(rng: random.Random, count: int) -> list[dict]:
    def sample_edge_case_value(column: str) -> str | None:
        if column == "instance_date":
            return rng.choice(_EDGE_CASE_DATES)
        if column in schemas.MEASURES:
            return rng.choice(_EDGE_CASE_NUMBERS)
        return rng.choice(
            [*_EDGE_CASE_TEXTS, f" {make_record()[column]}".lower(), "long " * 40]
        )

    records = []
    for _ in range(count):
        txn_number = rng.choice(
            ["S-1", "S-1", " S-1", "s-1", "", None, f"S-{rng.randrange(500)}"]
        )
        override_columns = rng.sample(
            schemas.EXPORT_COLUMNS[1:], rng.choice([0, 1, 1, 2, 6])
        )
        export_date = date(2026, rng.choice([9, 10, 12]), 20)
        overrides = {
            column: sample_edge_case_value(column) for column in override_columns
        }
        records.append(make_record(txn_number, export_date=export_date, **overrides))
    return records


def _make_edge_case_export_lines(rng: random.Random) -> list[tuple]:
    def to_quoted_csv(row: dict) -> str:
        fields = (row[name] for name in schemas.EXPORT_COLUMNS)
        return ",".join(
            "" if f is None else '"' + f.replace('"', '""') + '"' for f in fields
        )

    malformed = [
        "",
        "  ",
        HEADER,
        make_csv_line() + ",x",
        make_csv_line()[:40],
        make_csv_line(project_en='"cut'),
    ]
    malformed += [
        make_csv_line(area_en='in"side'),
        make_csv_line(area_en='"a"b'),
        "," * 21,
    ]
    files = {
        "b 1+%é.csv": [
            "\ufeff" + HEADER,
            *map(to_quoted_csv, _make_edge_case_records(rng, 80)),
            *malformed,
        ],
        "a.csv": [
            line + "\r"
            for line in (HEADER.lower(), make_csv_line(), make_csv_line(), *malformed)
        ],
        "_only_header.csv": [HEADER],
        "wide/c.csv.gz": [HEADER + ",LAND_NUMBER", make_csv_line() + ",L-1"],
        "blank_header.csv": ["", make_csv_line("S-2")],
    }
    lines = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    ]
    return [*lines, ("no_header.csv", 2, make_csv_line("S-3"))]


def _make_edge_case_fact(rng: random.Random, fact_id: int) -> dict:
    timestamps = [
        (2025, 1, 1),
        (2025, 8, 9),
        (2025, 12, 31, 23),
        (2026, 1, 1),
        (2026, 3, 8, 2, 30),
    ]
    timestamps += [
        (2026, 7, 31, 23, 59, 59),
        (2026, 8, 1),
        (2026, 8, 31, 23, 59, 59),
        (2026, 9, 1),
    ]
    keys = {
        key: rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 99, None])
        for key in schemas.FOREIGN_KEYS
    }
    return fact(
        fact_id,
        transaction_number=rng.choice(
            ["BULK", "BULK", "", " ", None, *[f"S-{fact_id // 2}"] * 4]
        ),
        transaction_date=rng.choice(
            [None, *(datetime(*parts) for parts in timestamps)]
        ),
        transaction_value_aed=rng.choice(
            [None, 0, -500, 1000, 1000, rng.randrange(5000)]
        ),
        actual_area_sqm=rng.choice([None, 0, -1, 50, 50, 80, 120]),
        source_row_hash=rng.randrange(-400, 400),
        **{**keys, "project_id": rng.choice([None, *range(1, 15)])},
    )


def _make_edge_case_run(rng: random.Random, run_id: int) -> tuple:
    scheduled_at = datetime(2026, 3, 1 + rng.randrange(16), rng.choice([6, 23]))
    task = rng.choice(
        2 * [schemas.REFRESH_TASK, schemas.VALIDATE_TASK] + ["task_refresh_dw"]
    )
    state = rng.choice(5 * [schemas.SUCCEEDED] + [schemas.FAILED, "EXECUTING"])
    completed_at = rng.choice([None, scheduled_at])
    error = rng.choice([None, "two\nlines"])
    return run_id, task, state, scheduled_at, completed_at, error
