"""Tests for reading and loading CSV exports. The malformed lines are synthetic."""

import gzip
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from deedmart.operators.records import check_types, parse_lines
from deedmart.plans.load import TYPED, load_new_files
from deedmart.profiling.exports import compute_file_stats
from deedmart.queries import loading
from deedmart.runtime import create_literal_df, session_settings
from deedmart.schemas import EXPORT_COLUMNS
from deedmart.sources.dataset import TABLES, read_table
from deedmart.sources.export_files import read_exports
from deedmart.sources.landing_zone import LandingZone
from deedmart.sources.line_archive import restore_exports
from deedmart.sources.table import Table
from deedmart.streaming.ingest import load_stream
from tests.support import (
    HEADER,
    make_csv_line,
    collect_sorted_rows,
    stop,
    collect_sorted_values,
    write_export,
)


def make_lines_df(spark, lines):
    numbered_lines = [{"n": n, "line": line} for n, line in enumerate(lines)]
    return create_literal_df(spark, numbered_lines, {"n": "int", "line": "string"})


def test_random_fields_round_trip_through_csv_parsing(spark):
    rng = random.Random(1)

    def make_random_field():
        characters = rng.choices('"",,\\ \t\r#\0aé😀', k=rng.randrange(5))
        return rng.choice([None, "NA", *["".join(characters)] * 6])

    def serialize_field(value):
        unquoted = value and not set(value) & set('",\r') and rng.random() < 0.7
        return (
            ""
            if value is None
            else value if unquoted else '"' + value.replace('"', '""') + '"'
        )

    records = [tuple(make_random_field() for _ in EXPORT_COLUMNS) for _ in range(1500)]
    records.append(('x"' * 100_000, *records[0][1:]))
    lines = [
        ",".join(map(serialize_field, fields)) + rng.choice(["", "\r"])
        for fields in records
    ]

    parsed_rows = collect_sorted_rows(
        parse_lines(make_lines_df(spark, lines)), "n", "reason", *EXPORT_COLUMNS
    )
    assert parsed_rows == [(n, None, *fields) for n, fields in enumerate(records)]


def test_rejected_rows_report_reason_and_first_invalid_column(spark):
    expected = {
        make_csv_line(parking="é" * 100, total_buyer="1e30", instance_date=None): (
            None,
            None,
        ),
        make_csv_line(parking="x" * 101): ("too_long", "parking"),
        make_csv_line(instance_date='""', trans_value="x"): (
            "bad_date",
            "instance_date",
        ),
        make_csv_line(trans_value="1e16", parking="x" * 101): (
            "bad_number",
            "trans_value",
        ),
        make_csv_line(project_en='"cut short'): ("malformed", None),
        make_csv_line(area_en=' "padded"'): ("malformed", None),
        make_csv_line() + ",": ("malformed", None),
    }
    checked_df = check_types(parse_lines(make_lines_df(spark, expected)))
    assert {
        row.line: (row.reason, row.column_name) for row in checked_df.collect()
    } == expected


def test_load_handles_bom_crlf_gzip_and_special_file_names(spark, tmp_path):
    source = tmp_path / "landing folder"
    lines = (make_csv_line(rooms_en="NA", project_en='""'), "", HEADER)
    csv_path = write_export(source / "tx-2026-08-23.csv", *lines)
    special_chars_path = source / "sub dir" / "a+b [1] 100%.csv"
    write_export(special_chars_path, *lines, header="\ufeff" + HEADER, ending="\r\n")
    (source / "packed.csv.gz").write_bytes(gzip.compress(csv_path.read_bytes()))
    zone = LandingZone(spark, str(tmp_path / "zone"))

    load_new_files(zone, str(source))

    committed_df = zone.committed_rows()
    assert collect_sorted_rows(
        committed_df, "file_name", "transaction_number", "rooms_en", "project_en"
    ) == [
        (name, *fields)
        for name in ("packed.csv.gz", "sub dir/a+b [1] 100%.csv", "tx-2026-08-23.csv")
        for fields in [
            ("S-1", "NA", ""),
            ("TRANSACTION_NUMBER", "ROOMS_EN", "PROJECT_EN"),
        ]
    ]
    assert set(
        collect_sorted_values(committed_df.where("file_name LIKE 'tx%'"), "export_date")
    ) == {date(2026, 8, 23)}


def test_file_split_across_partitions_drops_only_header(spark, tmp_path):
    lines = [make_csv_line(f"S-{number}") for number in range(200, 0, -1)]
    path = write_export(tmp_path / "large.csv", *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        exports = read_exports(spark, str(path))
        assert (
            len(set(collect_sorted_values(exports.lines, "spark_partition_id()"))) > 10
        )
        assert [
            line for _, line in collect_sorted_rows(exports.lines, "position", "line")
        ] == lines
        assert collect_sorted_rows(compute_file_stats(exports)) == [
            ("large.csv", path.stat().st_size, 200, 200, 22, True, 0)
        ]


def test_large_gzip_file_is_repartitioned_and_reports_first_error(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("deedmart.sources.export_files.GZIP_BYTES_PER_TASK", 200)
    valid_lines = [make_csv_line(f"S-{number}") for number in range(99)]
    csv_path = write_export(tmp_path / "a.csv", "z first", *valid_lines, "a last")
    gzip_path = tmp_path / "a.csv.gz"
    gzip_path.write_bytes(gzip.compress(csv_path.read_bytes()))
    zone = LandingZone(spark, str(tmp_path / "zone"))

    load_new_files(zone, str(gzip_path))

    assert len(zone.transactions.read().inputFiles()) > 1
    report = collect_sorted_rows(zone.history.read(), "rows_loaded", "first_error")
    assert report == [(99, "malformed: z first")]


def test_incremental_load_appends_only_new_files_and_records_history(spark, tmp_path):
    source = tmp_path / "landing"
    zone = LandingZone(spark, str(tmp_path / "zone"))
    write_export(
        source / "a.csv",
        make_csv_line(trans_value="1.005"),
        make_csv_line(area_en=None),
        "cut",
    )
    first_load_id = load_new_files(zone, str(source), TYPED, profile=True)
    write_export(source / "b.csv")
    write_export(
        source / "c.csv", make_csv_line("S-2"), make_csv_line("S-3", trans_value="x")
    )
    second_load_id = load_new_files(zone, str(source), TYPED)
    third_load_id = load_new_files(zone, str(source), TYPED)

    assert collect_sorted_rows(zone.history.read_load(first_load_id)) == [
        ("a.csv", 3, 2, 1, "malformed: cut", 0, 2)
    ]
    assert collect_sorted_rows(
        zone.history.read_load(second_load_id).drop("first_error")
    ) == [
        ("b.csv", 0, 0, 0, 2, 2),
        ("c.csv", 2, 1, 1, 2, 3),
    ]
    assert zone.history.read_load(third_load_id).isEmpty()
    assert (
        zone.history.read()
        .where("(first_error IS NULL) != (errors_seen = 0)")
        .isEmpty()
    )
    assert collect_sorted_values(zone.committed_rows(), "trans_value") == [
        Decimal("1.01"),
        1000,
        1000,
    ]
    assert collect_sorted_values(zone.quarantine.read(), "reason") == [
        "bad_number",
        "malformed",
    ]
    assert collect_sorted_rows(zone.record_counts.read_load(first_load_id)) == [
        ("a.csv", 3, 2, 1)
    ]
    assert ("a.csv", "area_en", 1, 50, 0) in collect_sorted_rows(
        zone.null_profile.read_load(first_load_id)
    )
    assert len(list(source.iterdir())) == 3


def test_retrying_uncommitted_load_creates_no_duplicates(spark, tmp_path):
    source = str(write_export(tmp_path / "a.csv", make_csv_line(), "cut"))
    zone = LandingZone(spark, str(tmp_path / "zone"))
    with stop(Table, "commit_load"):
        load_new_files(zone, source)
    assert zone.committed_rows().isEmpty()

    load_new_files(zone, source)

    assert (zone.transactions.read().count(), zone.quarantine.read().count()) == (1, 1)


def test_load_rejects_schema_mismatch_and_missing_history(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    for name in ("a.csv", "b.csv"):
        source = str(write_export(tmp_path / name, make_csv_line()))
        load_new_files(zone, source)

    with pytest.raises(ValueError, match="other types"):
        load_new_files(zone, source, TYPED)
    zone.history = replace(zone.history, path=str(tmp_path / "lost_history"))
    with pytest.raises(RuntimeError, match="lacks loads"):
        load_new_files(zone, source)
    assert collect_sorted_values(zone.transactions.read(), "file_name") == [
        "a.csv",
        "b.csv",
    ]


def test_missing_source_raises_and_empty_source_is_noop(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    with pytest.raises(FileNotFoundError):
        load_new_files(zone, str(tmp_path / "missing"))
    load_new_files(zone, str(tmp_path))
    assert zone.history.loads() == []


def test_restore_exports_writes_archived_lines_in_bounded_parts(spark, tmp_path):
    lines = [("a/é.csv", n, f' line "{n}",\r') for n in range(1, 26)] + [("", 2, "x")]
    columns = TABLES["export_lines"]
    archive_df = create_literal_df(
        spark, [dict(zip(columns, line)) for line in lines], columns
    )

    restore_exports(archive_df, str(tmp_path / "landing"), lines_per_part=10)

    restored = read_exports(spark, str(tmp_path / "landing"))
    assert len(list((tmp_path / "landing").glob("part=*"))) == 4
    assert collect_sorted_rows(restored.files, "file_name", "header") == [
        ("", ""),
        ("a/é.csv", lines[0][2]),
    ]
    assert collect_sorted_rows(restored.lines, "file_name", "line") == sorted(
        (name, line) for name, line_number, line in lines if line_number > 1
    )


@pytest.mark.parametrize("lines_per_part", [20, 10_000])
def test_reports_aggregate_per_export_regardless_of_part_size(
    spark, data_root, tmp_path, lines_per_part
):
    data_dir = str(data_root / "sf0.001")
    landing_dir = str(tmp_path / "landing")
    restore_exports(
        read_table(spark, data_dir, "export_lines"), landing_dir, lines_per_part
    )
    zone = LandingZone(spark, str(tmp_path / "zone"))

    load_new_files(zone, landing_dir, TYPED, profile=True)

    stats_df = loading.export_file_stats(spark, data_dir).drop("size_bytes")
    counts_df = stats_df.where("data_lines > 0").select(*zone.record_counts.columns)
    assert collect_sorted_rows(zone.record_counts.read_load(0)) == collect_sorted_rows(
        counts_df
    )
    assert collect_sorted_rows(
        compute_file_stats(read_exports(spark, landing_dir)).drop("size_bytes")
    ) == collect_sorted_rows(stats_df)
    null_profile_df = loading.export_null_profile(spark, data_dir)
    assert collect_sorted_rows(zone.null_profile.read_load(0)) == collect_sorted_rows(
        null_profile_df
    )
    assert collect_sorted_rows(zone.history.read_load(0)) == collect_sorted_rows(
        loading.load_report(spark, data_dir)
    )


@pytest.mark.parametrize("way", ["whole", "split", "stream"])
def test_only_first_line_is_header_and_tab_only_lines_are_quarantined(
    spark, tmp_path, way
):
    source = tmp_path / "landing"
    zone = LandingZone(spark, str(tmp_path / "zone"))
    for name in "abcdefghijkl":
        write_export(
            source / f"{name}.csv",
            make_csv_line(),
            "\t",
            " ",
            make_csv_line("S-2"),
            header="",
        )
    max_partition_bytes = "100" if way == "split" else "128m"
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
    ):
        if way == "stream":
            load_stream(zone, str(source)).awaitTermination()
        else:
            load_new_files(zone, str(source))

    assert (
        collect_sorted_values(zone.committed_rows(), "transaction_number")
        == ["S-1"] * 12 + ["S-2"] * 12
    )
    assert collect_sorted_values(zone.quarantine.read(), "line") == ["\t"] * 12


def test_modified_file_with_same_name_is_loaded(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    for transaction_number in ("S-1", "S-2"):
        source = str(
            write_export(tmp_path / "a.csv", make_csv_line(transaction_number))
        )
        load_new_files(zone, source)
        load_new_files(zone, source)
    assert collect_sorted_values(zone.committed_rows(), "transaction_number") == [
        "S-1",
        "S-2",
    ]
