"""End-to-end CLI tests covering operator workflows."""

import pytest

from deedmart.cli import main
from deedmart.reports.security import signed_in
from deedmart.schemas import AREA
from deedmart.sources.warehouse import Warehouse
from tests.support import (
    make_csv_line,
    make_record,
    collect_sorted_rows,
    make_staged_df,
    collect_sorted_values,
    write_export,
)


@pytest.fixture
def deedmart(spark, tmp_path):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the exit code."""
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


def test_daily_operations_workflow(spark, deedmart, tmp_path, capsys):
    write_export(
        tmp_path / "landing/a.csv",
        make_csv_line(),
        make_csv_line("S-2", area_en="Hill"),
    )
    assert deedmart("end-to-end @landing @staging @dw") == 0
    assert deedmart("validate @dw") == 0
    assert deedmart("publish @dw --schema operations") == 0

    write_export(
        tmp_path / "landing/b.csv", make_csv_line(), make_csv_line("S-3", usage_en=None)
    )
    assert deedmart("load-staging @landing @staging") == 0
    assert deedmart("run @staging @dw") == 1
    assert deedmart("validate @dw") == 1
    assert spark.table("operations.fact_transactions").count() == 3

    assert deedmart("diagnose @dw orphans --output @orphans") == 0
    orphans_df = spark.read.parquet(str(tmp_path / "orphans")).where("null_keys > 0")
    assert collect_sorted_rows(orphans_df, "dimension") == [("dim_transaction_type",)]

    assert (
        deedmart(
            "report @dw --by year --choose area_name=HARBOUR year=2026 --output @kpis"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "kpis")), "year", "line_items"
    ) == [(2026, 2)]

    capsys.readouterr()
    assert deedmart("runs @dw") == 0
    assert "Quality gate failed" in capsys.readouterr().out


def test_typed_loader_requires_source_and_prints_reports(deedmart, tmp_path, capsys):
    assert deedmart("load-raw @landing @raw") == 1
    write_export(
        tmp_path / "landing/a.csv", make_csv_line(), make_csv_line(instance_date="soon")
    )
    assert deedmart("inspect @landing") == 0
    assert deedmart("load-raw @landing @raw") == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("header_ok", "null_pct", "bad_date in instance_date")
    )


def test_typed_loader_writes_full_reports_and_previews_all_loads(
    spark, deedmart, tmp_path
):
    for number in ("S-1", "S-2"):
        write_export(tmp_path / f"landing/{number}.csv", make_csv_line(number))
        assert deedmart(f"load-raw @landing @raw --output @{number}") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "S-2/null_totals"))
    ) == [("S-2.csv", 4)]
    assert spark.read.parquet(str(tmp_path / "S-2/latest_rows")).count() == 2


def test_published_views_reflect_loads_grants_and_repairs(spark, deedmart, tmp_path):
    def overwrite_grants(login: str) -> None:
        hill_df = warehouse.dimension(AREA).read().where("area_name = 'HILL'")
        grants_df = hill_df.selectExpr(f"'{login}' AS principal", "area_id")
        grants_df.union(grants_df).write.parquet(
            str(tmp_path / "grants"), mode="overwrite"
        )

    def get_visible_areas(view: str, login: str | None) -> list[str]:
        with signed_in(reader_session, login):
            return collect_sorted_values(
                reader_session.sql(f"SELECT * FROM lasting.{view}"), "area_name"
            )

    warehouse = Warehouse(spark, str(tmp_path / "dw"))
    reader_session = spark.newSession()
    make_staged_df(
        spark, make_record(), make_record("S-2", area_en="Hill")
    ).write.parquet(str(tmp_path / "rows"))
    assert deedmart("build @rows @dw") == 0
    # The logins are synthetic test data.
    overwrite_grants(" Ana")
    assert deedmart("publish @dw --schema lasting --grants @grants") == 0
    assert [
        get_visible_areas("secured_transactions", login) for login in ("ana", None)
    ] == [["HILL"], []]

    overwrite_grants("bo")
    warehouse.fact.append(warehouse.fact.read())
    assert [
        get_visible_areas("secured_transactions", login) for login in ("ana", "bo")
    ] == [[], ["HILL"] * 2]

    assert deedmart("repair @dw @dw") == deedmart("validate @dw") == 0
    assert deedmart("refresh @rows @dw") == 0
    assert get_visible_areas("transactions_star", None) == ["HARBOUR", "HILL"]


def test_new_column_propagates_from_export_to_fact_table(spark, deedmart, tmp_path):
    make_staged_df(spark, make_record()).write.parquet(str(tmp_path / "history"))
    assert deedmart("build @history @dw") == 0
    write_export(tmp_path / "landing/a.csv", make_csv_line())
    assert deedmart("load-staging @landing @staging") == 0

    write_export(tmp_path / "landing/b.csv", make_csv_line("S-2") + ",l-1")
    assert deedmart("load-staging @landing @staging --extra-columns land_number") == 0
    assert deedmart("add-column @dw land_number") == 0
    assert deedmart("refresh @staging @dw") == 0
    fact_df = spark.read.parquet(
        Warehouse(spark, str(tmp_path / "dw")).fact.path, mergeSchema=True
    )
    assert collect_sorted_rows(fact_df, "transaction_number", "land_number") == [
        ("S-1", None),
        ("S-2", "L-1"),
    ]


def test_streaming_pipeline_loads_files_into_warehouse(spark, deedmart, tmp_path):
    write_export(tmp_path / "landing/a.csv", make_csv_line())
    assert deedmart("stream-load @landing @staging") == 0
    write_export(tmp_path / "landing/b.csv", make_csv_line("S-2") + ",L-1")
    assert deedmart("stream-load @landing @staging --extra-columns land_number") == 0

    assert deedmart("add-column @dw land_number") == 0
    assert deedmart("stream-refresh @staging/transactions @dw --batch-bytes 1") == 0

    assert deedmart("validate @dw") == 0
    fact_df = spark.read.parquet(Warehouse(spark, str(tmp_path / "dw")).fact.path)
    assert collect_sorted_rows(fact_df, "load_id", "land_number") == [
        (0, None),
        (1, "L-1"),
    ]


@pytest.mark.parametrize(
    ("line", "column"),
    [
        (
            "profile DATA/transactions_staging.parquet --profile project-spellings",
            "normalized",
        ),
        ("refresh DATA/transactions_delta.parquet @dw --dry-run", "rows_to_insert"),
        ("widen-fingerprint DATA/transactions_delta.parquet @dw", "rows_inserted"),
        ("summarise @dw", "total_value"),
        ("runs @dw --daily", "days_since_healthy"),
        ("repair DATA @copy", "passed"),
        ("adopt DATA @dw", "row_count"),
        ("report DATA --grants DATA/rls_bridge.parquet --login viewer001", "caption"),
        ("stream-daily-kpis @arrivals @kpis", "max_value"),
        ("stream-quality @arrivals @quality", "would_fail_gate"),
        ("stream-unknown-members @arrivals DATA @unknown", "first_export"),
    ],
)
def test_other_commands_print_results(
    deedmart, data_root, tmp_path, capsys, line, column
):
    (tmp_path / "arrivals").mkdir()
    assert deedmart(line.replace("DATA", str(data_root / "sf0.001"))) == 0
    assert column in capsys.readouterr().out


def test_published_dataset_can_be_queried_and_validated(deedmart, data_root, capsys):
    assert deedmart(f"query kpi_totals {data_root}/sf0.001") == 0
    assert "price_per_sqft" in capsys.readouterr().out
    assert deedmart(f"validate {data_root}/sf0.001") == 1
