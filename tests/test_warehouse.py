"""Tests for warehouse builds, incremental refreshes and schema evolution."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from deedmart import runtime
from deedmart.functions.keys import surrogate_key
from deedmart.operators import line_items, lookup, sieve
from deedmart.operators.cleaning import get_cleaning_exprs
from deedmart.plans import evolve
from deedmart.plans.build import build
from deedmart.plans.evolve import (
    add_fact_column,
    add_identifying_column,
    add_member_column,
    widen_identity,
)
from deedmart.plans.refresh import preview_refresh, refresh
from deedmart.plans.rewrite import compact
from deedmart.plans.summary import update_monthly_summary, with_upsert_status
from deedmart.profiling.line_items import amendments
from deedmart.profiling.warehouse import orphans
from deedmart.reports.details import month_slice
from deedmart.runtime import session_settings
from deedmart.schemas import (
    AREA,
    DIMENSIONS,
    FACT_TABLE,
    LABELS,
    PROJECT,
    TRACKED_COLUMNS,
)
from deedmart.sources import filesystem, fingerprint_index
from deedmart.sources.dataset import read_staging
from deedmart.sources.table import Table
from deedmart.sources.warehouse import FactLayout, Warehouse
from tests.support import (
    track_rows_read,
    make_record,
    collect_sorted_rows,
    make_staged_df,
    stop,
    collect_sorted_values,
)

LAYOUT_WITHOUT_GROUP = FactLayout(
    identity=tuple(name for name in TRACKED_COLUMNS if name != "group_en")
)


def content(warehouse: Warehouse) -> list:
    """Return each star table's sorted rows, without fact and load IDs, which depend on load order."""
    star = warehouse.star()
    table_dfs = [star.fact.drop("fact_id", "load_id"), *map(star.members, DIMENSIONS)]
    return [collect_sorted_rows(df) for df in table_dfs]


def data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*.parquet"))


def test_line_items_are_deduplicated_by_fingerprint(spark):
    duplicate_cases = [
        {"area_en": " HARBOUR "},
        {"nearest_metro_en": "North"},
        {"export_date": date.max},
    ]
    distinct_cases = [{"trans_value": "1000.0"}, {"group_en": "Gifts"}]
    distinct_cases += [{"parking": "NA"}, {"parking": "N/A"}]
    distinct_cases += [
        {"rooms_en": None},
        {"rooms_en": ""},
        {"transaction_number": "s-1"},
    ]
    staged_df = make_staged_df(
        spark,
        make_record(),
        make_record(" S-1 "),
        *(make_record(**overrides) for overrides in duplicate_cases + distinct_cases),
    )
    assert line_items.line_items(staged_df).count() == 1 + len(distinct_cases)


@pytest.mark.parametrize("large", ["nothing", "history", "outgrown index"])
def test_overlapping_refreshes_match_full_build(
    spark, data_root, tmp_path, monkeypatch, large
):
    if large != "nothing":
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    if large == "outgrown index":
        monkeypatch.setattr(fingerprint_index, "TABLE_BYTES_PER_BUCKET", 1)
        monkeypatch.setattr(fingerprint_index, "MAX_BUCKETS", 64)
    staged_df = read_staging(spark, str(data_root / "sf0.001"))
    null_date_record = make_record(instance_date=None, export_date=date(2026, 11, 1))
    staged_df = staged_df.unionByName(make_staged_df(spark, null_date_record))
    built, refreshed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("built", "refreshed")
    )

    build(built, staged_df)
    refresh(refreshed, staged_df.where("export_date >= '2026-11-01'").repartition(3))
    refresh(refreshed, staged_df.where("export_date <= '2026-11-15'"))

    assert content(refreshed) == content(built)
    fact_ids = collect_sorted_values(refreshed.fact.read(), "fact_id")
    assert len(fact_ids) == len(set(fact_ids))
    assert set(collect_sorted_values(orphans(refreshed.star()), "unknown_keys")) == {0}


def test_fingerprint_index_avoids_history_shuffle_and_recovers_from_interruption(
    spark, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    build(warehouse, make_staged_df(spark, make_record()))
    delta_df = make_staged_df(spark, make_record(), make_record("S-2"))
    with stop(filesystem, "write_text"):
        refresh(warehouse, delta_df)
    assert [refresh(warehouse, delta_df)[FACT_TABLE] for _ in range(2)] == [1, 0]

    items_df = line_items.with_fact_ids(line_items.line_items(delta_df), last_id=0)
    warehouse.fingerprints.unseen(items_df).explain()
    plan_lines = capsys.readouterr().out.partition("SortMergeJoin")[2].splitlines()
    history_plan = "".join(
        line for line in plan_lines if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in history_plan and "Exchange" not in history_plan


def test_refresh_is_append_only_and_idempotent(spark, warehouse):
    build(
        warehouse,
        make_staged_df(spark, make_record(), make_record("S-2", area_en=None)),
    )
    built_files = data_files(warehouse)
    new_area_record = make_record("S-4", area_en="Hill")
    delta_df = make_staged_df(
        spark,
        make_record(),
        make_record("S-3", area_en=None),
        new_area_record,
        new_area_record,
    )

    preview_counts = preview_refresh(warehouse, delta_df)
    insert_counts = refresh(warehouse, delta_df)
    refreshed_files = data_files(warehouse)

    assert {table: count for table, count in insert_counts.items() if count} == {
        "dim_area": 1,
        FACT_TABLE: 2,
    }
    assert preview_counts == insert_counts
    assert built_files < refreshed_files
    assert set(refresh(warehouse, delta_df).values()) == {0}
    assert data_files(warehouse) == refreshed_files


@pytest.mark.parametrize("first_job", [build, refresh])
def test_dimensions_include_null_blank_and_shared_labels(spark, warehouse, first_job):
    def make_labelled_record(text, **overrides):
        return make_record(
            **{label.source: text for label in LABELS.values()} | overrides
        )

    first_batch = [
        make_labelled_record(None),
        make_labelled_record("x", area_en="y"),
        make_labelled_record("x", usage_en=None),
    ]
    second_batch = [
        make_labelled_record(text) for text in (None, "", " ", "NA", " X", "y")
    ]
    staged_df = make_staged_df(spark, *first_batch, *second_batch, *second_batch)

    first_job(warehouse, make_staged_df(spark, *first_batch, *first_batch))
    refresh(warehouse, staged_df)

    for dimension in DIMENSIONS:
        labels_df = staged_df.selectExpr(
            *get_cleaning_exprs(*dimension.label_names)
        ).distinct()
        expected = collect_sorted_rows(
            labels_df, surrogate_key(dimension.label_names), "*"
        )
        assert collect_sorted_rows(warehouse.star().members(dimension)) == expected


@pytest.mark.parametrize("job", [build, refresh])
def test_empty_input_creates_empty_tables_and_cleans_up_scratch_tables(
    spark, warehouse, job
):
    scratch_dir = Path(runtime.get_shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    for _ in range(2):
        assert job(warehouse, make_staged_df(spark)) == dict.fromkeys(
            warehouse.star_tables(), 0
        )
    for table in warehouse.star_tables().values():
        assert Path(table.path).is_dir() and not table.loads()
    assert set(scratch_dir.iterdir()) == paths_before


def test_deduplication_shuffles_once_and_files_are_sorted_by_date(
    spark, data_root, warehouse, capsys
):
    staged_df = read_staging(spark, str(data_root / "sf0.001"))
    line_items.line_items(staged_df).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and "Join" not in plan
        and "SortAggregate" not in plan
    )

    build(warehouse, staged_df)
    for file in Path(warehouse.fact.path).rglob("*.parquet"):
        dates = pq.ParquetFile(file).read()["transaction_date"].drop_null().to_pylist()
        assert dates == sorted(dates)


def test_month_slice_prunes_partitions_and_large_months_span_multiple_files(
    spark, data_root, warehouse
):
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        build(warehouse, read_staging(spark, str(data_root / "sf0.001")))
    october_files = [
        file for file in data_files(warehouse) if "2026-10-01" in str(file.parent)
    ]
    writer_task_ids = {file.name.split("-")[1] for file in october_files}
    assert len(writer_task_ids) > 1

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        october_df = month_slice(warehouse.fact.read(), 2026, 10)
        rows = october_df.collect()
        scan_metrics = (
            october_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
        )
    assert scan_metrics.apply("numFiles").value() == len(october_files)
    assert scan_metrics.apply("numOutputRows").value() == len(rows)


@pytest.mark.parametrize("job", ["build", "compact"])
def test_interrupted_rewrite_preserves_previous_generation(spark, warehouse, job):
    def rewrite():
        if job == "build":
            build(
                warehouse,
                make_staged_df(
                    spark, make_record(), make_record("S-2", area_en="Hill")
                ),
                LAYOUT_WITHOUT_GROUP,
            )
        else:
            compact(warehouse)

    for record in (make_record(), make_record("S-2")):
        refresh(warehouse, make_staged_df(spark, record))
    content_before = content(warehouse)
    with stop(
        Table, "commit_load", when=lambda table, *_: table.path.endswith("dim_rooms")
    ):
        rewrite()
    assert (content(warehouse), warehouse.layout) == (content_before, FactLayout())

    rewrite()
    assert len(warehouse.fact.read().inputFiles()) == 1
    assert (
        refresh(warehouse, make_staged_df(spark, make_record(), make_record("S-3")))[
            FACT_TABLE
        ]
        == 1
    )
    assert len(set(collect_sorted_values(warehouse.fact.read(), "fact_id"))) == 3


def test_build_scans_input_once_for_dimensions_and_once_for_facts(spark, warehouse):
    staged_df = make_staged_df(
        spark, *(make_record(area_en=f"Area {i}") for i in range(30))
    )
    tracked_df, rows_read = track_rows_read(staged_df.repartition(3))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert build(warehouse, tracked_df, LAYOUT_WITHOUT_GROUP)[AREA.name] == 30
    assert rows_read.value == 2 * 30
    assert len(warehouse.dimension(AREA).read().inputFiles()) == 1


def test_build_overwrites_previous_loads(spark, warehouse):
    refresh(warehouse, make_staged_df(spark, make_record()))
    build(warehouse, make_staged_df(spark, make_record("S-2", area_en="Hill")))
    assert collect_sorted_values(warehouse.fact.read(), "transaction_number") == ["S-2"]
    assert collect_sorted_values(warehouse.dimension(AREA).read(), "area_name") == [
        "HILL"
    ]


@pytest.mark.parametrize("table", ["dim_project", FACT_TABLE])
def test_interrupted_refresh_completes_on_rerun(spark, warehouse, tmp_path, table):
    new_record = make_record("S-2", area_en="Hill", project_en="Pine Row")
    build(warehouse, make_staged_df(spark, make_record()))
    original_rows = collect_sorted_rows(warehouse.fact.read())
    with stop(
        Table, "commit_load", when=lambda target, *_: target.path.endswith(table)
    ):
        refresh(warehouse, make_staged_df(spark, new_record))
    assert collect_sorted_rows(warehouse.fact.read()) == original_rows

    refresh(Warehouse(spark, warehouse.root), make_staged_df(spark, new_record))

    expected_warehouse = Warehouse(spark, str(tmp_path / "uninterrupted"))
    build(expected_warehouse, make_staged_df(spark, make_record(), new_record))
    assert content(warehouse) == content(expected_warehouse)
    assert set(original_rows) < set(collect_sorted_rows(warehouse.fact.read()))


def test_orphan_files_from_killed_job_are_not_read_or_committed(spark, warehouse):
    build(warehouse, make_staged_df(spark, make_record()))
    table_path = Path(warehouse.fact.path)
    (file,) = table_path.rglob("*.parquet")
    for temp_dir in (
        ".spark-staging-1/load_id=1",
        "_temporary/0/task_1_m_000000/load_id=1",
    ):
        (table_path / temp_dir).mkdir(parents=True)
        (table_path / temp_dir / "part-0.parquet").write_bytes(file.read_bytes())

    refresh(warehouse, make_staged_df(spark, make_record("S-2")))

    assert collect_sorted_values(warehouse.fact.read(), "transaction_number") == [
        "S-1",
        "S-2",
    ]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost by the test")

    staged_df = make_staged_df(spark, *(make_record(f"S-{i // 2}") for i in range(200)))
    fact_df = line_items.with_fact_ids(
        line_items.line_items(staged_df).repartition(2), last_id=0
    )

    assert (
        warehouse.fact.append(fact_df.mapInArrow(fail_first_attempt, fact_df.schema))
        == 100
    )
    count_exprs = (
        "count(*)",
        "count(DISTINCT fact_id)",
        "count(DISTINCT source_row_hash)",
    )
    assert collect_sorted_rows(warehouse.fact.read(), *count_exprs) == [(100, 100, 100)]


def test_add_fact_column_preserves_existing_rows(spark, warehouse):
    build(warehouse, make_staged_df(spark, make_record()))
    (original_row,) = collect_sorted_rows(
        warehouse.fact.read(), "fact_id", "source_row_hash"
    )
    duplicates = [
        make_record("S-2", land_number=land_number)
        for land_number in (None, " l-9", "L-10")
    ]
    delta_df = make_staged_df(spark, make_record(land_number="L-1"), *duplicates)

    add_fact_column(warehouse, "land_number")
    add_fact_column(warehouse, "land_number")
    reopened = Warehouse(spark, warehouse.root)
    missing_column_df = make_staged_df(spark, make_record("S-3"))
    insert_counts = [
        refresh(reopened, df)[FACT_TABLE]
        for df in (delta_df, delta_df, missing_column_df)
    ]

    assert insert_counts == [1, 0, 1]
    fact_df = reopened.fact.read()
    assert collect_sorted_rows(fact_df, "transaction_number", "land_number") == [
        ("S-1", None),
        ("S-2", "L-10"),
        ("S-3", None),
    ]
    assert original_row in collect_sorted_rows(fact_df, "fact_id", "source_row_hash")


def test_existing_column_can_be_added_to_deduplication_key(spark, warehouse):
    records = [make_record(land_number=None), make_record("S-2", land_number=" l-1")]
    build(
        warehouse,
        make_staged_df(spark, *records),
        FactLayout(extra_columns=("land_number",)),
    )
    fact_ids = collect_sorted_values(warehouse.fact.read(), "fact_id")

    add_identifying_column(warehouse, "land_number")

    assert collect_sorted_values(warehouse.fact.read(), "fact_id") == fact_ids
    delta_df = make_staged_df(
        spark,
        *records,
        make_record(land_number=""),
        make_record("S-2", land_number="L-2"),
    )
    assert [refresh(warehouse, delta_df)[FACT_TABLE] for _ in range(2)] == [2, 0]


def test_member_column_preserves_grain_and_is_not_overwritten_by_refresh(
    spark, warehouse
):
    staged_df = make_staged_df(
        spark,
        *(
            make_record(nearest_metro_en=metro)
            for metro in ("b", "B ", "a", " ", " ", " ")
        ),
    )
    build(warehouse, staged_df)
    project_ids = collect_sorted_values(
        warehouse.dimension(PROJECT).read(), "project_id"
    )

    add_member_column(warehouse, staged_df, PROJECT, "metro", "nearest_metro_en")
    assert (
        collect_sorted_values(warehouse.dimension(PROJECT).read(), "project_id")
        == project_ids
    )
    delta_records = [
        make_record(project_en=name, nearest_metro_en="z")
        for name in ("Palm Court", "Pine Row")
    ]
    refresh(warehouse, make_staged_df(spark, *delta_records))

    projects = collect_sorted_rows(
        warehouse.dimension(PROJECT).read(), "project_name", "metro"
    )
    assert projects == [("PALM COURT", "B"), ("PINE ROW", "Z")]


def test_amendments_are_classified_and_reference_fact_hashes(spark, warehouse):
    later_export = {"export_date": date(2026, 10, 11)}
    staged_df = make_staged_df(
        spark,
        *(make_record("A"), make_record("A", trans_value="1200", **later_export)),
        *(make_record("B", parking=f"P{i}") for i in range(5)),
        make_record("B", parking="P5", **later_export),
        *(make_record("C"), make_record("C", trans_value="1000.0", **later_export)),
        *(
            make_record("D"),
            make_record("D", **later_export),
            make_record("D", parking="P2", rooms_en="NA", **later_export),
        ),
    )
    amendments_df = amendments(staged_df)
    columns = (
        "transaction_number",
        "column_name",
        "earlier_value",
        "later_value",
        "finding",
    )
    assert collect_sorted_rows(amendments_df, *columns, "excess_value") == [
        ("A", "trans_value", "1000", "1200", "amended", 1000),
        ("B", "parking", "P0", "P5", "ambiguous", None),
        ("C", "trans_value", "1000", "1000.0", "respelled", 1000),
    ]
    build(warehouse, staged_df)
    values_by_hash = dict(
        collect_sorted_rows(
            warehouse.fact.read(), "source_row_hash", "transaction_value_aed"
        )
    )
    amended_row = amendments_df.where("finding = 'amended'").first()
    assert (
        values_by_hash[amended_row.earlier_hash],
        values_by_hash[amended_row.source_row_hash],
    ) == (1000, 1200)


@pytest.mark.parametrize("name", ["fact_id", "area_en", "area_name", "Land Number"])
def test_add_fact_column_rejects_reserved_or_invalid_names(warehouse, name):
    with pytest.raises(ValueError, match="column name"):
        add_fact_column(warehouse, name)


def test_widen_identity_preserves_ids_and_matches_full_build_after_interruption(
    spark, warehouse, tmp_path
):
    groups = ("Sales", "Gifts", None)
    # A null usage gives a null deal type key, so those rows are indistinguishable once stored.
    staged_df = make_staged_df(
        spark,
        *(
            make_record(group_en=group, usage_en=usage)
            for group in groups
            for usage in ("Home", None)
        ),
    )
    build(warehouse, staged_df, LAYOUT_WITHOUT_GROUP)
    original_rows = collect_sorted_rows(warehouse.fact.read().drop("source_row_hash"))
    with stop(Warehouse, "save_layout"):
        widen_identity(warehouse, staged_df)

    assert widen_identity(warehouse, staged_df)[FACT_TABLE] == 4

    expected_warehouse = Warehouse(spark, str(tmp_path / "sound"))
    build(expected_warehouse, staged_df)
    assert content(warehouse) == content(expected_warehouse)
    assert len(original_rows) == 2
    assert set(original_rows) < set(
        collect_sorted_rows(warehouse.fact.read().drop("source_row_hash"))
    )
    assert set(refresh(warehouse, staged_df).values()) == {0}
    with pytest.raises(ValueError, match="group_en"):
        widen_identity(warehouse, staged_df, LAYOUT_WITHOUT_GROUP.identity)


def test_widen_identity_shuffles_facts_once_and_prefilters_staged_rows(
    spark, warehouse, monkeypatch, capsys
):
    def spy_on_parquet(writer, *args, **kwargs):
        writer._df.explain("formatted")
        shuffles = re.findall(
            r"\) Exchange\nInput .*transaction_number", capsys.readouterr().out
        )
        if "transaction_number" in writer._df.columns and writer._df.count() >= len(
            sales
        ):
            shuffles_per_full_write.append(len(shuffles))
        original_parquet(writer, *args, **kwargs)

    def spy_on_line_items(df, *args):
        dedup_input_groups.extend(collect_sorted_values(df, "group_en"))
        return line_items.line_items(df, *args)

    timestamps = [
        f"2026-0{month}-{day} 10:00:00" for month in (7, 8, 9) for day in range(10, 30)
    ]
    sales = [make_record(instance_date=timestamp) for timestamp in timestamps]
    gift = make_record(instance_date=timestamps[0], group_en="Gifts")
    build(warehouse, make_staged_df(spark, *sales), LAYOUT_WITHOUT_GROUP)
    original_parquet = DataFrameWriter.parquet
    shuffles_per_full_write = []
    dedup_input_groups = []
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
    monkeypatch.setattr(evolve, "line_items", spy_on_line_items)

    assert (
        widen_identity(warehouse, make_staged_df(spark, *sales, gift, gift))[FACT_TABLE]
        == 1
    )

    assert shuffles_per_full_write == [1]
    assert dedup_input_groups == ["Gifts", "Gifts"]
    files = list(Path(warehouse.fact.load_folder(0)).rglob("*.parquet"))
    assert len(files) == 3
    for file in files:
        dates = pq.ParquetFile(file).read()["transaction_date"].to_pylist()
        assert dates == sorted(dates)


@pytest.mark.parametrize("large", [False, True])
def test_widen_identity_handles_multiple_loads_and_preserves_unmatched_facts(
    spark, warehouse, tmp_path, monkeypatch, large
):
    if large:
        monkeypatch.setattr(sieve, "WORDS", 1)
        monkeypatch.setattr(runtime, "TASK_BYTES", 2**10)
    layout_options = {
        "extra_columns": ("land_number",),
        "identifying": ("land_number",),
    }
    dates = (None, "soon", "0001-01-01 00:00:00", "2026-09-01 10:00:00")
    first_batch = [
        make_record(f"S-{i}", instance_date=raw_date)
        for i in range(20)
        for raw_date in dates
    ]
    second_batch = [
        make_record(None, land_number=land_number) for land_number in (None, "", "L-1")
    ]
    unstaged_record = make_record("S-lost")
    gifts = [
        {**record, "group_en": "Gifts"}
        for record in (*first_batch, *second_batch, unstaged_record)
    ]
    build(
        warehouse,
        make_staged_df(spark, *first_batch, unstaged_record),
        FactLayout(LAYOUT_WITHOUT_GROUP.identity, **layout_options),
    )
    refresh(warehouse, make_staged_df(spark, *second_batch))
    original_rows = collect_sorted_rows(warehouse.fact.read().drop("source_row_hash"))
    is_unstaged = "transaction_number <=> 'S-lost' AND load_id = 0"
    unmatched_rows = collect_sorted_rows(warehouse.fact.read().where(is_unstaged))
    staged_df = make_staged_df(
        spark, *first_batch, *second_batch, *gifts, *first_batch, *gifts
    )

    assert [widen_identity(warehouse, staged_df)[FACT_TABLE] for _ in range(2)] == [
        len(gifts),
        0,
    ]

    expected_warehouse = Warehouse(spark, str(tmp_path / "sound"))
    fact_df = warehouse.fact.read()
    build(expected_warehouse, staged_df, FactLayout(**layout_options))
    matched_df = fact_df.where(f"NOT ({is_unstaged})").drop("fact_id", "load_id")
    assert collect_sorted_rows(matched_df) == content(expected_warehouse)[0]
    assert collect_sorted_rows(fact_df.where(is_unstaged)) == unmatched_rows
    assert (
        collect_sorted_rows(fact_df.where("load_id < 2").drop("source_row_hash"))
        == original_rows
    )
    assert len(set(collect_sorted_values(fact_df, "fact_id"))) == len(
        original_rows
    ) + len(gifts)


def test_monthly_summary_handles_late_arriving_rows_reruns_and_rebuilds(
    spark, warehouse
):
    def update_and_collect_summary(since_load):
        summary_df = with_upsert_status(
            update_monthly_summary(warehouse).read(), since_load
        )
        return collect_sorted_rows(
            summary_df, "month(month)", "line_items", "total_value", "status"
        )

    build(
        warehouse,
        make_staged_df(
            spark,
            make_record(),
            make_record("S-2", instance_date="2026-08-01 00:00:00"),
        ),
    )
    assert update_and_collect_summary(0) == [
        (8, 1, 1000, "inserted"),
        (9, 1, 1000, "inserted"),
    ]

    late_record = make_record(
        "S-3", instance_date="2026-08-31 23:59:59", trans_value="5"
    )
    delta_df = make_staged_df(
        spark,
        make_record(),
        late_record,
        make_record("S-4", instance_date=None, trans_value=None),
    )
    expected = [
        (None, 1, None, "inserted"),
        (8, 2, 1005, "updated"),
        (9, 1, 1000, "unchanged"),
    ]
    for _ in range(2):
        refresh(warehouse, delta_df)
        assert update_and_collect_summary(1) == expected

    build(warehouse, make_staged_df(spark, late_record))
    assert warehouse.fact.loads() == [0]
    assert update_and_collect_summary(0) == [(8, 1, 5, "inserted")]
