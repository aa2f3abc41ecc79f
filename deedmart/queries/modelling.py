"""Building a star from ``transactions_staging`` and refreshing it from ``transactions_delta``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deedmart import schemas
from deedmart.functions import exprs
from deedmart.functions.keys import extend_fingerprint
from deedmart.functions.measures import LINE_ITEMS, TOTAL_VALUE
from deedmart.operators.cleaning import clean_rows, line_item_fingerprint
from deedmart.operators.dimensions import LABEL_SLOTS, look_up_keys, stack_members
from deedmart.operators.reshape import to_long, union_all
from deedmart.plans import evolve
from deedmart.plans.build import build, build_dimension
from deedmart.plans.chain import (
    process_pending_deliveries,
    refresh_and_validate,
    run_history,
)
from deedmart.plans.refresh import merge_members, refresh
from deedmart.plans.rewrite import adopt, copy_partitioned_by_month
from deedmart.plans.summary import update_monthly_summary, with_upsert_status
from deedmart.runtime import run_concurrently, create_literal_df, new_scratch_path
from deedmart.schemas import DIMENSIONS, FACT_ATTRIBUTES, FINGERPRINT, LABELS, Dimension
from deedmart.sources.dataset import (
    read_published_star,
    read_delta,
    read_staging,
    read_table,
)
from deedmart.sources.table import LOAD_ID
from deedmart.sources.warehouse import FactLayout, Warehouse


def clean_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staging rows with normalised text and safely cast values."""
    return clean_rows(read_staging(spark, data_dir), keep=["export_date"])


def build_dim_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the area dimension with one stable surrogate key per normalised area name."""
    return _build_and_read_dimension(spark, data_dir, schemas.AREA)


def build_dim_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of property types and subtypes."""
    return _build_and_read_dimension(spark, data_dir, schemas.PROPERTY_TYPE)


def build_dim_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the junk dimension that combines the five transaction-type flags."""
    return _build_and_read_dimension(spark, data_dir, schemas.TRANSACTION_TYPE)


def build_dim_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the room-layout dimension, distinguishing "not applicable" from "not captured"."""
    return _build_and_read_dimension(spark, data_dir, schemas.ROOMS)


def build_dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the project dimension, with a default member for rows that have no project."""
    return _build_and_read_dimension(spark, data_dir, schemas.PROJECT)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the stored fact rows joined to their dimension labels."""
    fact_df = _create_populated_warehouse(spark, data_dir).star().rows(LABELS)
    return fact_df.selectExpr("fact_id", *FACT_ATTRIBUTES, *LABELS, FINGERPRINT)


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's keys in the published dimensions; unmatched keys are null."""
    passthrough_columns = ["transaction_number", "instance_date", "export_date"]
    members = read_published_star(spark, data_dir).members
    return look_up_keys(read_staging(spark, data_dir), members, passthrough_columns)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, refresh it twice, and return row and insert counts per table."""
    warehouse = _create_empty_warehouse(spark)
    delta_df = read_delta(spark, data_dir)
    metrics = {
        "rows_before": build(warehouse, read_staging(spark, data_dir)),
        "rows_inserted": refresh(warehouse, delta_df),
        "rerun_inserted": refresh(warehouse, delta_df),
        "rows_after": warehouse.row_counts(),
    }
    rows = [
        {
            "table_name": table,
            **{metric: counts[table] for metric, counts in metrics.items()},
        }
        for table in metrics["rows_after"]
    ]
    return create_literal_df(
        spark, rows, {"table_name": "string", **dict.fromkeys(metrics, "bigint")}
    )


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delta into copies of the published dimensions and return the new members."""
    warehouse = _create_empty_warehouse(spark)

    def copy_dimension(dimension: Dimension) -> None:
        published_df = read_table(spark, data_dir, dimension.name)
        warehouse.dimension(dimension).overwrite_load(published_df, load_id=0)

    run_concurrently(
        spark, *(partial(copy_dimension, dimension) for dimension in DIMENSIONS)
    )
    merge_members(warehouse, read_delta(spark, data_dir))
    return stack_members(lambda dimension: warehouse.dimension(dimension).read_load(1))


def merge_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, refresh it from the delta, and return only the inserted fact rows."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    refresh_load_id = warehouse.fact.next_load()
    refresh(warehouse, read_delta(spark, data_dir))
    label_columns = ["area_name", "project_name"]
    inserted_df = (
        warehouse.star().where(f"{LOAD_ID} = {refresh_load_id}").rows(label_columns)
    )
    return inserted_df.selectExpr("fact_id", *FACT_ATTRIBUTES, *label_columns)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a refresh interrupted after the dimension merge and return fact metrics per area."""
    interrupted = _create_populated_warehouse(spark, data_dir)
    delta_df = read_delta(spark, data_dir)
    merge_members(interrupted, delta_df)

    restarted = Warehouse(spark, interrupted.root)
    refresh(restarted, delta_df)
    agg_exprs = exprs(
        "count(*) AS fact_rows",
        "count(DISTINCT fact_id) AS distinct_fact_ids",
        f"count(DISTINCT {FINGERPRINT}) AS distinct_hashes",
        TOTAL_VALUE,
    )
    return restarted.star().rows(["area_name"]).groupBy("area_name").agg(*agg_exprs)


def scheduled_refresh_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and validate the warehouse once per export and return a summary of each run."""
    warehouse = _create_empty_warehouse(spark)
    process_pending_deliveries(
        warehouse, read_staging(spark, data_dir), data_dir, delivered_by="export_date"
    )
    metric_columns = ("fact_inserted", "fact_rows", "orphan_keys", "avg_value")
    validation_state = (
        f"max(state) FILTER (WHERE task_name = '{schemas.VALIDATE_TASK}')"
    )
    runs = (
        run_history(warehouse)
        .read()
        .groupBy(*exprs("cast(delivery AS date) AS export_date"))
    )
    return runs.agg(
        *exprs(*(f"max({name}) AS {name}" for name in metric_columns)),
        *exprs(f"{validation_state} AS validation_state"),
    )


def track_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``land_number`` to a newly built fact table, refresh, validate, and return all rows."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    refresh_load_id = warehouse.fact.next_load()
    evolve.add_fact_column(warehouse, "land_number")
    refresh_and_validate(warehouse, read_delta(spark, data_dir))
    return warehouse.fact.read().selectExpr(
        "transaction_number",
        "transaction_date",
        "transaction_value_aed",
        "land_number",
        f"{LOAD_ID} = {refresh_load_id} AS from_delta",
    )


def widen_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build without ``group_en`` in the fingerprint, add it, and count recovered rows per area."""
    warehouse = _create_empty_warehouse(spark)
    staging_df = read_staging(spark, data_dir)
    identity_columns = tuple(
        name for name in schemas.TRACKED_COLUMNS if name != "group_en"
    )
    build(warehouse, staging_df, FactLayout(identity=identity_columns))
    repair_load_id = warehouse.fact.next_load()
    evolve.widen_identity(warehouse, staging_df)
    count_exprs = exprs(
        f"count_if({LOAD_ID} < {repair_load_id}) AS rows_before",
        f"count_if({LOAD_ID} = {repair_load_id}) AS rows_recovered",
        "count(*) AS rows_after",
    )
    return warehouse.star().rows(["area_name"]).groupBy("area_name").agg(*count_exprs)


def kpi_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly area summary, upsert the delta, and return rows with their upsert status."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    update_monthly_summary(warehouse)
    refresh_load_id = warehouse.fact.next_load()
    refresh(warehouse, read_delta(spark, data_dir))
    summary_df = with_upsert_status(
        update_monthly_summary(warehouse).read(), since_load=refresh_load_id
    )
    return summary_df.select(
        "area_name", "month", "line_items", "total_value", "status"
    )


def add_dimension_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``nearest_metro`` to the project dimension, refresh, validate, and return its members."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    staging_df = read_staging(spark, data_dir)
    project_dim = schemas.PROJECT
    refresh_load_id = warehouse.dimension(project_dim).next_load()
    evolve.add_member_column(
        warehouse, staging_df, project_dim, "nearest_metro", "nearest_metro_en"
    )
    refresh_and_validate(warehouse, read_delta(spark, data_dir))
    members_df = warehouse.dimension(project_dim).read()
    return members_df.selectExpr(
        f"* EXCEPT ({LOAD_ID})", f"{LOAD_ID} = {refresh_load_id} AS from_delta"
    )


def add_fingerprint_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``land_number`` to the fingerprint, refresh, and flag re-sent line items loaded again."""
    warehouse = _create_populated_warehouse(spark, data_dir)
    delta_df = read_delta(spark, data_dir)
    refresh_load_id = warehouse.fact.next_load()
    existing_df = warehouse.fact.read().select(FINGERPRINT)
    evolve.add_identifying_column(warehouse, "land_number")
    refresh_and_validate(warehouse, delta_df)

    extended_fingerprint = extend_fingerprint(FINGERPRINT, ["land_number"])
    resent_df = (
        delta_df.selectExpr(
            f"{line_item_fingerprint()} AS {FINGERPRINT}", "land_number"
        )
        .distinct()
        .join(existing_df, FINGERPRINT)
        .selectExpr(f"{extended_fingerprint} AS {FINGERPRINT}", "'resent' AS origin")
    )
    fact_df = warehouse.fact.read().join(resent_df.distinct(), FINGERPRINT, "left")
    return fact_df.selectExpr(
        "fact_id",
        "transaction_number",
        "transaction_date",
        "transaction_value_aed",
        "land_number",
        f"if({LOAD_ID} < {refresh_load_id}, 'staged', coalesce(origin, 'new')) AS origin",
        FINGERPRINT,
    )


def adopt_published_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and refresh the published star schema; count existing and new facts per member."""
    warehouse = _create_empty_warehouse(spark)
    adopt(warehouse, read_published_star(spark, data_dir))
    published_df = stack_members(warehouse.star().members)
    refresh_load_id = warehouse.fact.next_load()
    refresh_and_validate(warehouse, read_staging(spark, data_dir))

    star = warehouse.star()
    join_keys = ["dimension", "member_id"]
    fact_keys_df = to_long(
        star.fact, {dim.name: dim.key for dim in DIMENSIONS}, keep=[LOAD_ID]
    )
    comparisons = {"published_facts": "<", "added_facts": ">="}
    counts_df = (
        fact_keys_df.toDF(LOAD_ID, *join_keys)
        .groupBy(*join_keys)
        .agg(
            *exprs(
                *(
                    f"count_if({LOAD_ID} {op} {refresh_load_id}) AS {alias}"
                    for alias, op in comparisons.items()
                )
            )
        )
    )
    members_df = (
        union_all(
            [
                stack_members(star.members),
                published_df.selectExpr("*", "member_id AS published"),
            ]
        )
        .groupBy(*join_keys, *LABEL_SLOTS)
        .agg(*exprs("max(published) AS published_id"))
    )
    member_counts_df = members_df.join(counts_df, join_keys, "left").fillna(
        0, list(comparisons)
    )
    return member_counts_df.select(
        "dimension", "published_id", *LABEL_SLOTS, *comparisons
    )


def compact_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the published fact table into a month-partitioned copy and summarise each month."""
    fact_df = read_table(spark, data_dir, schemas.FACT_TABLE)
    compacted_df = copy_partitioned_by_month(
        fact_df, new_scratch_path(spark, "fact")
    ).read()
    with_file_df = compacted_df.selectExpr("*", "input_file_name() AS file")
    return with_file_df.groupBy(*exprs(f"{schemas.FACT_MONTH} AS month")).agg(
        *exprs(
            LINE_ITEMS,
            "min(fact_id) AS first_fact_id",
            "max(fact_id) AS last_fact_id",
            TOTAL_VALUE,
            "count(DISTINCT file) AS data_files",
        )
    )


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_empty_warehouse(spark)
    build(warehouse, read_staging(spark, data_dir))
    return warehouse


def _build_and_read_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = _create_empty_warehouse(spark)
    build_dimension(warehouse, read_staging(spark, data_dir), dimension)
    return warehouse.dimension(dimension).read().drop(LOAD_ID)
