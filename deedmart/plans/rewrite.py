"""Rewrite a star schema to compact it, persist a repair, or migrate it from another system."""

from functools import partial

from pyspark.sql import DataFrame

from deedmart.operators.line_items import STORED_MONTH
from deedmart.operators.star import Star
from deedmart.runtime import run_concurrently, estimated_bytes, session_settings
from deedmart.schemas import DIMENSIONS, FACT_MONTH, FACT_TABLE, FINGERPRINT
from deedmart.sources import filesystem
from deedmart.sources.table import LOAD_ID, Table
from deedmart.sources.warehouse import FactLayout, Warehouse, month_partitioned_table

TARGET_FILE_BYTES = 256 * 2**20


def write_star_generation(
    warehouse: Warehouse, star: Star, layout: FactLayout, rewrite: bool = False
) -> None:
    """Write ``star`` as the warehouse's next generation, preserving its keys and IDs.

    Set ``rewrite`` if it holds exactly the current line items, so that completed deliveries are
    not reprocessed.
    """
    fact_df = _with_month(star.fact)
    dfs_by_table = {dimension.name: star.members(dimension) for dimension in DIMENSIONS}
    dfs_by_table[FACT_TABLE] = fact_df.withColumn(
        FINGERPRINT, fact_df[FINGERPRINT].cast("string")
    )
    with warehouse.next_generation(layout, rewrite) as new_generation:
        tables = new_generation.star_tables().items()
        run_concurrently(
            warehouse.spark,
            *(partial(table.append, dfs_by_table[name]) for name, table in tables),
        )


def adopt(warehouse: Warehouse, external_star: Star) -> None:
    """Import another system's star schema, so that refreshes continue from its keys and IDs.

    Its fingerprints cannot be recomputed, so an imported line item is not detected as a duplicate
    if it is re-sent.
    """
    write_star_generation(warehouse, external_star, FactLayout(adopted_keys=True))


def compact(warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact all loads into one, with monthly fact partitions in files of about ``file_bytes``."""
    star = warehouse.star()
    with session_settings(warehouse.spark, _file_size_settings(star.fact, file_bytes)):
        write_star_generation(warehouse, star, warehouse.layout, rewrite=True)


def copy_partitioned_by_month(
    fact_df: DataFrame, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> Table:
    """Copy any fact table unchanged to a new table at ``path``, using the layout of ``compact``."""
    spark = fact_df.sparkSession
    output_df = _with_month(fact_df)
    table = month_partitioned_table(spark, path, dict(output_df.dtypes))
    if any(name[0] not in "._" for name in filesystem.list_child_names(spark, path)):
        raise FileExistsError(f"There is a table at {path} already.")
    with session_settings(spark, _file_size_settings(fact_df, file_bytes)):
        table.append(output_df)
    return table


def _with_month(fact_df: DataFrame) -> DataFrame:
    return fact_df.drop(FACT_MONTH, LOAD_ID).selectExpr("*", STORED_MONTH)


def _file_size_settings(fact_df: DataFrame, file_bytes: int) -> dict[str, str]:
    """Return Spark settings that split large monthly partitions across tasks and files.

    The record limit per file is estimated from the rows' current size on disk.
    """
    records_per_file = fact_df.count() * file_bytes // max(estimated_bytes(fact_df), 1)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes),
        "spark.sql.files.maxRecordsPerFile": str(records_per_file),
    }
