"""Readers for a dataset folder, which stores each input or published table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from deedmart import schemas
from deedmart.operators.star import Star

TABLES: dict[str, schemas.Columns] = {
    "export_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "transactions_staging": schemas.STAGING,
    "transactions_delta": {**schemas.RECORD, "land_number": "string"},
    # The published fact table comes from a legacy system that uses 64-bit integer fingerprints.
    schemas.FACT_TABLE: {**schemas.FACT, schemas.FINGERPRINT: "bigint"},
    **{dimension.name: dimension.columns for dimension in schemas.DIMENSIONS},
    "rls_bridge": schemas.GRANTS,
    "task_history": schemas.TASK_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged rows from all exports to date."""
    return read_table(spark, data_dir, "transactions_staging")


def read_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the next export."""
    return read_table(spark, data_dir, "transactions_delta")


def read_published_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the published fact table and its five dimensions."""
    return Star(
        fact=read_table(spark, data_dir, schemas.FACT_TABLE),
        members=lambda dimension: read_table(spark, data_dir, dimension.name),
    )
