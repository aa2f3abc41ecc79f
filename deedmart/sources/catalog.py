"""Register path-based tables in the Spark catalog so they can be queried with SQL."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from deedmart.operators.reshape import union_all
from deedmart.runtime import run_concurrently, create_literal_df
from deedmart.sources import filesystem

INVENTORY_SCHEMA = {
    "schema_name": "string",
    "table_name": "string",
    "column_count": "int",
    "row_count": "bigint",
}


def publish_schema(
    spark: SparkSession, schema: str, location: str, table_paths: Mapping[str, str]
) -> None:
    """Create ``schema`` at ``location`` if needed and define a view over each Parquet path.

    Views copy no data, always reflect the latest load and are safe to recreate.
    """
    create_sql = (
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION :location"
    )
    spark.sql(create_sql, {"location": filesystem.qualify_path(spark, location)})
    statements = [
        f"CREATE OR REPLACE VIEW {qualify_table_name(schema, name)}"
        f" AS SELECT * FROM parquet.{_quote_identifier(filesystem.qualify_path(spark, path))}"
        for name, path in table_paths.items()
    ]
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in statements)
    )


def build_inventory(spark: SparkSession, schemas: Iterable[str]) -> DataFrame:
    """Return the column and row counts of each table or view in ``schemas``."""
    size_dfs = [create_literal_df(spark, [], INVENTORY_SCHEMA)]
    for schema in schemas:
        for table in spark.sql(f"SHOW TABLES IN {_quote_identifier(schema)}").collect():
            if not table.isTemporary:
                size_dfs.append(_get_table_size(spark, schema, table.tableName))
    return union_all(size_dfs)


def qualify_table_name(schema: str, name: str) -> str:
    """Return the quoted, schema-qualified table name."""
    return f"{_quote_identifier(schema)}.{_quote_identifier(name)}"


def _get_table_size(spark: SparkSession, schema: str, name: str) -> DataFrame:
    df = spark.table(qualify_table_name(schema, name))
    return df.select(
        lit(schema.lower()), lit(name.lower()), lit(len(df.columns)), expr("count(*)")
    ).toDF(*INVENTORY_SCHEMA)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
