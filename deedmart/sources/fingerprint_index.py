"""Deduplicate incoming line items against stored history without shuffling the history.

History quickly grows much larger than an export, so its fingerprints are also stored as 16-byte
values in hash-bucketed files. Only the incoming items are shuffled to match those buckets.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, unhex

from deedmart.operators.lookup import is_broadcastable
from deedmart.runtime import estimated_bytes
from deedmart.schemas import FINGERPRINT
from deedmart.sources import filesystem
from deedmart.sources.table import LOAD_ID, Table

# When a table outgrows its bucket count, a new index is built with four times as many buckets.
TABLE_BYTES_PER_BUCKET = 2**30
MIN_BUCKETS, MAX_BUCKETS = 16, 2**16


@dataclass(frozen=True)
class FingerprintIndex:
    """A bucketed index at ``path`` of the fingerprints in an append-only ``table``.

    New loads are indexed before each use, and progress is recorded after the write. An interrupted
    update may leave harmless duplicates, but never causes false negatives or false positives.
    """

    table: Table
    path: str

    def unseen(self, items: DataFrame) -> DataFrame:
        """Return the ``items`` whose fingerprint is not in the table. Small tables skip the index."""
        history = self.table.read()
        if is_broadcastable(history):
            return items.join(
                broadcast(history.select(FINGERPRINT)), FINGERPRINT, "left_anti"
            )
        index_df = self._caught_up(history).hint("merge")
        return items.join(
            index_df, unhex(FINGERPRINT) == col("known_bytes"), "left_anti"
        )

    def _caught_up(self, history: DataFrame) -> DataFrame:
        spark = self.table.spark
        size_bytes = estimated_bytes(history)
        buckets = MIN_BUCKETS
        while buckets < MAX_BUCKETS and size_bytes > buckets * TABLE_BYTES_PER_BUCKET:
            buckets *= 4
        folder = f"{self.path}/{buckets}_buckets"
        start_load_id = max(
            map(int, filesystem.list_child_names(spark, f"{folder}/progress")),
            default=0,
        )
        with _register_bucketed_table(spark, f"{folder}/data", buckets) as table_name:
            if start_load_id < (next_load_id := self.table.next_load()):
                new_df = history.where(f"{LOAD_ID} >= {start_load_id}").select(
                    unhex(FINGERPRINT)
                )
                new_df.toDF("bytes").repartition(buckets, "bytes").write.insertInto(
                    table_name
                )
                filesystem.write_text(spark, f"{folder}/progress/{next_load_id}", "")
            return spark.table(table_name)


@contextmanager
def _register_bucketed_table(
    spark: SparkSession, folder: str, buckets: int
) -> Iterator[str]:
    """Temporarily register ``folder`` as a table, since bucketing requires a catalog table.

    The table is external, so its files and any DataFrames read from it survive the drop.
    """
    table_name = f"spark_catalog.default.deedmart_fingerprints_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table_name} (known_bytes binary) USING parquet CLUSTERED BY (known_bytes)"
        f" SORTED BY (known_bytes) INTO {buckets} BUCKETS LOCATION :folder",
        {"folder": filesystem.qualify_path(spark, folder)},
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
