"""Landing zone storage: the transactions table and its load audit tables."""

import json

from pyspark.sql import DataFrame, SparkSession

from deedmart import schemas
from deedmart.sources import filesystem
from deedmart.sources.table import LOAD_ID, Table


class LandingZone:
    """The landing zone tables under ``root``. A missing table reads as empty.

    A load is committed by its entry in ``history``, which is written last.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.history = Table(spark, f"{root}/load_history", schemas.LOAD_REPORT)
        self.files = Table(spark, f"{root}/landed_files", schemas.LANDED_FILE)
        self.quarantine = Table(spark, f"{root}/quarantine", schemas.QUARANTINE)
        self.null_profile = Table(spark, f"{root}/null_profile", schemas.NULL_PROFILE)
        self.record_counts = Table(
            spark, f"{root}/record_counts", schemas.RECORD_COUNTS
        )
        self._columns_path = f"{root}/_columns.json"

    def exists(self) -> bool:
        """Return whether the transactions table has been created."""
        return filesystem.exists(self.spark, self._columns_path)

    def ensure_table(self, columns: schemas.Columns) -> None:
        """Create the transactions table if needed, or add any missing ``columns`` to its schema.

        Added columns are null for earlier loads. Type changes are rejected, so typed and all-text
        records cannot be mixed in one table.
        """
        existing = self.transactions.columns if self.exists() else {}
        if conflicts := [
            name
            for name, dtype in columns.items()
            if existing.get(name, dtype) != dtype
        ]:
            raise ValueError(f"{self.root} already holds {conflicts} with other types.")
        if not columns.keys() <= existing.keys():
            merged_schema = {"file_name": "string", **existing, **columns}
            filesystem.write_text(
                self.spark, self._columns_path, json.dumps(merged_schema)
            )

    @property
    def transactions(self) -> Table:
        """The table of loaded records, each with its source ``file_name``."""
        schema_json = filesystem.read_text(self.spark, self._columns_path)
        if schema_json is None:
            raise FileNotFoundError(f"Nothing has been loaded into {self.root}")
        return Table(self.spark, f"{self.root}/transactions", json.loads(schema_json))

    def committed_rows(self) -> DataFrame:
        """Return the rows of committed loads, excluding any running or interrupted load."""
        return self.transactions.read().where(f"{LOAD_ID} < {self.history.next_load()}")

    def committed_files(self) -> DataFrame:
        """Return the path, size and modification time of every file in a committed load."""
        if not set(self.history.loads()) <= set(self.files.loads()):
            raise RuntimeError(f"{self.root} has loads without a list of their files.")
        return (
            self.files.read()
            .where(f"{LOAD_ID} < {self.history.next_load()}")
            .drop(LOAD_ID)
        )
