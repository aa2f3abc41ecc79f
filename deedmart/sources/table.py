"""A Parquet table partitioned by ``load_id``, the sequence number of each write.

The format is plain partitioned Parquet, readable by any tool. The load ID makes jobs restartable
and incremental: a write can be retried under the same ID, and a reader can select only the loads
it has not processed. Concurrent writers are not supported.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from deedmart.runtime import create_literal_df
from deedmart.schemas import Columns, to_ddl
from deedmart.sources import filesystem

LOAD_ID = "load_id"


@dataclass(frozen=True)
class Table:
    """A table at ``path`` with declared ``columns``, created on first write.

    If ``period`` is set, each load is subpartitioned by that column, with files sorted by ``order``.
    """

    spark: SparkSession
    path: str
    columns: Columns
    period: str | None = None
    order: tuple[str, ...] = ()

    def loads(self) -> list[int]:
        """Return the stored load IDs in ascending order."""
        prefix = f"{LOAD_ID}="
        names = filesystem.list_child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def next_load(self) -> int:
        """Return the load ID for the next write."""
        return max(self.loads(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the current rows with their ``load_id``. Later writes do not appear in the result."""
        return self._scan(self.path, {**self.columns, LOAD_ID: "bigint"})

    def read_load(self, load_id: int) -> DataFrame:
        """Read one load without listing the files of other loads. A missing load reads as empty."""
        return self._scan(self.load_folder(load_id), self.columns)

    def read_latest(self) -> DataFrame:
        """Read the latest load, for tables in which each load is a full snapshot."""
        return self.read_load(self.next_load() - 1)

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next load and return the row count. Empty input creates no load."""
        return self.commit_load(df, self.next_load())

    def commit_load(self, df: DataFrame, load_id: int) -> int:
        """Write ``df`` as load ``load_id``. Each partition becomes visible only when complete.

        Spark stages the files in a job-specific folder, so files left by a crashed job are never
        committed by a later one, as can happen in append mode.
        """
        return self._write_partitions(df, str(load_id))

    def overwrite_load(self, df: DataFrame, load_id: int) -> None:
        """Overwrite load ``load_id`` with ``df``, even if empty, discarding any earlier attempt."""
        df.selectExpr(*self.columns).write.mode("overwrite").parquet(
            self.load_folder(load_id)
        )

    def rewrite(self, df: DataFrame, rebalance: bool = True) -> int:
        """Overwrite the loads whose ``load_id`` appears in ``df``, which may read from this table.

        ``rebalance`` is unnecessary if ``df`` is already range-partitioned by the period column.
        """
        return self._write_partitions(df, LOAD_ID, rebalance)

    def load_folder(self, load_id: int) -> str:
        """Return the partition path of a load."""
        return f"{self.path}/{LOAD_ID}={load_id:d}"

    def _scan(self, folder: str, columns: Columns) -> DataFrame:
        if not filesystem.exists(self.spark, folder):
            return create_literal_df(self.spark, [], columns).limit(0)
        return self.spark.read.schema(to_ddl(columns)).parquet(folder)

    def _write_partitions(
        self, df: DataFrame, load_id_expr: str, rebalance: bool = True
    ) -> int:
        df = df.selectExpr(*self.columns, f"{load_id_expr} AS {LOAD_ID}")
        partition_cols = [LOAD_ID]
        if self.period:
            # Rebalancing coalesces a small period into one task and splits a large one across many.
            partition_cols.append(self.period)
            df = df.hint("rebalance", self.period) if rebalance else df
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        observation = Observation()
        (
            df.observe(observation, expr("count(*) AS row_count"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=partition_cols)
        )
        return observation.get["row_count"]


class VersionedWriter:
    """A writer for a table in which each load is a full snapshot.

    It retains the last ``KEPT`` versions it wrote, giving active readers time to finish, and deletes
    its older ones. Versions from earlier runs are never deleted.
    """

    KEPT = 3

    def __init__(self, table: Table) -> None:
        self.table = table
        self._own = filesystem.OwnedFolders(table.spark)

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` with ``version`` as its load ID."""
        with self._own.making(self.table.load_folder(version)):
            self.table.commit_load(df, version)
        self._own.keep_last(self.KEPT)
