"""Shared Spark session utilities: scratch space, caching, size estimates and concurrent jobs."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deedmart.schemas import Columns, to_ddl
from deedmart.sources import filesystem

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# On-disk size; rows take about ten times as much memory during a sort or aggregation.
TASK_BYTES = 16 * 2**20
# A larger estimate may just mean that Spark does not know the size.
MAX_TRUSTED_BYTES = 2**40

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="deedmart-")
        spark.conf.set(CHECKPOINT_SETTING, folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Only an enclosing ``scratch_scope`` deletes it."""
    parent = _scope_folder.get() or get_shared_folder(spark)
    return f"{parent}/deedmart-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths under one temporary folder, and delete it on exit.

    DataFrames that read scratch tables must be consumed inside the block.
    """
    with filesystem.temporary_folder(
        spark, get_shared_folder(spark), "deedmart-scope-"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates lineage, protects against executor loss, and gives Spark size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitions(rows: DataFrame, by: str) -> dict[str, DataFrame]:
    """Like ``materialize``, but partition on the column ``by`` and return one DataFrame per value.

    The column must hold a few path-safe values. Each partition is coalesced according to its size,
    so writing out a small one produces a single file.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "parts")
    prefix = f"{by}="
    rows.write.parquet(path, partitionBy=by)
    partitions = {}
    for name in filesystem.list_child_names(spark, path):
        if name.startswith(prefix):
            partition_df = spark.read.schema(rows.drop(by).schema).parquet(
                f"{path}/{name}"
            )
            num_tasks = 1 + estimated_bytes(partition_df) // TASK_BYTES
            partitions[name.removeprefix(prefix)] = partition_df.coalesce(num_tasks)
    return partitions


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from records without a Python worker; missing columns are null."""
    records_json = json.dumps(records, default=lambda value: value.isoformat())
    query = f"SELECT inline(from_json(:records, 'array<struct<{to_ddl(columns)}>>'))"
    return spark.sql(query, {"records": records_json})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark SQL settings for the duration of the block."""
    previous_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate without running a job: file sizes for a scan, huge if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def sized_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Limit each task in the block to about ``TASK_BYTES`` of ``inputs`` to avoid spilling.

    Existing settings that produce smaller tasks are preserved. Inputs of unknown size are ignored.
    """
    total_bytes = sum(
        size for size in map(estimated_bytes, inputs) if size <= MAX_TRUSTED_BYTES
    )
    partitions_key = "spark.sql.shuffle.partitions"
    settings = {
        partitions_key: str(
            max(total_bytes // TASK_BYTES, int(spark.conf.get(partitions_key)))
        )
    }
    # Shuffle data is about twice the size of the stored input.
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, max_bytes in limits.items():
        settings[name] = str(min(max_bytes, parse_bytes(spark.conf.get(name))))
    with session_settings(spark, settings):
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for all jobs before returning or raising, so none is still writing after a failure.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Like ``run_concurrently``, but return the results keyed by job name."""
    return dict(zip(jobs, run_concurrently(spark, *jobs.values())))
