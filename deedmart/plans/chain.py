"""The pipeline that a scheduler calls: refresh, then validate, logging both to the run history."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from deedmart.functions import exprs
from deedmart.functions.keys import surrogate_key
from deedmart.operators.reshape import add_missing_text_columns
from deedmart.plans.refresh import refresh
from deedmart.plans.validate import (
    QualityGateError,
    describe_failure,
    build_quality_report,
)
from deedmart.runtime import create_literal_df
from deedmart.schemas import (
    EXECUTING,
    FACT_TABLE,
    FAILED,
    REFRESH_TASK,
    SUCCEEDED,
    TASK_RUNS,
    VALIDATE_TASK,
)
from deedmart.sources.table import Table
from deedmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_HISTORY = {
    **TASK_RUNS,
    "origin": "bigint",
    "source": "string",
    "delivery": "string",
    "staged_rows": "bigint",
    "digest": "string",
    "members_inserted": "bigint",
    "fact_inserted": "bigint",
    "duplicate_keys": "bigint",
    "orphan_keys": "bigint",
    "duplicate_fingerprints": "bigint",
    "fact_rows": "bigint",
    "avg_value": "double",
}


@dataclass(frozen=True)
class Delivery:
    """An input batch as recorded in the run history: source, identifier, row count and digest."""

    source: str
    delivery: str
    staged_rows: int | None = None
    digest: str | None = None


def run_history(warehouse: Warehouse) -> Table:
    """Return the run history table, which has one load per pipeline run.

    Each row holds the state, timestamps, error and metrics of one task run.
    """
    return Table(warehouse.spark, f"{warehouse.root}/run_history", RUN_HISTORY)


class ChainRunRecord:
    """The run history entry for one pipeline run, which has at most two tasks.

    A warehouse has a single writer, so a task still marked as executing when the next run starts
    belongs to a terminated process and is marked as failed.
    """

    def __init__(self, warehouse: Warehouse, delivery: Delivery | None = None) -> None:
        self._history = run_history(warehouse)
        self._load_id = self._history.next_load()
        self._shared = {
            "origin": warehouse.origin,
            **(asdict(delivery) if delivery else {}),
        }
        self._runs: list[dict] = []
        if self._load_id:
            self._close_dead_task(self._load_id - 1)

    def start(self, task_name: str) -> dict:
        """Record a task as executing and persist the previous task's outcome."""
        run_id = 2 * self._load_id + len(self._runs) + 1
        run = {
            "run_id": run_id,
            "task_name": task_name,
            "state": EXECUTING,
            **self._shared,
        }
        self._runs.append(run | {"scheduled_time": datetime.now()})
        self.save()
        return self._runs[-1]

    @contextmanager
    def task(self, name: str) -> Iterator[dict]:
        """Start a task and capture its outcome, which the next ``start`` or ``save`` persists."""
        run = self.start(name)
        run["state"] = SUCCEEDED
        try:
            yield run
        except BaseException as error:
            run.update(state=FAILED, error_message=f"{type(error).__name__}: {error}")
            raise
        finally:
            run["completed_time"] = datetime.now()
            log.info("%s %s %s", name, run["state"], run.get("error_message", ""))

    def save(self) -> None:
        """Persist the current state of all tasks."""
        self._store(self._runs, self._load_id)

    def _close_dead_task(self, load_id: int) -> None:
        runs = [row.asDict() for row in self._history.read_load(load_id).collect()]
        for run in runs:
            if run["state"] == EXECUTING:
                error = "The task's process ended without recording a result."
                run.update(
                    state=FAILED, completed_time=datetime.now(), error_message=error
                )
                self._store(runs, load_id)

    def _store(self, runs: list[dict], load_id: int) -> None:
        self._history.commit_load(
            create_literal_df(self._history.spark, runs, RUN_HISTORY), load_id
        )


def refresh_and_validate(
    warehouse: Warehouse, staged_df: DataFrame, delivery: Delivery | None = None
) -> bool:
    """Refresh from ``staged_df``, validate the stored tables, and return whether all checks passed.

    A refresh error is recorded and re-raised, and validation is skipped. A failed check is
    recorded, but does not roll back the refresh or block later runs.
    """
    run_record = ChainRunRecord(warehouse, delivery)
    try:
        with run_record.task(REFRESH_TASK) as run:
            insert_counts = refresh(warehouse, staged_df)
            run["fact_inserted"] = insert_counts.pop(FACT_TABLE)
            run["members_inserted"] = sum(insert_counts.values())
        with run_record.task(VALIDATE_TASK) as run:
            (report,) = build_quality_report(warehouse.star()).collect()
            run.update(report.asDict())
            if not report.passed:
                run.update(state=FAILED, error_message=describe_failure(report))
    finally:
        run_record.save()
    return report.passed


def require_validated(warehouse: Warehouse) -> None:
    """Raise ``QualityGateError`` if the latest task since the build failed or has not finished."""
    latest_runs_df = (
        run_history(warehouse).read_latest().where(col("origin") == warehouse.origin)
    )
    if unsuccessful_run := latest_runs_df.where(col("state") != SUCCEEDED).first():
        raise QualityGateError(
            unsuccessful_run.error_message
            or f"{unsuccessful_run.task_name} has not ended."
        )


def process_pending_deliveries(
    warehouse: Warehouse,
    staged_df: DataFrame,
    source: str,
    delivered_by: str,
    by_files: bool = False,
) -> None:
    """Refresh and validate each pending delivery in ``staged_df``, oldest first.

    ``source`` names the staging table, and ``delivered_by`` is the column that identifies a
    delivery, such as the export date or load ID. Deliveries are tracked by an order-independent
    digest of their rows, so any change makes a delivery pending again. A rebuild does the same for
    all deliveries. For immutable files, as in a landing zone, ``by_files`` hashes only file names.

    Refreshes are insert-only, so processing one delivery gives the same result as reprocessing all
    rows to date. Deliveries are never skipped: an error aborts the call, and the next call resumes
    from the failed delivery.
    """
    columns = warehouse.layout.staged_columns
    hash_expr = surrogate_key(["input_file_name()"] if by_files else columns)
    deliveries_df = (
        add_missing_text_columns(staged_df, columns)
        .select(col(delivered_by).alias("value"), expr(f"{hash_expr} AS content"))
        .groupBy("value")
        .agg(
            *exprs(
                "count(*) AS staged_rows",
                "string(sum(content::decimal(28, 0))) AS digest",
            )
        )
        .selectExpr("*", "coalesce(cast(value AS string), 'unknown') AS delivery")
    )
    history_filter = (col("source") == source) & (col("origin") == warehouse.origin)
    completed_df = (
        run_history(warehouse)
        .read()
        .where(history_filter)
        .where("fact_rows IS NOT NULL")
    )
    pending_df = deliveries_df.join(
        completed_df, ["delivery", "staged_rows", "digest"], "left_anti"
    )
    for row in pending_df.coalesce(1).orderBy("value").collect():
        delivery_df = staged_df.where(col(delivered_by).eqNullSafe(row.value))
        delivery = Delivery(source, row.delivery, row.staged_rows, row.digest)
        refresh_and_validate(warehouse, delivery_df, delivery)
