"""Streaming data quality monitors that check incoming rows before they reach the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from deedmart.functions import exprs
from deedmart.functions.text import any_null
from deedmart.operators.cleaning import CLEANING_EXPRS
from deedmart.operators.dimensions import Members
from deedmart.operators.reshape import to_long, union_all
from deedmart.runtime import session_settings
from deedmart.schemas import AREA, PROJECT, REQUIRED_COLUMNS, ROOMS, Dimension
from deedmart.sources.table import Table, VersionedWriter
from deedmart.streaming.runner import start_stream

_QUALITY_SCHEMA = {
    "export_date": "date",
    "row_count": "bigint",
    "bad_dates": "bigint",
    "bad_values": "bigint",
    "orphan_rows": "bigint",
    "would_fail_gate": "boolean",
}
_UNKNOWN_MEMBERS_SCHEMA = {
    "dimension": "string",
    "label": "string",
    "row_count": "bigint",
    "first_export": "date",
    "last_export": "date",
}


class QualityMonitor:
    """Counts the rows per export that have an invalid date or value or would fail the orphan check.

    Runs as a streaming aggregation with one state row per export. Each micro-batch writes the full
    result, versioned by batch ID.
    """

    input_columns = ("instance_date", "trans_value", *REQUIRED_COLUMNS)

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._progress = f"{root}/progress"
        self._results = Table(spark, f"{root}/exports", _QUALITY_SCHEMA)

    def start(self, staged_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the counts from ``staged_df``."""
        is_orphan = any_null(REQUIRED_COLUMNS)
        counts_df = staged_df.groupBy("export_date").agg(
            *exprs(
                "count(*) AS row_count",
                f"count_if({CLEANING_EXPRS['transaction_date']} IS NULL) AS bad_dates",
                f"count_if({CLEANING_EXPRS['transaction_value_aed']} IS NULL) AS bad_values",
                f"count_if({is_orphan}) AS orphan_rows",
            )
        )
        flagged_df = counts_df.selectExpr("*", "orphan_rows > 0 AS would_fail_gate")
        # Rows are partially aggregated before the shuffle, so one state partition handles any
        # volume. A query reads this setting from the session when it first starts.
        with session_settings(
            staged_df.sparkSession, {"spark.sql.shuffle.partitions": "1"}
        ):
            commit = VersionedWriter(self._results).commit
            return start_stream(
                flagged_df, commit, self._progress, every, output_mode="complete"
            )

    def read(self) -> DataFrame:
        """Return the latest counts."""
        return self._results.read_latest()


class UnknownMemberMonitor:
    """Tracks incoming labels that are missing from the published single-label ``dimensions``.

    Each micro-batch is aggregated by label first, so the join has no hot keys. Results are stored
    by batch ID rather than in streaming state, which would grow with every new project.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        published_members: Members,
        dimensions: Sequence[Dimension] = (AREA, ROOMS, PROJECT),
    ) -> None:
        if any(len(dimension.labels) != 1 for dimension in dimensions):
            raise ValueError("Only dimensions with a single label can be watched.")
        self._progress = f"{root}/progress"
        self._sightings = Table(spark, f"{root}/sightings", _UNKNOWN_MEMBERS_SCHEMA)
        self._published = published_members
        self._dimensions = dimensions
        self.input_columns = [dimension.labels[0].source for dimension in dimensions]

    def start(self, staged_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that records unknown labels from ``staged_df``."""
        labels = {
            dimension.name: dimension.labels[0].expression
            for dimension in self._dimensions
        }
        df = to_long(staged_df, labels, ["export_date"]).toDF(
            "export_date", "dimension", "label"
        )
        non_null_df = df.where("label IS NOT NULL")
        return start_stream(non_null_df, self._record_batch, self._progress, every)

    def read(self) -> DataFrame:
        """Return each unknown label so far, with its row count and first and last export date."""
        return (
            self._sightings.read()
            .groupBy("dimension", "label")
            .agg(
                *exprs(
                    "sum(row_count) AS row_count",
                    "min(first_export) AS first_export",
                    "max(last_export) AS last_export",
                )
            )
        )

    def _record_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("dimension", "label").agg(
            *exprs(
                "count(*) AS row_count",
                "min(export_date) AS first_export",
                "max(export_date) AS last_export",
            )
        )
        known_df = union_all(
            self._published(dimension).selectExpr(
                f"'{dimension.name}' AS dimension",
                f"{dimension.labels[0].name} AS label",
            )
            for dimension in self._dimensions
        )
        self._sightings.commit_load(
            counts_df.join(known_df, ["dimension", "label"], "left_anti"), batch_id
        )
