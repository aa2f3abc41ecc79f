"""Materialized aggregates per area and period, updated incrementally from a line-item table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedmart.functions import exprs
from deedmart.functions.conversions import WHOLE_NUMBER
from deedmart.operators.star import Star
from deedmart.sources.table import LOAD_ID, Table, VersionedWriter
from deedmart.sources.warehouse import Warehouse

# Metric name -> (data type, expression for one line item, aggregate function).
_METRICS = {
    "line_items": ("bigint", "1L", "sum"),
    "total_value": (WHOLE_NUMBER, "transaction_value_aed", "sum"),
    "max_value": (WHOLE_NUMBER, "transaction_value_aed", "max"),
    "first_load": ("bigint", LOAD_ID, "min"),
    "last_load": ("bigint", LOAD_ID, "max"),
}


class AreaSummary:
    """A summary at ``path`` with one row per ``area_name`` and value of the date column ``period``.

    Its size is bounded by the number of areas and periods, so each update writes a full snapshot,
    versioned by the latest source load ID. Metrics and the high-water mark thus commit atomically,
    and repeated or interrupted updates never double-count a line item.
    """

    def __init__(self, spark: SparkSession, path: str, period: str) -> None:
        metric_types = {name: data_type for name, (data_type, _, _) in _METRICS.items()}
        self._period = period
        self._table = Table(
            spark, path, {"area_name": "string", period: "date", **metric_types}
        )
        self._versions = VersionedWriter(self._table)

    def read(self) -> DataFrame:
        """Return the current metrics, with each group's first and last contributing load IDs."""
        return self._table.read_latest()

    def update(
        self, source: Table, add_group_keys: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert the unprocessed loads of ``source``, without reading earlier ones.

        ``add_group_keys`` adds the area name and period to source rows. Late-arriving rows update
        the period they belong to.
        """
        load_ids = source.loads()
        next_load_id = self._table.next_load()
        if not load_ids or load_ids[-1] < next_load_id:
            return
        group_keys = ("area_name", self._period)
        incremental_df = add_group_keys(
            source.read().where(f"{LOAD_ID} >= {next_load_id}")
        ).selectExpr(
            *group_keys,
            *(f"{expr} AS {name}" for name, (_, expr, _) in _METRICS.items()),
        )
        combined_df = incremental_df.unionByName(self.read())
        merged_df = combined_df.groupBy(*group_keys).agg(
            *exprs(
                *(
                    f"{agg_func}({name}) AS {name}"
                    for name, (_, _, agg_func) in _METRICS.items()
                )
            )
        )
        self._versions.commit(merged_df, load_ids[-1])


def monthly_summary(warehouse: Warehouse) -> AreaSummary:
    """Return the warehouse's summary per area and month."""
    return AreaSummary(
        warehouse.spark, f"{warehouse.folder}/area_month_summary", "month"
    )


def update_monthly_summary(warehouse: Warehouse) -> AreaSummary:
    """Update the warehouse's summary per area and month from its fact table."""
    summary = monthly_summary(warehouse)
    get_members = warehouse.star().members
    summary.update(
        warehouse.fact, lambda df: Star(df, get_members).rows(["area_name", "month"])
    )
    return summary


def with_upsert_status(summary_df: DataFrame, since_load: int) -> DataFrame:
    """Mark each group as inserted, updated or unchanged by the loads from ``since_load`` onward."""
    status_expr = f"""CASE WHEN first_load >= {since_load} THEN 'inserted'
                      WHEN last_load >= {since_load} THEN 'updated' ELSE 'unchanged' END"""
    return summary_df.selectExpr("*", f"{status_expr} AS status")
