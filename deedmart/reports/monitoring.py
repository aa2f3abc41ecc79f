"""Reports on scheduled pipeline runs and warehouse health, based on the task run history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from deedmart.functions import exprs
from deedmart.functions.conversions import day_of
from deedmart.schemas import REFRESH_TASK, SUCCEEDED, TASK_RUNS, VALIDATE_TASK


def get_recent_runs(history_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently scheduled task runs, regardless of state."""
    latest_first = (desc("scheduled_time"), desc("run_id"))
    return history_df.select(*TASK_RUNS).orderBy(*latest_first).limit(limit)


def compute_daily_status(history_df: DataFrame) -> DataFrame:
    """Return the state of each calendar day's last refresh and the validation that followed it.

    Days without runs are included. A day is ``healthy`` when both tasks succeeded;
    ``days_since_healthy`` measures warehouse staleness.
    """

    def latest_run_expr(task: str) -> str:
        return f"max(if(task_name = '{task}', struct(scheduled_time, run_id, state), NULL))"

    run_date = day_of("scheduled_time")
    daily_runs_df = history_df.groupBy(expr(f"{run_date} AS run_date")).agg(
        *exprs(
            f"count_if(task_name = '{REFRESH_TASK}') AS refresh_runs",
            f"{latest_run_expr(REFRESH_TASK)} AS refresh",
            f"{latest_run_expr(VALIDATE_TASK)} AS validation",
        )
    )
    calendar_df = history_df.selectExpr(
        f"explode(sequence(min({run_date}), max({run_date}))) AS run_date"
    )
    validated_after_refresh = "validation.scheduled_time >= refresh.scheduled_time"
    is_healthy = (
        f"refresh_state <=> '{SUCCEEDED}' AND validation_state <=> '{SUCCEEDED}'"
    )
    last_healthy_date = "max(if(healthy, run_date, NULL)) OVER (ORDER BY run_date)"
    return (
        calendar_df.join(daily_runs_df, "run_date", "left")
        .selectExpr(
            "run_date",
            "coalesce(refresh_runs, 0) AS refresh_runs",
            "refresh.state AS refresh_state",
            f"if({validated_after_refresh}, validation.state, NULL) AS validation_state",
        )
        .selectExpr("*", f"{is_healthy} AS healthy")
        .selectExpr(
            "*", f"datediff(run_date, {last_healthy_date}) AS days_since_healthy"
        )
    )
