"""Data for every visual of the multi-page dashboard, as one long-format table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedmart.functions import exprs
from deedmart.functions.measures import KPIS
from deedmart.functions.text import proper_case
from deedmart.operators.lookup import broadcast_if_small
from deedmart.operators.reshape import union_all
from deedmart.operators.rollups import ROLLED_UP_KPIS, aggregate_by_cell
from deedmart.operators.star import Slicers, Star
from deedmart.runtime import create_literal_df
from deedmart.schemas import PROJECT


@dataclass(frozen=True)
class Visual:
    """A card, chart or table of KPIs by up to two attributes, optionally the ``top`` N by value."""

    page: str
    name: str
    category: str | None = None
    series: str | None = None
    top: int | None = None

    @property
    def axes(self) -> list[str]:
        return [axis for axis in (self.category, self.series) if axis]

    @property
    def point(self) -> str:
        """The SQL expressions for a row's category and series."""
        return f"string({self.category or 'NULL'}), string({self.series or 'NULL'})"


VISUALS = (
    Visual("overview", "cards"),
    Visual("overview", "deal_groups", "transaction_group"),
    Visual("trend", "months", "month", "transaction_group"),
    Visual("areas", "areas", "area_name"),
    Visual("properties", "types", "property_type", "property_subtype"),
    Visual("properties", "room_layouts", "room_type"),
    Visual("deals", "off_plan_by_year", "year", "is_offplan"),
    Visual("deals", "tenure_by_usage", "usage_type", "is_freehold"),
    Visual("projects", "top_projects", "project_name", top=20),
)


def build_dashboard(
    star: Star, slicers: Slicers | None = None, visuals: Sequence[Visual] = VISUALS
) -> DataFrame:
    """Return one row per data point, with its page, visual, category, series, caption and KPIs.

    ``category`` and ``series`` hold stored labels and can be passed to a drill-through unchanged.
    Visuals over bounded-cardinality attributes roll up from one shared pre-aggregation, which
    avoids duplicating fact rows per visual. Pass a star from
    ``security.apply_row_level_security`` to restrict the result to what a user may see.
    """
    rollup_visuals, point_dfs = {}, []
    for index, visual in enumerate(visuals):
        if visual.top is None and PROJECT.columns.keys().isdisjoint(visual.axes):
            rollup_visuals[index] = visual
        else:
            visual_df = _aggregate_data_points(
                star.rows(visual.axes, slicers), {index: visual}, KPIS
            )
            point_dfs.append(
                visual_df
                if visual.top is None
                else _top_by_value(visual_df, visual.top)
            )
    if rollup_visuals:
        group_columns = sorted(
            {axis for visual in rollup_visuals.values() for axis in visual.axes}
            or {"year"}
        )
        totals_df = aggregate_by_cell(star.rows(group_columns, slicers), group_columns)
        point_dfs.append(
            _aggregate_data_points(totals_df, rollup_visuals, ROLLED_UP_KPIS)
        )

    titles_df = create_literal_df(
        star.fact.sparkSession,
        [
            {"number": i, "page": visual.page, "visual": visual.name}
            for i, visual in enumerate(visuals)
        ],
        {"number": "int", "page": "string", "visual": "string"},
    )
    caption = proper_case("concat_ws(' - ', category, series)")
    return (
        union_all(point_dfs)
        .join(broadcast_if_small(titles_df), "number")
        .selectExpr(
            "page", "visual", f"{caption} AS caption", "* EXCEPT (number, page, visual)"
        )
    )


def _aggregate_data_points(
    df: DataFrame, visuals: dict[int, Visual], kpis: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, {visual.point}" for index, visual in visuals.items()
    )
    return (
        df.selectExpr(
            "*", f"stack({len(visuals)}, {stack_args}) AS (number, category, series)"
        )
        .groupBy("number", "category", "series")
        .agg(*exprs(*kpis))
    )


def _top_by_value(points_df: DataFrame, top_n: int) -> DataFrame:
    window_spec = (
        "PARTITION BY number ORDER BY total_value DESC NULLS LAST, category, series"
    )
    ranked_df = points_df.selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
    return ranked_df.where(f"place <= {top_n:d}").drop("place")
