"""Dashboard queries on the published warehouse. Parameter defaults are example selections."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.operators.star import Slicers, Star
from deedmart.reports import details, kpis, security
from deedmart.reports.dashboard import build_dashboard
from deedmart.schemas import FACT_TABLE, PROPERTY_TYPE
from deedmart.sources.dataset import read_published_star, read_table

LOGIN = "viewer002"
AREA = "ZELVARA QUAY"
BUILT_PROPERTIES: Slicers = {"property_type": ["UNIT", "BUILDING"]}
SMALL_OFF_PLAN_SALES: Slicers = {
    "transaction_group": ["SALES"],
    "is_offplan": ["OFF-PLAN"],
    "property_type": ["UNIT"],
    "room_type": ["STUDIO", "1 B/R", "2 B/R"],
    "year": [2026],
}
SLICER_PANEL: Slicers = {
    "area_name": [AREA],
    "transaction_group": ["SALES", "GIFTS"],
    "property_type": ["UNIT"],
    "room_type": [],
}


def publish_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``transactions_star`` view: every fact with its ten labels."""
    return details.publish_view(read_published_star(spark, data_dir))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for the whole warehouse."""
    return kpis.compute_headline_kpis(read_published_star(spark, data_dir))


def kpi_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by total value, with their KPIs and market share."""
    return kpis.rank_areas(read_published_star(spark, data_dir))


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs with month-over-month change and year-to-date totals."""
    return kpis.compute_monthly_trend(read_published_star(spark, data_dir))


def kpi_property_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs by property type and subtype, including the grand total."""
    return kpis.compute_hierarchy_rollup(
        read_published_star(spark, data_dir), PROPERTY_TYPE.label_names
    )


def kpi_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over the deal-type and year slicers."""
    slicers = ["transaction_group", "is_offplan", "is_freehold", "usage_type", "year"]
    return kpis.compute_slicer_cube(read_published_star(spark, data_dir), slicers)


def kpi_rooms_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price per square foot by area and room type."""
    return kpis.compute_rooms_matrix(read_published_star(spark, data_dir))


def kpi_sliced(
    spark: SparkSession, data_dir: str, slicers: Slicers = SMALL_OFF_PLAN_SALES
) -> DataFrame:
    """Compute KPIs per project, filtered by ``slicers``."""
    return kpis.kpis(read_published_star(spark, data_dir), ["project_name"], slicers)


def slicer_options(
    spark: SparkSession, data_dir: str, slicers: Slicers = SLICER_PANEL
) -> DataFrame:
    """Return each slicer's available values, cross-filtered by the other slicers."""
    return kpis.get_slicer_options(read_published_star(spark, data_dir), slicers)


def top_projects_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five projects by total value in each area."""
    return kpis.top_projects(read_published_star(spark, data_dir))


def month_slice(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 8
) -> DataFrame:
    """Return all fact rows for one calendar month."""
    return details.month_slice(read_table(spark, data_dir, FACT_TABLE), year, month)


def drill_through(
    spark: SparkSession, data_dir: str, area: str = AREA, group: str = "SALES"
) -> DataFrame:
    """Return the line items behind the KPI cell for one area and transaction group."""
    cell = {"area_name": area, "transaction_group": group}
    return details.drill_through(read_published_star(spark, data_dir), cell)


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored label with its Proper Case form."""
    return details.display_labels(read_published_star(spark, data_dir))


def multi_property_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one aggregated row for each transaction that covers multiple properties."""
    return details.multi_property_deals(read_table(spark, data_dir, FACT_TABLE))


def rls_visible_line_items(
    spark: SparkSession, data_dir: str, login: str = LOGIN
) -> DataFrame:
    """Return the line items that ``login`` is authorized to see."""
    label_columns = ["area_name", "project_name"]
    fact_columns = [
        "fact_id",
        "transaction_number",
        "transaction_date",
        "transaction_value_aed",
    ]
    return (
        _read_secured_star(spark, data_dir, login)
        .rows(label_columns)
        .select(*fact_columns, *label_columns)
    )


def rls_kpis_by_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for each principal under row-level security."""
    fact_df = read_table(spark, data_dir, FACT_TABLE)
    return security.compute_kpis_by_principal(
        fact_df, _read_rls_bridge(spark, data_dir)
    )


def rls_grant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report areas without grants, grants on unknown areas, and duplicate grants."""
    return security.audit_grants(
        read_published_star(spark, data_dir), _read_rls_bridge(spark, data_dir)
    )


def secured_dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    login: str = LOGIN,
    slicers: Slicers = BUILT_PROPERTIES,
) -> DataFrame:
    """Compute one user's KPIs per month and transaction group, filtered by ``slicers``."""
    star = _read_secured_star(spark, data_dir, login)
    return kpis.kpis(star, ["month", "transaction_group"], slicers)


def dashboard_pages(
    spark: SparkSession,
    data_dir: str,
    login: str = LOGIN,
    slicers: Slicers = BUILT_PROPERTIES,
) -> DataFrame:
    """Return one user's data points for every dashboard visual, filtered by ``slicers``."""
    return build_dashboard(_read_secured_star(spark, data_dir, login), slicers)


def _read_rls_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rls_bridge")


def _read_secured_star(spark: SparkSession, data_dir: str, login: str) -> Star:
    return security.apply_row_level_security(
        read_published_star(spark, data_dir), _read_rls_bridge(spark, data_dir), login
    )
