"""Queries for price statistics, estimates and suggested data corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedmart.analytics import deal_counts, name_clusters, prices, segments
from deedmart.analytics.price_index import compute_monthly_index
from deedmart.analytics.room_layouts import impute_room_layouts
from deedmart.analytics.valuation import estimate_values
from deedmart.runtime import materialize
from deedmart.sources.dataset import read_published_star, read_staging

# Training cutoff: models are trained on facts before this date.
MODEL_DATE = date(2026, 3, 1)


def area_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median sale price per area and quarter, with year-over-year growth."""
    return prices.compute_quarterly_growth(read_published_star(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate sale price quantiles per area and property type."""
    return prices.approx_quantiles(read_published_star(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose price is an outlier for their area and property type."""
    return prices.find_outliers(read_published_star(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly price index adjusted for changes in the project mix."""
    return compute_monthly_index(read_published_star(spark, data_dir))


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per area and month, then estimate transactions at each rollup level."""
    sketches = materialize(
        deal_counts.build_deal_sketches(read_published_star(spark, data_dir))
    )
    return deal_counts.roll_up_deals(sketches)


def project_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of staged project names, with one canonical name per cluster."""
    return name_clusters.cluster_project_names(read_staging(spark, data_dir))


def value_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = MODEL_DATE
) -> DataFrame:
    """Return recent sales with values predicted by a model trained on earlier sales."""
    return estimate_values(read_published_star(spark, data_dir), cutoff_date)


def rooms_imputation(
    spark: SparkSession, data_dir: str, cutoff_date: date = MODEL_DATE
) -> DataFrame:
    """Impute missing room layouts for units, and predict recent known layouts for validation."""
    return impute_room_layouts(read_published_star(spark, data_dir), cutoff_date)


def project_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects into five market segments, for use as a report slicer."""
    return segments.segment_projects(read_published_star(spark, data_dir))
