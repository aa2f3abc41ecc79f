"""Segment projects using k-means on price level, property size and off-plan share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedmart.analytics.prices import get_priced_sales
from deedmart.functions import exprs
from deedmart.functions.measures import LINE_ITEMS, PRICE_PER_SQFT
from deedmart.functions.text import NOT_SPECIFIED
from deedmart.operators.star import Star
from deedmart.runtime import materialize

_FEATURES = ("ln(price_per_sqft)", "ln(avg_area_sqm)", "offplan_share")
# A smaller standard deviation is floating-point noise in a constant feature.
_MIN_DEVIATION = 1e-12


def segment_projects(
    star: Star, num_segments: int = 5, min_sales: int = 5
) -> DataFrame:
    """Return the features and ``segment`` of each named project with at least ``min_sales`` sales.

    Segments are numbered by ascending price, so their ids are comparable across runs.
    """
    projects_df = materialize(
        get_priced_sales(star, ["project_name", "is_offplan"])
        .where(f"project_name != '{NOT_SPECIFIED}'")
        .groupBy("project_name")
        .agg(
            *exprs(
                LINE_ITEMS,
                PRICE_PER_SQFT,
                "avg(cast(actual_area_sqm AS double)) AS avg_area_sqm",
                "count_if(is_offplan = 'OFF-PLAN') / count(*) AS offplan_share",
            )
        )
        .where(f"line_items >= {min_sales:d}")
        .drop("line_items")
    )
    stats_exprs = (
        f"array(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES
    )
    (feature_stats,) = projects_df.selectExpr(*stats_exprs).collect()
    if feature_stats[0][0] is None:
        return projects_df.selectExpr("*", "0 AS segment")

    scaled_features = ", ".join(
        f"({feature} - {mean}D) / {stddev}D" if stddev > _MIN_DEVIATION else "0D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    )
    features_df = projects_df.withColumn(
        "features", array_to_vector(expr(f"array({scaled_features})"))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, maxIter=100, tol=0.01, seed=1, solver="row").fit(
        features_df
    )

    centroid_prices = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(
        range(len(centroid_prices)), key=centroid_prices.__getitem__
    )
    segment_ids = ", ".join(
        str(clusters_by_price.index(cluster)) for cluster in range(len(centroid_prices))
    )
    return model.transform(features_df).selectExpr(
        *projects_df.columns, f"array({segment_ids})[prediction] AS segment"
    )
