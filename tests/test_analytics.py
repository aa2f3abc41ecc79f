"""Test queries with no SQL equivalent against brute force, error bounds or holdout accuracy."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from deedmart.analytics.name_clusters import cluster_project_names
from deedmart.analytics.room_layouts import impute_room_layouts
from deedmart.analytics.valuation import estimate_values
from deedmart.profiling import sketches
from deedmart.queries import analytics, profiling
from deedmart.queries.analytics_sql import PRICED_SALES
from deedmart.queries.common_sql import STAR
from deedmart.schemas import EXPORT_COLUMNS
from deedmart.sources.dataset import read_published_star
from tests import brute_force
from tests.datasets import VALID_DIMENSIONS, write_dataset
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    fact,
    make_record,
    collect_sorted_rows,
    make_staged_df,
)

HOLDOUT_CONDITION = "transaction_date >= '2026-03-01'"


def query_sales(data_dir: str, condition: str = "true") -> list[dict]:
    return run_duckdb_query(
        data_dir, f"FROM {PRICED_SALES} WHERE {condition}"
    ).to_pylist()


def group_rows(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def count_normalized_names(data_dir: str) -> tuple[int, dict[str, Counter]]:
    table = run_duckdb_query(data_dir, "FROM transactions_staging")
    non_empty_values = {
        name: filter(None, table[name].to_pylist()) for name in EXPORT_COLUMNS
    }
    return len(table), {
        name: Counter(filter(None, (value.strip(" ").upper() for value in values)))
        for name, values in non_empty_values.items()
    }


def compute_expected_clusters(counts: Counter) -> list[tuple]:
    pairs = itertools.combinations(set(counts) - {"NOT SPECIFIED"}, 2)
    clusters = brute_force.components(
        p for p in pairs if brute_force.are_spelling_variants(*p)
    )
    return [
        (
            name,
            counts[name],
            min(cluster, key=lambda variant: (-counts[variant], variant)),
            len(cluster),
        )
        for cluster in clusters
        for name in cluster
    ]


def test_sample_is_subset_of_staging_rows(spark, data_dir):
    rows = Counter(
        zip(
            *run_duckdb_query(data_dir, "FROM transactions_staging")
            .to_pydict()
            .values()
        )
    )
    sample = Counter(
        collect_sorted_rows(profiling.sample_staging_rows(spark, data_dir))
    )
    assert sample <= rows and sample.total() == min(10, rows.total())


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    _, counts = count_normalized_names(data_dir)
    estimates = collect_sorted_rows(
        profiling.approx_column_cardinality(spark, data_dir)
    )
    assert [row[:2] for row in estimates] == sorted(
        (c, counts[c].total()) for c in counts
    )
    for column, _, estimate in estimates:
        assert estimate == pytest.approx(len(counts[column]), rel=0.05)


def test_frequent_values_are_within_error_bounds(spark, data_dir):
    total, counts = count_normalized_names(data_dir)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(profiling.frequent_values(spark, data_dir))
    }
    exact_counts = {
        (c, v): n for c in sketches.KEY_LIKE_COLUMNS for v, n in counts[c].items()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])


def test_merging_saturated_sketches_preserves_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    # Of 400,000 rows, 800 are A (just frequent enough), 399 are B (just too rare), the rest unique.
    value_expr = "CASE WHEN id % 500 = 0 THEN 'a' WHEN id % 1003 = 1 THEN 'b' ELSE string(id) END AS v"
    df = spark.range(0, 400_000, 1, 8).selectExpr(value_expr)
    ((_, frequent_value, estimate),) = collect_sorted_rows(
        sketches.frequent_values(df, ["v"])
    )
    assert frequent_value == "A" and estimate == pytest.approx(800, abs=200)
    assert collect_sorted_rows(sketches.approx_cardinality(df, ["v"])) == [
        ("v", 400_000, pytest.approx(398_803, rel=0.05))
    ]


def test_quantile_estimates_are_within_one_percent_rank_error(spark, data_dir):
    markets = group_rows(query_sales(data_dir), "area_name", "property_type")
    estimates = collect_sorted_rows(analytics.approx_price_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(v) for key, v in markets.items()
    }
    for area, property_type, count, *quantiles in estimates:
        prices = sorted(sale["price"] for sale in markets[area, property_type])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count) + 1, count)
            assert prices[min_rank - 1] <= estimate <= prices[max_rank - 1]


def test_distinct_transaction_rollups_are_within_tolerance(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT ['area_year', 'area', 'year', 'total'][grouping(area_name, year) + 1] AS level,
                   area_name, year, count(*) AS items, count(DISTINCT transaction_number) AS deals
            FROM (SELECT *, year(transaction_date) AS year FROM {STAR} WHERE year IS NOT NULL)
            GROUP BY CUBE (area_name, year) HAVING items > 0""",
    )
    estimates = collect_sorted_rows(
        analytics.approx_distinct_transactions(spark, data_dir)
    )
    assert {row[:4]: row[4] for row in estimates} == pytest.approx(
        {row[:4]: row[4] for row in zip(*exact.to_pydict().values())}, rel=0.05
    )


def test_price_outliers_match_brute_force(spark, data_dir):
    expected = []
    for market, sales in group_rows(
        query_sales(data_dir), "area_name", "property_type"
    ).items():
        prices = {sale["fact_id"]: sale["price"] for sale in sales}
        outliers = brute_force.clip(
            {key: math.log(price) for key, price in prices.items()}
        )
        expected += [
            (key, *market, prices[key], *clip_details)
            for key, clip_details in outliers.items()
        ]
    assert_same_rows(
        collect_sorted_rows(analytics.price_outliers(spark, data_dir)), expected
    )


def test_price_index_matches_full_least_squares_fit(spark, data_dir):
    project_sales = query_sales(
        data_dir, "project_name != 'NOT SPECIFIED' AND transaction_date IS NOT NULL"
    )
    sales = [
        (group, sale["transaction_date"].date().replace(day=1), math.log(sale["price"]))
        for group, group_sales in group_rows(
            project_sales, "project_name", "property_type"
        ).items()
        for sale in group_sales
    ]
    index = brute_force.fit_monthly_price_index(sales) if sales else {}
    counts = Counter(month for _, month, _ in sales)
    expected = [(month, counts[month], value) for month, value in index.items()]
    assert_same_rows(
        collect_sorted_rows(analytics.price_index(spark, data_dir)), expected
    )


def test_price_index_chains_linked_months_and_controls_for_sales_mix(spark, tmp_path):
    # (project, month, value): project 3 links Jan to Feb, 4 links Feb to Mar, 5 is disconnected.
    sales = [
        (3, 1, 100),
        (3, 2, 110),
        (4, 2, 9000),
        (4, 3, 9900),
        (5, 4, 70),
        (5, 5, 80),
    ]
    facts = [
        fact(
            fact_id,
            project_id=project,
            transaction_date=datetime(2026, month, 9),
            transaction_value_aed=value,
        )
        for fact_id, (project, month, value) in enumerate(sales)
    ]
    data_dir = write_dataset(tmp_path, fact_transactions=facts, **VALID_DIMENSIONS)
    index = collect_sorted_rows(
        analytics.price_index(spark, data_dir), "month(month)", "price_index"
    )
    assert_same_rows(index, [(1, 100.0), (2, 110.0), (3, 121.0), (4, None), (5, None)])


def test_name_clusters_match_all_pairs_comparison(spark, data_dir):
    expected = compute_expected_clusters(
        count_normalized_names(data_dir)[1]["project_en"]
    )
    assert_same_rows(
        collect_sorted_rows(analytics.project_name_clusters(spark, data_dir)), expected
    )


def test_name_clusters_handle_dense_matches_and_long_names(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("AB😀12", k=rng.randint(1, 5))) for _ in range(400)]
    names += ["X" * 700 + suffix for suffix in ("", "Y", "Z", "ZZZZ", "7")]
    clusters = cluster_project_names(
        make_staged_df(spark, *(make_record(project_en=name) for name in names))
    )
    assert_same_rows(
        collect_sorted_rows(clusters), compute_expected_clusters(Counter(names))
    )


def test_very_long_names_are_compared_without_truncation(spark):
    padding = "AB C" * 25_000
    names = [padding + infix + padding for infix in ("X", "X", "", "Y", "ZZZ")]
    clusters = cluster_project_names(
        make_staged_df(spark, *(make_record(project_en=name) for name in names))
    )
    infix_exprs = (
        f"replace({name}, 'AB C')" for name in ("project_name", "canonical_name")
    )
    assert collect_sorted_rows(clusters, *infix_exprs) == [
        ("", "X"),
        ("X", "X"),
        ("Y", "X"),
    ]


def test_every_holdout_sale_gets_a_positive_finite_estimate(spark, data_dir):
    estimates = collect_sorted_rows(analytics.value_model(spark, data_dir))
    holdout_sales = [
        (s["fact_id"], s["transaction_value_aed"])
        for s in query_sales(data_dir, HOLDOUT_CONDITION)
    ]
    assert [row[:2] for row in estimates] == sorted(holdout_sales)
    assert all(0 < predicted < math.inf for *_, predicted in estimates)


def test_value_estimates_beat_median_baseline_without_target_leakage(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    star = read_published_star(spark, data_dir)
    estimates = estimate_values(star, analytics.MODEL_DATE)

    median_price = statistics.median(
        sale["price"] for sale in query_sales(data_dir, f"NOT {HOLDOUT_CONDITION}")
    )
    baseline_error = statistics.median(
        abs(median_price / s["price"] - 1)
        for s in query_sales(data_dir, HOLDOUT_CONDITION)
    )
    assert estimates.selectExpr(
        "median(abs(predicted_value / actual_value - 1))"
    ).first()[0] < (0.5 * baseline_error)

    perturbed_value = expr(f"if({HOLDOUT_CONDITION}, 3, 1) * transaction_value_aed")
    perturbed_star = replace(
        star, fact=star.fact.withColumn("transaction_value_aed", perturbed_value)
    )
    assert_same_rows(
        collect_sorted_rows(
            estimate_values(perturbed_star, analytics.MODEL_DATE),
            "fact_id",
            "predicted_value",
        ),
        collect_sorted_rows(estimates, "fact_id", "predicted_value"),
    )


def test_room_imputation_covers_missing_and_holdout_units_with_training_labels(
    spark, data_dir
):
    units_query = f"SELECT fact_id, room_type FROM {STAR} WHERE property_type = 'UNIT'"
    has_label = "room_type NOT IN ('NOT APPLICABLE', 'DATA NOT CAPTURED')"
    training_labels = run_duckdb_query(
        data_dir, f"{units_query} AND {has_label} AND NOT {HOLDOUT_CONDITION}"
    )["room_type"].to_pylist()
    needs_prediction = (
        f"room_type = 'DATA NOT CAPTURED' OR ({has_label} AND {HOLDOUT_CONDITION})"
    )
    expected = run_duckdb_query(data_dir, f"{units_query} AND ({needs_prediction})")
    predictions = collect_sorted_rows(analytics.rooms_imputation(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(
        zip(*expected.to_pydict().values())
    )
    assert {row[2] for row in predictions} <= set(training_labels)


def test_room_imputation_is_accurate_on_holdout_units(spark, data_root):
    predictions = analytics.rooms_imputation(spark, str(data_root / "sf0.01"))
    labelled_df = predictions.where("room_type != 'DATA NOT CAPTURED'")
    assert (
        labelled_df.selectExpr("avg(int(room_type = predicted_room_type))").first()[0]
        > 0.85
    )


@pytest.mark.parametrize("model", [estimate_values, impute_room_layouts])
def test_models_return_empty_without_training_data(spark, data_root, model):
    assert model(
        read_published_star(spark, str(data_root / "sf0.001")), date(1900, 1, 1)
    ).isEmpty()


def test_segments_are_compact_and_projects_map_to_nearest_centroid(spark, data_dir):
    projects = analytics.project_segments(spark, data_dir)
    expected = run_duckdb_query(
        data_dir,
        f"""SELECT project_name, sum(transaction_value_aed) / sum(actual_area_sqm) / 10.7639104,
                   avg(actual_area_sqm), count(*) FILTER (is_offplan = 'OFF-PLAN') / count(*)
            FROM {PRICED_SALES} WHERE project_name != 'NOT SPECIFIED'
            GROUP BY 1 HAVING count(*) >= 5""",
    )
    rows = collect_sorted_rows(projects)
    assert_same_rows((row[:4] for row in rows), zip(*expected.to_pydict().values()))
    if not rows:
        return

    features = np.array([(math.log(row[1]), math.log(row[2]), row[3]) for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(rows)), segments].sum() <= 0.6 * (points**2).sum()


def test_segments_are_numbered_by_price_with_fewer_projects_than_segments(
    spark, tmp_path
):
    values = {3: 9000, 4: 1000, 5: 1000}
    facts = [
        fact(10 * project + sale, project_id=project, transaction_value_aed=value)
        for project, value in values.items()
        for sale in range(5)
    ]
    data_dir = write_dataset(tmp_path, fact_transactions=facts, **VALID_DIMENSIONS)
    segments = collect_sorted_rows(
        analytics.project_segments(spark, data_dir), "project_name", "segment"
    )
    assert segments == [("TOWER 3", 1), ("TOWER 4", 0), ("TOWER 5", 0)]
