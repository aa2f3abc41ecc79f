"""Tests that the distributed operators match brute-force results, including large-data code paths."""

import random
import statistics
from collections import Counter

import pytest

from deedmart.operators import median, sieve
from deedmart.operators.clipping import find_clipped_rows
from deedmart.operators.components import connected_components
from deedmart.operators.lookup import BY_TASK, lookup, lookup_lazily, skew_aware_join
from deedmart.runtime import create_literal_df, session_settings
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, collect_sorted_values


def make_key_value_df(spark, groups: dict[int, list[float]]):
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    return create_literal_df(spark, rows, {"key": "bigint", "value": "double"})


def test_salted_lookup_distributes_hot_keys_and_matches_broadcast_lookup(
    spark, monkeypatch
):
    # A third of the rows have key 0, and a third have a null key.
    key_expr = "CASE WHEN id < 1000 THEN 0 WHEN id < 2000 THEN id - 999 END AS key"
    skewed_df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(1000).selectExpr("id DIV 2 AS key", "id AS value")

    broadcast_result_df = lookup(skewed_df, lookup_df, ["key"], ["value"], "id")
    monkeypatch.setattr("deedmart.operators.lookup.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("deedmart.operators.lookup.ROWS_PER_SALT", 20)
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, no_broadcast_conf):
        salted_result_df = lookup(skewed_df, lookup_df, ["key"], ["value"], "id")
        rows_with_partition = collect_sorted_rows(
            salted_result_df, "id", "value", "spark_partition_id()"
        )

    expected = [
        (i, 0 if i < 1000 else 2 * (i - 999) if i < 1499 else None) for i in range(3000)
    ]
    assert [row[:2] for row in rows_with_partition] == expected
    assert collect_sorted_rows(broadcast_result_df, "id", "value") == expected
    assert (
        max(Counter(partition_id for *_, partition_id in rows_with_partition).values())
        < 700
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_distributes_identical_rows_and_keeps_all_matches(
    spark, monkeypatch, how
):
    monkeypatch.setattr("deedmart.operators.lookup.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("deedmart.operators.lookup.ROWS_PER_SALT", 20)
    skewed_df = spark.range(0, 900, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id DIV 2 AS key", "id AS value")
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, no_broadcast_conf):
        rows_with_partition = collect_sorted_rows(
            skew_aware_join(skewed_df, lookup_df, ["key"], BY_TASK, how), "*", BY_TASK
        )
    assert_same_rows(
        (row[:-1] for row in rows_with_partition),
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )
    assert len({row[-1] for row in rows_with_partition if row[0] == 0}) > 2


def test_lazy_lookup_triggers_no_jobs_and_allows_aqe_skew_join(spark, monkeypatch):
    monkeypatch.setattr("deedmart.operators.lookup.MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(0, 30_000, 1, 10).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(60_000).selectExpr("id DIV 2 AS key", "id AS value")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    result_df = lookup_lazily(skewed_df, lookup_df, "key", ["value"])
    assert set(get_job_ids()) <= job_ids_before

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_join_conf):
        rows_with_partition = collect_sorted_rows(
            result_df, "key", "value", "spark_partition_id()", "id"
        )
    assert len(rows_with_partition) == 30_000 and all(
        value == 2 * key for key, value, *_ in rows_with_partition
    )
    assert max(Counter(row[2] for row in rows_with_partition).values()) < 4000


def test_salted_lookup_supports_mixed_type_join_keys(spark, monkeypatch):
    monkeypatch.setattr("deedmart.operators.lookup.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("deedmart.operators.lookup.ROWS_PER_SALT", 2)
    skewed_df = spark.range(10).selectExpr(
        "id", "1L AS size", "if(id < 5, 'FLAT', NULL) AS kind"
    )
    lookup_df = spark.sql("SELECT 1L AS size, 'FLAT' AS kind, 7 AS value")
    result_df = lookup(skewed_df, lookup_df, ["size", "kind"], ["value"], "id")
    assert collect_sorted_rows(result_df, "id", "value") == [
        (i, 7 if i < 5 else None) for i in range(10)
    ]


def test_prefilter_keeps_all_duplicates_and_drops_most_unique_rows(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 128)
    unique_df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    with_duplicates_df = unique_df.union(unique_df.where("id < 1280 OR id IS NULL"))
    candidate_ids = set(
        collect_sorted_values(
            sieve.prefilter_duplicates(with_duplicates_df, "id"), "id"
        )
    )
    assert candidate_ids >= {None, *range(1, 1280)}
    assert len(candidate_ids) < 1280 + 2000


@pytest.mark.parametrize("max_sorted_rows", [3, 1_000_000])
def test_medians_are_exact(spark, monkeypatch, max_sorted_rows):
    monkeypatch.setattr(median, "BINS", 16)
    rng = random.Random(2)
    groups = {
        0: [5.0],
        1: [2.5] * 40,
        2: [1.0] * 20 + [9.0] * 20,
        3: [rng.lognormvariate(7, 1) for _ in range(1001)],
        4: [rng.lognormvariate(7, 1) for _ in range(1000)],
        5: [1e-30, 1e30, *(1 + step * 2.0**-52 for step in range(50))],
        **{
            key: [float(rng.randint(1, 4)) for _ in range(key - 4)]
            for key in range(6, 30)
        },
    }
    medians_df = median.exact_medians(make_key_value_df(spark, groups), max_sorted_rows)
    assert collect_sorted_rows(medians_df) == [
        (key, len(v), statistics.median(v)) for key, v in groups.items()
    ]


@pytest.mark.parametrize(
    ("small", "large"), [(0, 0), (0, 1000), (35, 100), (1000, 1000)]
)
def test_clipping_matches_brute_force(spark, monkeypatch, small, large):
    monkeypatch.setattr("deedmart.operators.clipping.SMALL_GROUP", small)
    monkeypatch.setattr("deedmart.operators.clipping.LARGE_GROUP", large)
    rng = random.Random(3)
    groups = {
        0: [0.1] * 30,
        1: [1.0],
        2: [rng.gauss(0, 1) for _ in range(300)] + [8.0, -40.0, 900.0, 900.0],
        3: [5.0] * 40 + [4.0, 100.0],
        4: [0.0, 1.0] * 20 + [1e2, 1e3, 1e4, 1e5, 1e6],
    }
    expected = [
        (key, values[position], *removal)
        for key, values in groups.items()
        for position, removal in brute_force.clip(dict(enumerate(values))).items()
    ]
    assert max(removed_in_round for _, _, removed_in_round, _ in expected) >= 3
    clipped_df = find_clipped_rows(make_key_value_df(spark, groups))
    assert_same_rows(collect_sorted_rows(clipped_df), expected)


def test_clipping_salts_skewed_groups_when_bounds_cannot_be_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("deedmart.operators.lookup.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("deedmart.operators.lookup.ROWS_PER_SALT", 5)
    values_df = make_key_value_df(
        spark, {0: [1.0], 1: [5.0] * 40 + [4.0, 100.0]}
    ).repartition(4)
    assert_same_rows(
        collect_sorted_rows(find_clipped_rows(values_df)),
        [(1, 100.0, 1, True), (1, 4.0, 2, False)],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(100)] + [(500, 500)]
    edges += [(299, node) for node in range(200, 299)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    edges_df = create_literal_df(
        spark, [{"a": a, "b": b} for a, b in edges], dict.fromkeys("ab", "bigint")
    )
    expected = [
        (node, min(component))
        for component in brute_force.components(edges)
        for node in component
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(expected)
