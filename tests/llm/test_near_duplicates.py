from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from deedmart.llm import near_duplicates, queries
from deedmart.llm.minhash import Banding
from deedmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from deedmart.operators import lookup
from tests.llm.corpus import (
    index_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_expected_classes(rows: list[tuple]) -> dict:
    """Map each ID to (cluster ID, edge count) via exact Jaccard on all pairs sharing a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for id_, text in sorted(rows):
        words = split_words(text)
        shingles[id_] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[id_]:
            inverted_index[shingle].append(id_)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    clusters = {id_: {id_} for id_ in shingles}
    degrees = Counter()
    for (a, b), overlap in overlaps.items():
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees.update((a, b))
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return {id_: (min(clusters[id_]), degrees[id_]) for id_ in shingles}


def test_clusters_edge_cases_transitive_chains_and_threshold_pairs(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [
        (100 + step, " ".join(words[8 * step : 8 * step + 104])) for step in range(20)
    ]
    borderline_words = [f"v{i}" for i in range(104)]
    borderline = [
        (200 + size, " ".join(borderline_words[:size])) for size in (104, 84, 67)
    ]
    rows = make_edge_case_rows() + chain + borderline
    actual = index_by_id(
        cluster_near_duplicates(documents(spark, rows)), "class_id", "n_links"
    )
    assert actual == compute_expected_classes(rows)
    assert (actual[119], actual[304], actual[267]) == ((100, 1), (284, 1), (267, 0))


def test_tiling_a_skewed_group_preserves_all_edges(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    monkeypatch.setattr(near_duplicates, "_MATRIX_CELLS", 1000)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    original = generate_text(1, 200)
    rows = [(id_, replace_random_words(original, id_, id_ % 5)) for id_ in range(150)]
    rows += [(id_, generate_text(id_, 50)) for id_ in range(150, 200)]
    actual = index_by_id(
        cluster_near_duplicates(documents(spark, rows)), "class_id", "n_links"
    )
    assert actual == compute_expected_classes(rows)


def test_deduplicates_large_cluster_with_few_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 16)
    monkeypatch.setattr(near_duplicates, "_TREE_FAN_OUT", 8)
    verify_spy = Mock(wraps=near_duplicates._verify)
    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    n_blocks, original = 40, generate_text(1, 300)
    rows = [
        (id_, replace_random_words(original, id_, 1)) for id_ in range(16 * n_blocks)
    ]
    assert list(index_by_id(drop_near_duplicates(documents(spark, rows)), "text")) == [
        0
    ]
    assert (
        sum(call.args[0].count() for call in verify_spy.call_args_list) < 3 * n_blocks
    )


def test_premerging_large_groups_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    words = [f"w{i}" for i in range(400)]

    def slice_text(start: int) -> str:
        return " ".join(words[start : start + 204])

    # Three large groups share LSH buckets. One text bridges the first two, and a chain of near
    # duplicates is connected to the third.
    texts = [
        f"{slice_text(start)} end{copy}" for start in (0, 30, 60) for copy in range(70)
    ]
    texts += map(slice_text, (15, 80, 100, 120))
    texts += [
        replace_random_words(slice_text(0), seed, 3 + seed % 5) for seed in range(40)
    ]
    rows = list(enumerate(texts))
    cluster_ids = {
        cluster_id for cluster_id, _ in compute_expected_classes(rows).values()
    }
    assert cluster_ids & set(range(214)) == {0, 140} and len(cluster_ids) > 5
    assert (
        set(index_by_id(drop_near_duplicates(documents(spark, rows)), "text"))
        == cluster_ids
    )


def test_recovers_edges_missed_by_lsh_within_a_group(spark):
    rows = [
        (id_, replace_random_words(generate_text(1, 300), id_, 1)) for id_ in range(40)
    ]
    banding = Banding.for_recall(0.8, 0.5, 96)
    bands = np.array(
        banding.band_hashes(pa.array([text for _, text in rows]), 5).to_pylist()
    )
    assert not (bands[:, None] == bands).any(axis=2).all()
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), recall=0.5, max_hashes=96
    )
    assert index_by_id(clusters_df, "class_id", "n_links") == compute_expected_classes(
        rows
    )


def test_near_duplicate_query_matches_reference_on_corpus(
    spark, corpus_dir, corpus_rows
):
    actual = index_by_id(
        queries.near_duplicate_classes(spark, corpus_dir), "class_id", "n_links"
    )
    assert actual == compute_expected_classes(corpus_rows)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    expected = [
        (2, replace_random_words(text, 1, 1)),
        (2, other_text),
        (None, null_id_text),
        (8, None),
        (9, ""),
    ]
    rows = expected + [expected[0], (5, text), (None, text), (None, null_id_text)]
    actual = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_banding_meets_target_recall_and_theoretical_collision_rate():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 8)

    texts = [[f"{pair}.{word}" for word in range(104)] for pair in range(400)]
    full_hashes, prefix_hashes = (
        banding.band_hashes(
            pa.array([" ".join(words[:size]) for words in texts]), 5
        ).flatten()
        for size in (104, 84)
    )
    collision_rate = np.mean(full_hashes.to_numpy() == prefix_hashes.to_numpy())
    assert collision_rate == pytest.approx(0.8**banding.rows, abs=0.015)
