from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from deedmart.llm import mixing, queries
from deedmart.llm.mixing import compute_capped_targets, mix_sources, permute_indices
from tests.llm.corpus import index_by_id, documents, split_words

WEIGHTS = {"hot": 2, "small": 50, "é": 1, None: 1, "blank": 9}
OPTIONS = {"budget": 1.1, "block_tokens": 16, "shard_blocks": 25}


def make_position_tagged_rows() -> list[tuple]:
    """Build rows in which each word encodes its document ID and position."""
    sources = ["hot", "hot", "hot", "é", None, "unweighted"] * 20 + ["small"]
    rows = [
        (
            id_,
            " \t".join(f"{id_}.{position}" for position in range(id_ * 7 % 61)),
            source,
        )
        for id_, source in enumerate(sources)
    ]
    return rows + [(500, None, "blank"), (501, " ", "hot"), (None, "no id", "small")]


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets([10, 100, 1000, 0], [5, 2, 1, 5], 1.5, 2) == [
        20,
        200,
        1445,
        0,
    ]
    assert compute_capped_targets([50, 50, 50], [2, 1, 0], 0.5, 2) == [50, 25, 0]
    assert compute_capped_targets([1, 1, 1], [1, 1, 1], 0.5, 2) == [Fraction(1, 2)] * 3
    assert compute_capped_targets([3, 4], [1, 1], 9, 2) == [6, 8]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_selects_a_permutation(size):
    permutations = [
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (11, 2**63)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or sorted(permutations[0]) != permutations[0] != permutations[1]


def test_usage_blocks_and_documents_are_consistent_and_meet_targets(spark):
    rows = make_position_tagged_rows()
    mix = mix_sources(documents(spark, rows + rows[:9]), WEIGHTS, **OPTIONS)
    usage = mix.usage().collect()
    sizes = {id_: len(split_words(text)) for id_, text, _ in rows}
    assert {row.doc_id: row.size for row in usage} == sizes
    sampled = Counter()
    for row in usage:
        sampled[row.source, row.target, row.source_size] += row.taken
    assert all(
        count == round(target) <= 2 * size
        for (_, target, size), count in sampled.items()
    )
    assert sum(target for _, target, _ in sampled) == pytest.approx(
        1.1 * sum(r.size for r in usage)
    )

    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert max(word_counts.values()) == 2
    assert {row.doc_id: row.taken for row in usage} == {
        id_: sum(word_counts[word] for word in split_words(text))
        for id_, text, _ in rows
    }
    slots = sorted(25 * block.shard + block.slot for block in blocks)
    assert slots == list(range(len(blocks)))
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.tokens) != 16
    )
    assert max(partial_block_counts.values()) <= 2
    assert len({block.source for block in blocks if block.shard == 0}) >= 3

    mixed_rows = mix.documents().collect()
    assert (
        Counter(word for row in mixed_rows for word in split_words(row.text))
        == word_counts
    )
    texts = {id_: text for id_, text, _ in rows}
    assert all(
        part in texts[row.doc_id] for row in mixed_rows for part in row.text.split("\n")
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    def get_usage(n_partitions: int, seed: int) -> dict:
        docs_df = documents(spark, make_position_tagged_rows(), n_partitions)
        return index_by_id(
            mix_sources(docs_df, WEIGHTS, seed=seed, **OPTIONS).usage(), "taken"
        )

    assert get_usage(1, seed=0) == get_usage(4, seed=0) != get_usage(4, seed=1)


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(documents(spark, make_position_tagged_rows()), WEIGHTS)


def test_source_mix_query_meets_targets_on_corpus(spark, corpus_dir):
    usage = queries.source_mix(spark, corpus_dir).collect()
    sizes = Counter()
    sampled = Counter()
    targets = {row.source: row.target for row in usage}
    for row in usage:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    rates = [targets[s] / weights[s] for s in sizes if targets[s] < 2 * sizes[s]]
    assert targets == pytest.approx(
        {s: min(2 * sizes[s], rates[0] * weights[s]) for s in sizes}
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())
    assert sampled == pytest.approx(targets, abs=0.5)
    assert all(
        row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        for row in usage
    )
