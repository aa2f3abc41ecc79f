"""Test both passage deduplicators against a brute-force set of previously seen windows."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedmart.llm import byte_repeats, frames, parcels, queries
from deedmart.llm.arrays import get_byte_buffers
from deedmart.llm.byte_repeats import remove_repeated_bytes
from deedmart.llm.run_length_index import RunLengthIndex
from deedmart.llm.word_repeats import remove_repeated_words
from tests.llm.corpus import (
    index_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

BYTE_COLUMNS = ("n_bytes", "n_removed", "size(removed)", "sha2(kept_bytes, 256)")
WORD_COLUMNS = ("n_words", "n_removed", "size(removed)", "sha2(kept_text, 256)")


def compute_expected_removal(rows: list[tuple], width: int, tokenize, encode) -> dict:
    seen, results = set(), {}
    for id_, text in sorted(rows):
        tokens = tokenize(text)
        removed_mask = bytearray(len(tokens))
        for start in range(len(tokens) - width + 1):
            window = tokens[start : start + width]
            if window in seen:
                removed_mask[start : start + width] = b"\x01" * width
            seen.add(window)
        kept_bytes = encode(
            token for token, removed in zip(tokens, removed_mask) if not removed
        )
        span_count = (b"\x00" + removed_mask).count(b"\x00\x01")
        results[id_] = (
            len(tokens),
            sum(removed_mask),
            span_count,
            sha256(kept_bytes).hexdigest(),
        )
    return results


def compute_expected_byte_removal(rows: list[tuple], width: int) -> dict:
    return compute_expected_removal(
        rows, width, lambda text: (text or "").encode(), bytes
    )


def compute_expected_word_removal(rows: list[tuple], width: int) -> dict:
    return compute_expected_removal(
        rows,
        width,
        lambda text: tuple(split_words(text)),
        lambda words: " ".join(words).encode(),
    )


def make_two_letter_rows(separator: str) -> list[tuple]:
    """Generate texts over a two-letter alphabet so matches of every length and overlap occur."""
    rng = random.Random(5)
    return [
        (id_, separator.join(rng.choices("ab", k=rng.randrange(90))))
        for id_ in range(60)
    ]


@pytest.mark.parametrize(
    ("rows", "width"), [(make_edge_case_rows(), 100), (make_two_letter_rows(""), 13)]
)
def test_byte_dedup_matches_brute_force(spark, rows, width):
    result = remove_repeated_bytes(documents(spark, rows), width)
    assert index_by_id(result, *BYTE_COLUMNS) == compute_expected_byte_removal(
        rows, width
    )


@pytest.mark.parametrize(
    ("rows", "width"), [(make_edge_case_rows(), 20), (make_two_letter_rows(" "), 13)]
)
def test_word_dedup_matches_brute_force(spark, rows, width):
    result = remove_repeated_words(documents(spark, rows), width)
    assert index_by_id(result, *WORD_COLUMNS) == compute_expected_word_removal(
        rows, width
    )


def test_byte_dedup_handles_split_anchors_and_texts_larger_than_a_slice(
    spark, monkeypatch
):
    limits = {
        "CROWDED_SEGMENTS": 5,
        "CENSUS_RATE": 1,
        "INDEX_BYTES": 4000,
        "SLICE_BYTES": 700,
    }
    for name, value in {
        **limits,
        "_COLLAPSE_BYTES": 50_000,
        "_CACHED_WINDOWS": 300,
    }.items():
        monkeypatch.setattr(byte_repeats, name, value)
    monkeypatch.setattr(frames, "SLICE_BYTES", 3000)
    rows = [
        (
            id_,
            f"{generate_text(id_, 20)} {generate_text(0, 30)} {generate_text(id_ % 7, 150)}",
        )
        for id_ in range(1, 40)
    ]
    result = remove_repeated_bytes(documents(spark, rows + rows[:9]))
    assert index_by_id(
        result.distinct(), *BYTE_COLUMNS
    ) == compute_expected_byte_removal(rows, 100)


def test_multi_stage_shuffle_gives_same_result(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    monkeypatch.setattr(parcels, "_RELAY_BYTES", 20_000)
    docs = documents(spark, make_edge_case_rows())
    assert index_by_id(
        remove_repeated_bytes(docs), *BYTE_COLUMNS
    ) == compute_expected_byte_removal(make_edge_case_rows(), 100)
    assert index_by_id(
        remove_repeated_words(docs), *WORD_COLUMNS
    ) == compute_expected_word_removal(make_edge_case_rows(), 20)


def test_dedup_queries_match_brute_force_on_corpus(spark, corpus_dir, corpus_rows):
    result = queries.repeated_bytes(spark, corpus_dir)
    assert index_by_id(result, *result.columns[1:]) == compute_expected_byte_removal(
        corpus_rows, 100
    )
    result = queries.repeated_words(spark, corpus_dir)
    expected = {
        id_: (*row[:2], row[3])
        for id_, row in compute_expected_word_removal(corpus_rows, 20).items()
    }
    assert index_by_id(result, *result.columns[1:]) == expected


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark, remove):
    first = generate_text(1, 40)
    second = generate_text(2, 50)
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (2, second),
        (None, second),
        (None, generate_text(3, 30)),
    ]
    result = (
        remove(documents(spark, rows))
        .selectExpr("string(doc_id)", "n_removed > 0")
        .collect()
    )
    expected = [
        ("1", False),
        ("1", False),
        ("2", True),
        ("2", False),
        (None, True),
        (None, False),
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("ab\x00é", min_size=1, max_size=40), min_size=1, max_size=6))
def test_matching_statistics_return_preceding_suffix_and_lcp(strings):
    index = RunLengthIndex(*get_byte_buffers(pa.array(strings)))
    text = [
        symbol
        for string in strings
        for symbol in (*(b + 2 for b in string.encode()), 1)
    ] + [0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    expected = {
        start: (
            prev_start,
            len(commonprefix([text[start : text.index(1, start)], text[prev_start:]])),
        )
        for prev_start, start in zip(suffix_array, suffix_array[1:])
        if text[start] > 1
    }
    actual = np.hstack([np.array(step) for step in index.matching_statistics()])
    assert {
        start: (prev_start, length) for start, prev_start, length in actual.T.tolist()
    } == expected


def test_duplicate_texts_add_few_index_runs():
    single_index, repeated_index = (
        RunLengthIndex(*get_byte_buffers(pa.array([generate_text(1, 30)] * n)))
        for n in (1, 50)
    )
    assert repeated_index.runs <= single_index.runs + 3
