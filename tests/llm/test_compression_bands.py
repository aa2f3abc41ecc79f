import base64
import random
import re
from collections import Counter

from deedmart.llm import queries
from deedmart.llm.compression_bands import CompressionBands, judge_quality
from tests.llm.corpus import (
    index_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_match_reference_on_edge_cases(spark):
    quality_df = judge_quality(documents(spark, make_edge_case_rows()))
    assert index_by_id(quality_df, *COUNT_COLUMNS) == {
        id_: compute_expected_counts(text) for id_, text in make_edge_case_rows()
    }
    assert quality_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_corpus_counts_match_reference_and_good_documents_are_kept(
    spark, corpus_dir, corpus_rows
):
    quality_df = queries.quality_verdicts(spark, corpus_dir)
    assert index_by_id(quality_df, *COUNT_COLUMNS) == {
        id_: compute_expected_counts(text) for id_, text in corpus_rows
    }
    labelled_df = quality_df.join(
        queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert labelled_df.where("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()


def test_compression_bands_reject_documents_that_pass_word_rules(spark):
    def generate_noise(n_words: int) -> str:
        rng = random.Random(n_words)
        return " ".join(
            base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
        )

    def generate_repetitive_lines(n_lines: int) -> str:
        return "\n".join(f"{'=' * 60} item {i}" for i in range(n_lines))

    failure_by_text = {
        generate_text(1, 25): None,
        generate_text(2, 20_000): None,
        generate_repetitive_lines(200): "repetitive",
        generate_noise(200): "incompressible",
        f"{generate_text(3, 900)} {generate_repetitive_lines(60)}": "repetitive chunks",
        f"{generate_text(4, 900)} {generate_noise(130)}": "incompressible chunks",
    }
    quality_df = judge_quality(documents(spark, list(enumerate(failure_by_text))))
    expected = [
        (False, failure, failure is None) for failure in failure_by_text.values()
    ]
    assert index_by_id(quality_df, "base_failed", "band_failure", "kept") == dict(
        enumerate(expected)
    )


def test_compression_thresholds_depend_on_length():
    assert [CompressionBands().side(size, 0.9) for size in (100, 5000)] == [
        None,
        "incompressible",
    ]
    assert [CompressionBands().side(size, 0.2) for size in (100, 5000)] == [
        "repetitive",
        None,
    ]
