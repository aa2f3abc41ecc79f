"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedmart.llm import queries
from deedmart.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from deedmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    index_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

INSULTS = ("blockhead", "dimwit", "numbskull")
LABELS_SCHEMA = "doc_id long, toxic int"


def edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word_char != term_char),
                )
            )
    return row[-1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc", max_size=12)),
)
def test_fuzzy_lexicon_finds_nearest_term_within_allowed_edits(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words + [term[1:] + "c" for term in terms]:
        candidates = [(edit_distance(word, term), term) for term in terms]
        matches = [pair for pair in candidates if pair[0] <= allowed_edits(pair[1])]
        assert lexicon.nearest(word) == min(matches, default=None)


@pytest.fixture(scope="module")
def model(spark):
    """Train on texts with one insult each, a similar benign word, and many near-duplicates."""
    toxic = [
        f"{generate_text(n, 15)} {INSULTS[n % 3]} {generate_text(-n, 15)}"
        for n in range(1, 150)
    ]
    toxic += [
        replace_random_words(f"{generate_text(0, 150)} marmalade dimwit", n, 1)
        for n in range(60)
    ]
    clean = [
        f"{generate_text(n, 30)} {'blockheat' if n % 50 == 0 else ''}"
        for n in range(200, 1000)
    ]
    labels = [(id_, int(id_ < len(toxic))) for id_ in range(len(toxic + clean))]
    labels += [(None, 1), (300, None), labels[0], (5000, 1)]
    docs = documents(
        spark, [*enumerate(toxic + clean), (None, "nameless"), (5000, None)]
    )
    return train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    assert set(INSULTS) <= set(model.lexicon.weights)
    assert "marmalade" not in model.lexicon.weights


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("What a dimwit.", True),
        ("You utter BLOCKHEAD!!", True),
        ("you d1mwit", True),
        ("such a n*mbskul", True),
        ("well,dimwits,all", True),
        ('He said "fine". You dimwit, he said "no".', True),
        ('The sign read "go home, you dimwit" in red.', False),
        ("She called him a “blockhead” in print.", False),
        ("The word 'numbskull' isn't new.", False),
        ("The blockheat is on.", False),
        ("", False),
    ],
)
def test_flags_misspelled_insults_but_not_quotations(model, text, toxic):
    assert (model.scores(pa.array([text]))[0] >= 0.5) == toxic


def test_scores_edge_cases_without_truncation_and_drops_only_toxic_docs(spark, model):
    rows = make_edge_case_rows() + [
        (100, f"{generate_text(1, 20_000)} you dimwit, you blockhead, you numbskull")
    ]
    docs = documents(spark, rows)
    assert all(
        0 <= score <= 1
        for score in index_by_id(score_toxicity(docs, model), "score").values()
    )
    assert index_by_id(drop_toxic(docs, model), "text") == dict(make_edge_case_rows())


def test_flags_only_known_terms_without_labels(spark):
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    model = train_toxicity(
        documents(spark, make_edge_case_rows()), labels, known_terms=["Dimwit"]
    )
    assert (
        model.scores(pa.array(["you dimwit", "blockhead", None])) >= 0.5
    ).tolist() == [1, 0, 0]


def test_holdout_recall_and_precision_on_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    holdout_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = holdout_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    recall, precision = labelled_df.selectExpr(
        "sum(predicted * toxic) / sum(toxic)", "sum(predicted * toxic) / sum(predicted)"
    ).first()
    assert recall > 0.9 and precision > 0.95
