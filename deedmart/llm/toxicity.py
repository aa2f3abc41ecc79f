"""Toxicity scoring using a learned lexicon with fuzzy matching and context weighting.

Training takes a bounded sample of the labelled documents and removes near-duplicates. Spark counts
words per label, and those strongly associated with toxic texts form the lexicon. A logistic
regression then maps weighted matches (see ``toxic_terms``) to a probability. Scoring needs only
the text.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, explode, xxhash64

from deedmart.llm.frames import (
    settled,
    get_shuffle_partitions,
    slice_batches,
    unique_column_name,
    with_arrow_columns,
)
from deedmart.llm.minhash import Banding
from deedmart.llm.toxic_terms import (
    N_FEATURES,
    Lexicon,
    extract_words_and_stems,
    entry_weight,
)
from deedmart.llm.workers import map_batches

# Size limits for a model's lexicon and its allowlist of benign look-alike words.
MAX_ENTRIES = 20_000
MAX_ALLOWLIST_WORDS = 100_000

_NEAR_DUPLICATE_BANDING = Banding(bands=12, rows=4)
# Per-coefficient L2 penalties, set so all match types count equally unless the labels disagree.
_RIDGE_PENALTIES = np.array([2, 2, 0.2, 2, 2, 0.2, 0.01])
# Fallback slopes and intercept when a class is missing: one plain match flags a short text.
_DEFAULT_COEFFICIENTS = [1.0] * N_FEATURES + [-3.0]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, with the ``slopes`` and ``intercept`` of a logistic regression on its features."""

    lexicon: Lexicon
    slopes: tuple[float, ...]
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity probability in [0, 1] for each text."""
        return _sigmoid(self.lexicon.features(texts) @ self.slopes + self.intercept)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    known_terms: Sequence[str] = (),
) -> ToxicityModel:
    """Train a model on a hash-based sample of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). ``known_terms`` are added to the lexicon at
    full weight. Null ids, null labels and texts without words are ignored. An id with conflicting
    labels is treated as toxic, and an id with several texts uses the one that sorts first. Unless
    both classes are present, no terms are learned and texts without known terms score below 0.5.
    """
    sample_df = _sample_training_data(docs, labels, max_rows)
    toxic_rate = sample_df.agg(avg("toxic")).first()[0] or 0.0
    vocabulary = _count_entries(sample_df)
    entry_counts = _select_weighted_entries(vocabulary, toxic_rate)

    def compute_weights(
        held_out_toxic: int = 0, held_out_clean: int = 0
    ) -> dict[str, float]:
        learned_weights = {
            entry: entry_weight(
                toxic_count - held_out_toxic,
                max(clean_count - held_out_clean, 0),
                toxic_rate,
            )
            for entry, toxic_count, clean_count in entry_counts
        }
        known_weights = {term.casefold(): 1.0 for term in known_terms}
        return {
            entry: weight for entry, weight in learned_weights.items() if weight
        } | known_weights

    allowlist = _build_allowlist(vocabulary, Lexicon(compute_weights()))
    # Use leave-one-out weights to avoid target leakage, so training texts are treated as unseen.
    lexicons_by_label = Lexicon(compute_weights(held_out_clean=1), allowlist), Lexicon(
        compute_weights(held_out_toxic=1), allowlist
    )

    def extract_features(texts: pa.Array, batch_labels: pa.Array) -> list[pa.Array]:
        features = np.zeros((len(texts), N_FEATURES))
        for label, lexicon in enumerate(lexicons_by_label):
            label_mask = batch_labels.to_numpy() == label
            features[label_mask] = lexicon.features(texts.filter(label_mask))
        return [pa.array(features.tolist(), pa.list_(pa.float64()))]

    features_df = with_arrow_columns(
        sample_df, extract_features, ["text", "toxic"], "x array<double>", drop=["text"]
    )
    examples = sorted(map(tuple, features_df.groupBy("x", "toxic").count().collect()))
    *slopes, intercept = _fit_logistic(examples)
    return ToxicityModel(
        Lexicon(compute_weights(), allowlist), tuple(slopes), intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add ``output_column`` with the probability that the whole text is toxic.

    No shuffle is needed. A null or empty text gets the same score as any text without a match.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [pa.array(model.scores(texts))],
        ["text"],
        f"{output_column} double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    score_column = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_column)
        .where(col(score_column) < threshold)
        .drop(score_column)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a sample of ``text`` and ``toxic`` with near-duplicates removed.

    Near-duplicates of a single toxic text would otherwise make all of its words look toxic.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    unique_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = broadcast(
        unique_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    banded_df = settled(
        with_arrow_columns(
            labelled_df,
            lambda texts: [_NEAR_DUPLICATE_BANDING.band_hashes(texts, 3)],
            ["text"],
            "bands array<long>",
        )
    )
    band_members = banded_df.select("doc_id", explode("bands").alias("band"))
    first_in_band_counts = (
        band_members.groupBy("band")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    canonical_ids = broadcast(
        first_in_band_counts.where(col("count") == _NEAR_DUPLICATE_BANDING.bands)
    )
    deduplicated_df = banded_df.join(canonical_ids, "doc_id", "left_semi").select(
        "text", "toxic"
    )
    num_partitions = min(
        get_shuffle_partitions(docs.sparkSession), max(max_rows // 2000, 1)
    )
    return settled(deduplicated_df.repartition(num_partitions))


def _count_entries(sample_df: DataFrame) -> DataFrame:
    """Count each word or stem (``entry``) in ``toxic`` and ``clean`` texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            counters = Counter(), Counter()
            for text, label in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                counters[label].update(extract_words_and_stems(text))
            for label, counter in enumerate(counters):
                counts = np.fromiter(counter.values(), np.int64)
                columns = [
                    pa.array(counter.keys(), pa.string()),
                    counts * label,
                    counts,
                ]
                yield pa.record_batch(columns, names=["entry", "toxic", "texts"])

    grouped_counts = map_batches(
        sample_df, count_batches, "entry string, toxic long, texts long"
    ).groupBy("entry")
    clean_count = F.sum("texts") - F.sum("toxic")
    return settled(
        grouped_counts.agg(F.sum("toxic").alias("toxic"), clean_count.alias("clean"))
    )


def _select_weighted_entries(
    vocabulary: DataFrame, toxic_rate: float
) -> list[tuple[str, int, int]]:
    """Return positive-weight entries and their counts, keeping the top ``MAX_ENTRIES`` by toxic count."""

    def compute_weights(
        toxic_counts: pa.Array, clean_counts: pa.Array
    ) -> list[pa.Array]:
        pairs = zip(toxic_counts.to_numpy().tolist(), clean_counts.to_numpy().tolist())
        return [
            pa.array([entry_weight(*pair, toxic_rate) for pair in pairs], pa.float64())
        ]

    candidates_df = vocabulary.where(
        col("toxic") > toxic_rate * (col("toxic") + col("clean"))
    )
    weighted_df = with_arrow_columns(
        candidates_df, compute_weights, ["toxic", "clean"], "weight double"
    ).where("weight > 0")
    top_entries = weighted_df.orderBy(desc("toxic"), "entry").limit(MAX_ENTRIES)
    return [
        tuple(row) for row in top_entries.select("entry", "toxic", "clean").collect()
    ]


def _build_allowlist(vocabulary: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Return words that match the lexicon but occur mostly in clean texts."""

    def matches_lexicon(words: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [bool(lexicon.hit(word)) for word in words.to_pylist()], pa.bool_()
            )
        ]

    benign_words = vocabulary.where("clean > 2 * toxic AND NOT endswith(entry, '-')")
    false_positives = with_arrow_columns(
        benign_words, matches_lexicon, ["entry"], "alike boolean"
    ).where("alike")
    top_words = false_positives.orderBy(desc("clean"), "entry").limit(
        MAX_ALLOWLIST_WORDS
    )
    return frozenset(word for (word,) in top_words.select("entry").collect())


def _fit_logistic(examples: list[tuple[list[float], int, int]]) -> list[float]:
    """Fit a ridge logistic regression on (features, label, count) using Newton's method.

    Returns the slopes followed by the intercept. A negative slope is fixed at zero and the model
    refitted, because more abusive language must never lower a score.
    """
    if len({label for _, label, _ in examples}) < 2:
        return _DEFAULT_COEFFICIENTS
    features, labels, counts = map(np.array, zip(*examples))
    features = np.column_stack([features, np.ones(len(labels))])
    feature_mask = np.ones(N_FEATURES + 1, bool)
    while True:
        x = features * feature_mask
        coefficients = np.zeros(len(feature_mask))
        for _ in range(50):
            probabilities = _sigmoid(x @ coefficients)
            gradient = (
                x.T @ (counts * (probabilities - labels))
                + _RIDGE_PENALTIES * coefficients
            )
            hessian = (
                x.T * counts * probabilities * (1 - probabilities)
            ) @ x + np.diag(_RIDGE_PENALTIES)
            step = np.linalg.solve(hessian, gradient)
            coefficients -= step / max(np.abs(step).max(), 1.0)
        if coefficients[:-1].min() >= 0:
            return coefficients.tolist()
        feature_mask[coefficients[:-1].argmin()] = False


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
