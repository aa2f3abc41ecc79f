"""Corpus operators exposed as ``query(spark, data_dir)`` functions with production settings.

The dataset stores ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Each query
processes its whole table and reports on every row. Large outputs are returned as SHA-256 digests,
which make runs easy to compare; the underlying operators return the full texts and tokens.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

from deedmart.llm.bpe import Tokenizer, encode_texts
from deedmart.llm.byte_repeats import remove_repeated_bytes
from deedmart.llm.compression_bands import judge_quality
from deedmart.llm.mixing import MixPlan, mix_sources
from deedmart.llm.near_duplicates import cluster_near_duplicates
from deedmart.llm.personal_data import find_personal_data
from deedmart.llm.top_k import quantize, top_k_inner_products
from deedmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from deedmart.llm.word_repeats import remove_repeated_words
from deedmart.sources.dataset import table_path

# Hold out one in five documents from training to evaluate the classifier.
HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
CONTACT_AND_PAYMENT_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of the dataset with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def train_standard_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the dataset's labels, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.where(f"NOT {HELD_OUT}"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, weighted by ``SOURCE_WEIGHTS`` and capped at two epochs."""
    return mix_sources(
        docs,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        budget=1.5,
        max_epochs=2,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, compression metrics and filter result."""
    scored = judge_quality(_read_texts(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return scored.select(*leading_cols, *scored.drop("text", *leading_cols).columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of contact and payment seeds."""

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter(
        "pii_spans",
        lambda span: span.is_seed & span.kind.isin(*CONTACT_AND_PAYMENT_KINDS),
    )
    annotated = find_personal_data(_read_texts(spark, data_dir)).withColumn(
        "base", base_spans
    )
    return annotated.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in CONTACT_AND_PAYMENT_KINDS),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
        size(F.filter("pii_spans", lambda span: ~span.is_seed)).alias("n_discovered"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(
        docs, train_standard_toxicity_model(docs, data_dir)
    ).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors by inner product for every 20th embedding."""
    vectors = quantize(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbors = top_k_inner_products(vectors.where("id % 20 = 0"), vectors, k=20)
    return neighbors.withColumnRenamed("id", "vec_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100+ byte substrings; return each document's removal counts and output digest."""
    return remove_repeated_bytes(
        _read_texts(spark, data_dir), min_match=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, and its source's target."""
    return plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return each document's removal count and output digest."""
    return remove_repeated_words(_read_texts(spark, data_dir), window=20).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard similarity 0.8 on word 5-grams."""
    clusters = cluster_near_duplicates(_read_texts(spark, data_dir), n=5, threshold=0.8)
    return clusters.select("doc_id", "class_id", "n_links")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_texts(
        _read_texts(spark, data_dir), Tokenizer.from_file(), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
