"""Five-stage pipeline that turns raw documents into training tokens.

The stages are toxicity filtering, near-duplicate removal, PII redaction, weighted source mixing
and tokenization. Every stage is a function ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the
dataset directory. All but the last preserve the input columns. Null and empty texts pass through
the first three stages and are never sampled into the mix; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from deedmart.llm.bpe import Tokenizer, encode_texts
from deedmart.llm.frames import settled
from deedmart.llm.near_duplicates import drop_near_duplicates
from deedmart.llm.personal_data import redact_personal_data
from deedmart.llm.queries import (
    read_corpus_table,
    plan_standard_mix,
    train_standard_toxicity_model,
)
from deedmart.llm.toxicity import drop_toxic


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels."""
    return drop_toxic(docs, train_standard_toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, keeping all documents."""
    return _refresh_char_counts(redact_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled occurrence of a full or partial document, under its own id."""
    return _refresh_char_counts(plan_standard_mix(docs).documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids``, ``n_tokens`` and a round-trip decoding flag."""
    return encode_texts(docs, Tokenizer.from_file(), decode=True).drop("decoded_text")


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored in ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
