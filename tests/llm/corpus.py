"""Builders for small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an be ci do el fu ga hi jo ka lu me ni op qu ra si tu vé wö".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words that compress about as well as real text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    fields = [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    schema = pa.schema(fields[: len(rows[0])] if rows else fields)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(n_partitions)


def make_edge_case_texts() -> list[str | None]:
    """Return empty, short, periodic, multi-byte and long texts, with duplicates and overlaps."""
    passage = generate_text(1, 60)
    long_text = generate_text(2, 12_000)
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "one",
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "ab " * 300,
        "no break and\x1cother\x00spaces " * 9,
        "line\n\nline\nline \n \n \nline\r\n" + generate_text(3, 30),
        "😀é漢 " * 40 + generate_text(4, 25),
        passage,
        f"{generate_text(5, 40)} {passage}\n{generate_text(6, 7)}",
        f"{passage[:150]} {generate_text(7, 30)} {passage[-190:]}",
        f"{generate_text(8, 30)} {generate_text(9, 35)} | {generate_text(9, 35)}",
        passage.replace(" ", "\t "),
        replace_random_words(passage, 10, 1),
        long_text,
        replace_random_words(long_text, 11, 200),
    ]


def make_edge_case_rows() -> list[tuple[int, str | None]]:
    """Pair the edge-case texts with shuffled IDs, including negative and very large ones."""
    texts = make_edge_case_texts()
    ids = [-(2**63), 2**62, *range(-3, len(texts) - 5)]
    random.Random(0).shuffle(ids)
    return list(zip(ids, texts))


def index_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or tuple of values. IDs must be unique."""
    rows = df.selectExpr("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
