"""Detect PII by bootstrapping context patterns from identifiers with known formats.

Identifiers recognized by their format are the *seeds*. Every seed and every other identifier-like
string is an *instance*, linked in a bipartite graph to the lexical *patterns* it occurs in anywhere
in the corpus. Scores are then propagated iteratively over the graph:

- a pattern's confidence for a PII kind is the mean trust of its distinct instances for that kind;
- a non-seed instance's trust is the highest confidence among its patterns.

High-confidence patterns discover identifiers in unseen formats, which lead to further patterns. To
limit semantic drift, trust decays with every iteration, a pattern needs several distinct instances,
and a pattern that is shared among kinds or mostly matches other strings never reaches the
confidence threshold. Duplicate documents add no evidence. See Agichtein and Gravano, "Snowball"
(2000).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from deedmart.llm.frames import (
    join_by_key,
    document_key,
    align_columns,
    settled,
    slice_batches,
    unique_column_name,
    with_arrow_columns,
)
from deedmart.llm.identifiers import (
    KINDS,
    PII_PREFILTER_PATTERN,
    find_candidate_spans,
    extract_context_patterns,
    find_known_identifiers,
)
from deedmart.llm.workers import map_batches
from deedmart.operators.lookup import lookup

_MENTIONS_SCHEMA = (
    "key struct<doc: long, version: long>, start int, end int, seed_kind string, instance long,"
    " patterns array<string>"
)
_MENTIONS_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for pattern bootstrapping.

    ``doubt`` is a smoothing pseudocount of untrusted instances added to every pattern.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_instances: int = 5
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``pii_spans``: structs of ``start``, ``end``, ``kind`` and ``is_seed``.

    Offsets are in code points, with exclusive ends. Spans are sorted by start, then in ``KINDS``
    order. Seeds of different kinds may overlap; a discovered span never overlaps another span. Null
    and empty texts have no spans, and nothing is discovered without seeds.
    """
    return _with_spans(docs, "pii_spans", settings)


def redact_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are replaced by the first span's placeholder. Texts without spans, including
    null texts, are unchanged.
    """
    spans_col = unique_column_name(docs, "pii_spans")
    annotated = _with_spans(docs, spans_col, settings)
    redacted = with_arrow_columns(
        annotated, _redact_batch, ["text", spans_col], "text string", drop=[spans_col]
    )
    return align_columns(redacted, docs)


def learn_confident_patterns(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each learned ``pattern`` with its ``kind`` and ``confidence``, for review."""
    return _bootstrap_patterns(_extract_mentions(docs), settings)


def _with_spans(
    docs: DataFrame, output_col: str, settings: BootstrapConfig
) -> DataFrame:
    mentions = _extract_mentions(docs)
    span_keys = ["key", "start", "end"]
    unlabeled = mentions.where("seed_kind IS NULL").withColumn(
        "pattern", explode("patterns")
    )
    discovered = _select_best_pattern(
        unlabeled, _bootstrap_patterns(mentions, settings), span_keys
    )
    seeds = mentions.where("seed_kind IS NOT NULL")
    spans = seeds.selectExpr(*span_keys, "seed_kind AS kind", "true AS is_seed").union(
        discovered.selectExpr(*span_keys, "kind", "false")
    )
    kind_rank = array_position(lit(list(KINDS)), col("kind"))
    span = struct("start", "end", "kind", "is_seed").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", kind_rank, span))).span
    annotated = join_by_key(
        docs,
        document_key(),
        settled(spans.groupBy("key").agg(sorted_spans.alias(output_col))),
    )
    return annotated.withColumn(output_col, coalesce(output_col, array()))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract all seeds and candidates with their patterns, storing only a hash of each match."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            batch = batch.filter(
                pc.match_substring_regex(batch["text"], PII_PREFILTER_PATTERN)
            )
            texts = enumerate(batch["text"].to_pylist())
            mentions = (
                (row, *mention)
                for row, text in texts
                for mention in _iter_mentions(text)
            )
            for chunk in batched(mentions, _MENTIONS_BATCH_SIZE):
                rows, *columns = zip(*chunk)
                types = [
                    pa.int32(),
                    pa.int32(),
                    pa.string(),
                    pa.int64(),
                    pa.list_(pa.string()),
                ]
                arrays = [batch["key"].take(list(rows)), *map(pa.array, columns, types)]
                yield pa.record_batch(
                    arrays, names=[str(i) for i in range(len(arrays))]
                )

    return settled(
        map_batches(
            docs.select(document_key().alias("key"), "text"),
            extract_partition,
            _MENTIONS_SCHEMA,
        )
    )


def _iter_mentions(text: str) -> Iterator[tuple]:
    seeds = list(find_known_identifiers(text))
    seed_mask = bytearray(len(text))
    for _, (start, end) in seeds:
        seed_mask[start:end] = b"\x01" * (end - start)
    candidates = [
        (None, span)
        for span in find_candidate_spans(text)
        if seed_mask.find(1, *span) < 0
    ]
    for kind, (start, end) in seeds + candidates:
        instance_hash = xxhash.xxh3_64_intdigest(text[start:end].lower().encode()) >> 1
        yield start, end, kind, instance_hash, extract_context_patterns(
            text, (start, end)
        )


def _bootstrap_patterns(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Propagate scores until no new instance is trusted or the iteration limit is reached."""
    exploded = mentions.select(
        explode("patterns").alias("pattern"), "instance", "seed_kind"
    )
    edges = settled(
        exploded.groupBy("pattern", "instance").agg(
            F.max("seed_kind").alias("seed_kind")
        )
    )
    unlabeled = edges.where("seed_kind IS NULL")
    scored = edges.selectExpr("pattern", "seed_kind AS kind", "1D AS trust")
    n_trusted = 0
    patterns = _score_patterns(scored, settings)
    for _ in range(settings.iterations - 1):
        trusted = settled(_select_best_pattern(unlabeled, patterns, ["instance"]))
        if n_trusted == (n_trusted := trusted.count()):
            break
        scored = lookup(
            edges, trusted, ["instance"], ["kind", "confidence"], "pattern"
        ).selectExpr(
            "pattern",
            "coalesce(seed_kind, kind) AS kind",
            "nvl2(seed_kind, 1D, confidence) AS trust",
        )
        patterns = _score_patterns(scored, settings)
    return patterns


def _score_patterns(edges: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Score patterns by their instances' ``kind`` and ``trust``, keeping the confident ones."""
    by_kind = edges.groupBy("pattern", "kind").agg(
        F.sum(col("trust").cast("decimal(7, 6)")).alias("trust"),
        count("*").alias("instances"),
    )
    best_kind = F.max(
        when(col("kind").isNotNull(), struct("trust", "kind", "instances"))
    )
    totals = by_kind.groupBy("pattern").agg(
        best_kind.alias("best"), F.sum("instances").alias("n")
    )
    confidence = col("best.trust").cast("double") / (col("n") + settings.doubt)
    supported = totals.where(col("best.instances") >= settings.min_instances)
    patterns = supported.select("pattern", "best.kind", confidence.alias("confidence"))
    return settled(patterns.where(col("confidence") >= settings.min_confidence))


def _select_best_pattern(
    candidates: DataFrame, patterns: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the best pattern's ``kind`` and ``confidence`` for each group that matches one."""
    joined = lookup(
        candidates, patterns, ["pattern"], ["kind", "confidence"], spread_by=keys[0]
    )
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        joined.where("kind IS NOT NULL")
        .groupBy(*keys)
        .agg(best)
        .select(*keys, "best.*")
    )


def _redact_batch(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    return [
        pa.array(map(_redact_text, texts.to_pylist(), spans.to_pylist()), texts.type)
    ]


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]]) if spans else text
