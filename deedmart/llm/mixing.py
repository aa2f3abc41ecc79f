"""Mix sources to target weights by sampling fixed-length token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples its block count per source. A source's n-th draw is mapped through a keyed permutation
of its block indices, which changes every epoch, and the blocks are then joined by index. As a
result, no block repeats until all have been used, every token target is met exactly, and each shard
can be planned from its id alone. Planning shuffles only ids and sizes, never text.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    lit,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deedmart.llm.arrays import counts_to_row_indices, concat_ranges, splitmix64
from deedmart.llm.frames import (
    join_by_key,
    document_key,
    align_columns,
    deduplicate_by_key,
    settled,
    get_shuffle_partitions,
    unique_column_name,
    with_arrow_columns,
)
from deedmart.llm.words import WORD, split_words
from deedmart.operators.lookup import broadcast_if_small
from deedmart.runtime import create_literal_df

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Weights are set per source, so source totals are collected to the driver and sent to every task.
MAX_SOURCES = 100_000
# Each source is split into 2^12 buckets by the leading bits of its documents' sort hashes.
_STRETCH_SHIFT = 64 - 12
_SLOTS = "shard long, slot long, source_index long, epoch long, block long, length long"


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``budget`` times the total size across sources by weight.

    Each source is capped at ``max_epochs`` times its size. Any excess is redistributed among the
    other sources, also by weight.
    """
    caps = [Fraction(max_epochs) * size for size in sizes]
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_tokens = Fraction(budget) * sum(sizes)
    remaining_weight = sum(positive_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        targets[i] = min(
            caps[i], remaining_tokens * positive_weights[i] / remaining_weight
        )
        remaining_tokens = remaining_tokens - targets[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing ``docs``.

    ``layout`` has one row per distinct document, representing ``n_rows`` rows of ``docs``.
    ``pieces`` has one row per document segment in a sampled block: words ``first`` to ``end`` start
    at offset ``place`` in the block identified by ``shard`` and ``slot``.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size and sampled word count, with its source's size and target."""
        sampled_counts_df = self.pieces.groupBy("key").agg(
            F.sum(col("end") - col("first")).alias("taken")
        )
        return self.layout.join(sampled_counts_df, "key", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: ``shard``, ``slot``, ``source`` and ``tokens``."""
        segment = struct("shard", "slot", "place", "first", "end")
        doc_segments_df = self.pieces.groupBy("key").agg(
            collect_list(segment).alias("pieces")
        )
        texts_df = self._once_each(self.docs.select("doc_id", "source", "text"))
        tokenized_df = join_by_key(texts_df, _key(), doc_segments_df, "inner").select(
            "source", "pieces", regexp_extract_all("text", lit(WORD), 0).alias("words")
        )
        segment_tokens_df = tokenized_df.selectExpr(
            "source",
            "inline(transform(pieces, piece -> struct(piece.shard, piece.slot, piece.place,"
            " slice(words, piece.first + 1, piece.end - piece.first))))"
            " AS (shard, slot, place, tokens)",
        )
        sorted_segments = sort_array(collect_list(struct("place", "tokens")))
        grouped_by_block = segment_tokens_df.groupBy("shard", "slot", "source")
        return grouped_by_block.agg(flatten(sorted_segments.tokens).alias("tokens"))

    def documents(self) -> DataFrame:
        """Return the mix as one row per sampled document and epoch, with the original columns.

        A fully sampled document keeps its text. A partially sampled one keeps only the sampled
        passages, verbatim and separated by newlines.
        """
        spans_col = unique_column_name(self.docs, "drawn_spans")
        is_partial = F.sum(col("end") - col("first")) < F.max("size")
        spans_df = self.pieces.groupBy("key", "epoch").agg(
            when(is_partial, sort_array(collect_list(array("first", "end")))).alias(
                spans_col
            )
        )
        joined_df = join_by_key(
            self._once_each(self.docs), _key(), settled(spans_df.drop("epoch")), "inner"
        )
        sampled_df = with_arrow_columns(
            joined_df,
            _extract_sampled_texts,
            ["text", spans_col],
            "text string",
            drop=[spans_col],
        )
        return align_columns(sampled_df, self.docs)

    def _once_each(self, docs: DataFrame) -> DataFrame:
        return deduplicate_by_key(docs, _key(), self.layout.where("n_rows > 1"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, which needs a ``source`` column.

    ``weights`` is either a mapping from source to weight (0 if missing) or a function from the
    sorted sources to their weights. Null counts as a source and sorts last. No word is sampled more
    than ``ceil(max_epochs)`` times. The mix is deterministic for the same rows and seed, regardless
    of partitioning.

    Null or empty texts have size 0 and are never sampled. Rows are deduplicated by id, source and
    text. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    keyed_df = docs.select(
        _key().alias("key"), "doc_id", col("source").cast("string"), "text"
    )
    word_counts_df = with_arrow_columns(
        keyed_df,
        lambda texts: [pa.array(split_words(texts)[1])],
        ["text"],
        "size long",
        drop=["text"],
    )
    doc_sizes_df = settled(
        word_counts_df.groupBy(word_counts_df.columns).agg(count("*").alias("n_rows"))
    )

    totals = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing."
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in totals]
    sizes = [row[1] for row in totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, source_weights, budget, max_epochs)
    schema = {"source_index": "bigint", "source": "string", "source_size": "bigint"}
    schema["target"] = "double"
    records = zip(range(len(names)), names, sizes, map(float, targets))
    sources_df = create_literal_df(
        spark, [dict(zip(schema, record)) for record in records], schema
    )

    layout_df = _assign_token_offsets(doc_sizes_df, sources_df, seed)
    quotas = np.array([round(target) for target in targets], np.int64)
    schedule = _BlockSchedule(
        np.array(sizes, np.int64), quotas, block_tokens, shard_blocks, seed
    )
    num_partitions = max(min(schedule.shards, get_shuffle_partitions(spark)), 1)
    slots_df = spark.range(schedule.shards, numPartitions=num_partitions).mapInArrow(
        schedule.slots, _SLOTS
    )
    return MixPlan(docs, layout_df, _pieces(layout_df, slots_df, block_tokens))


def _key() -> Column:
    return document_key(xxhash64("text", isnull("text"), "source"))


def _assign_token_offsets(
    doc_sizes_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Add each document's source statistics and its token ``offset`` within that source.

    The cumulative sum is computed across and within buckets, so no task sorts an entire source.
    """
    source_lookup_df = broadcast(sources_df.withColumnRenamed("source", "name"))
    bucketed_df = (
        doc_sizes_df.join(source_lookup_df, col("source").eqNullSafe(col("name")))
        .withColumn("turn", xxhash64("key", lit(seed)))
        .withColumn("stretch", shiftright("turn", _STRETCH_SHIFT))
    )

    def sum_preceding_sizes(window: Window) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(cumulative_window) - col("size")

    bucket_cols = ["source_index", "stretch"]
    bucket_offsets_df = (
        bucketed_df.groupBy(*bucket_cols)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_cols,
            sum_preceding_sizes(
                Window.partitionBy(bucket_cols[0]).orderBy(bucket_cols[1])
            ).alias("base"),
        )
    )
    offset = col("base") + sum_preceding_sizes(
        Window.partitionBy(*bucket_cols).orderBy("turn", "key")
    )
    layout_df = bucketed_df.join(
        broadcast_if_small(bucket_offsets_df), bucket_cols
    ).withColumn("offset", offset)
    return settled(layout_df.drop("name", "turn", "stretch", "base"))


def _pieces(layout_df: DataFrame, slots_df: DataFrame, block_tokens: int) -> DataFrame:
    block_range_expr = (
        f"sequence(offset DIV {block_tokens}, (offset + size - 1) DIV {block_tokens})"
    )
    doc_blocks_df = layout_df.where("size > 0").selectExpr(
        "key", "size", "offset", "source_index", f"explode({block_range_expr}) AS block"
    )
    segments_df = doc_blocks_df.join(slots_df, ["source_index", "block"]).selectExpr(
        "key",
        "size",
        "shard",
        "slot",
        "epoch",
        f"greatest(offset - block * {block_tokens}, 0) AS place",
        f"int(greatest(block * {block_tokens} - offset, 0)) AS first",
        f"int(least(block * {block_tokens} + length - offset, size)) AS end",
    )
    return segments_df.where(col("first") < col("end"))


@dataclass(frozen=True)
class _BlockSchedule:
    """Assigns blocks to shard slots, given per-source ``sizes`` and ``quotas`` in tokens."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        """Number of blocks per source. The last block may be partial."""
        return -(-self.sizes // self.block_tokens)

    @property
    def draws(self) -> np.ndarray:
        """Total number of blocks to sample from each source."""
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * self.blocks - (-remainder // self.block_tokens)

    @property
    def shards(self) -> int:
        return math.ceil(int(self.draws.sum()) / self.shard_blocks)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for each shard id in ``batches``."""
        for shard in (
            shard_id for batch in batches for shard_id in batch[0].to_pylist()
        ):
            preceding_counts, counts = self._source_counts(shard)
            sources = counts_to_row_indices(counts)
            epochs, draw_indices = np.divmod(
                concat_ranges(preceding_counts, counts), self.blocks[sources]
            )
            sizes = self.sizes[sources]
            block_indices = draw_indices.copy()
            # A partial final block stays last in its epoch, so all earlier draws are full blocks.
            is_full = draw_indices < sizes // self.block_tokens
            keys = splitmix64(
                splitmix64(sources + (self.seed << 32)) ^ splitmix64(epochs)
            )
            block_indices[is_full] = permute_indices(
                draw_indices[is_full],
                sizes[is_full] // self.block_tokens,
                keys[is_full],
            )
            epoch_quotas = np.minimum(self.quotas[sources] - epochs * sizes, sizes)
            columns = {
                "shard": np.full(len(sources), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(sources)
                ),
                "source_index": sources,
                "epoch": epochs,
                "block": block_indices,
                "length": np.minimum(
                    epoch_quotas - draw_indices * self.block_tokens, self.block_tokens
                ),
            }
            yield pa.record_batch(columns)

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all preceding shards combined, and for this shard.

        The shard range is bisected repeatedly. At each step, the lower half takes a multinomial
        sample of the range's blocks, resampling any excess over a source's available count.
        """
        counts = self.draws
        preceding_counts = np.zeros_like(self.sizes)
        low = 0
        high = self.shards
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = np.zeros_like(counts)
            while shortfall := (mid - low) * self.shard_blocks - lower_counts.sum():
                available = counts - lower_counts
                lower_counts += np.minimum(
                    rng.multinomial(shortfall, available / available.sum()), available
                )
            if shard < mid:
                counts, high = lower_counts, mid
            else:
                counts = counts - lower_counts
                preceding_counts = preceding_counts + lower_counts
                low = mid
        return preceding_counts, counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next even power of two, cycle-walking until the value is in
    range.
    """
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = values[pending] >> half_width
        right = values[pending] & mask
        for round_index in range(4):
            round_hash = splitmix64(
                right ^ splitmix64(keys[pending] + np.uint64(round_index))
            )
            left, right = right, left ^ (round_hash & mask)
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _extract_sampled_texts(texts: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return [
        pa.array(
            [
                _extract_passages(text, doc_spans) if doc_spans else text
                for text, doc_spans in pairs
            ],
            texts.type,
        )
    ]


def _extract_passages(text: str, spans: list[list[int]]) -> str:
    """Extract the given word spans as newline-separated passages, merging adjacent spans."""
    word_offsets = [match.span() for match in re.finditer(WORD, text)]
    starts, ends = map(set, zip(*spans))
    merged_spans = zip(sorted(starts - ends), sorted(ends - starts))
    return "\n".join(
        text[word_offsets[start][0] : word_offsets[end - 1][1]]
        for start, end in merged_spans
    )
