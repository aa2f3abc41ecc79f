"""Word-level substring deduplication: remove every passage that occurs earlier in the corpus.

Every window of words gets a Rabin-Karp hash. Hashes are deduplicated in two stages, within each
batch and then per shuffle bucket, so even a passage shared by a third of the corpus shuffles only
one record per batch. All windows after a hash's first occurrence are duplicates and are merged
into maximal intervals.

A second, independent hash selects the bucket, so two windows match only if both their 64-bit hash
and their bucket agree. Because the bucket count grows with the corpus, the false-positive
probability per window stays near 2^-44 at any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deedmart.llm.arrays import list_array, counts_to_offsets, concat_ranges, splitmix64
from deedmart.llm.frames import with_arrow_columns
from deedmart.llm.removal import (
    Corpus,
    split_first_and_duplicates,
    build_intervals,
    compute_keep_mask,
)
from deedmart.llm.words import (
    hash_strings,
    split_words,
    window_counts,
    compute_rolling_hashes,
)

_ROUTING_BASE = 0xA0761D6478BD642D


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Duplicates are
    detected on the original input, before any removal. Adds ``removed`` (merged, end-exclusive
    intervals of word indices), ``n_words`` and ``n_removed``, and replaces ``text`` with
    ``kept_text``, the remaining words joined by single spaces.

    A null text has no words, and nothing is removed from a text shorter than a window. Null ids
    sort last. Rows with the same id and text are treated as one document and get the same result;
    different texts with the same id are ordered by their hashes.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def map_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Table, np.ndarray, pa.Table]]:
        words, counts = split_words(batch["text"])
        word_hashes = hash_strings(words)
        windows_per_doc = window_counts(counts, window)
        records = pa.table(
            {
                "doc": np.repeat(batch["doc"].to_numpy(), windows_per_doc),
                "version": np.repeat(batch["version"].to_numpy(), windows_per_doc),
                "start": concat_ranges(0, windows_per_doc).astype(np.int32),
                "hash": compute_rolling_hashes(word_hashes, counts, window),
            }
        )
        partition_hashes = compute_rolling_hashes(
            splitmix64(word_hashes), counts, window, _ROUTING_BASE
        ) >> np.uint64(24)
        is_first, duplicate_indices = split_first_and_duplicates(
            records, records["hash"].to_numpy()
        )
        yield records.filter(is_first), partition_hashes[is_first], build_intervals(
            records.take(duplicate_indices), window
        )

    def reduce_bucket(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        records = pa.concat_tables(tables).combine_chunks()
        _, duplicate_indices = split_first_and_duplicates(
            records, records["hash"].to_numpy()
        )
        yield build_intervals(records.take(duplicate_indices), window)

    annotated_df = Corpus.of(docs).with_removed(map_batch, reduce_bucket)
    output_schema = "n_words long, n_removed long, kept_text string"
    return with_arrow_columns(
        annotated_df,
        _remove_word_intervals,
        ["text", "removed"],
        output_schema,
        drop=["text"],
    )


def _remove_word_intervals(texts: pa.Array, removed: pa.ListArray) -> list[pa.Array]:
    words, counts = split_words(texts)
    keep_mask, kept_counts = compute_keep_mask(removed, counts_to_offsets(counts))
    kept_texts = pc.binary_join(
        list_array(words.filter(keep_mask), kept_counts), pa.scalar(" ", words.type)
    )
    return [pa.array(counts), pa.array(counts - kept_counts), kept_texts]
