"""Near-duplicate clustering via a self-join on the Jaccard similarity of word n-grams.

1. Exact duplicates collapse into one *node*, which gets MinHash LSH band hashes.
2. Nodes are shuffled by band hash. Nodes that share an LSH *bucket* are candidates.
3. Candidates are grouped by their largest bucket and split into *blocks* of bounded size. Two
   blocks that share a bucket form a *tile*, so a hot bucket becomes many small tasks.
4. Each tile verifies its candidate pairs on their full n-gram sets. Every pair belongs to exactly
   one tile, and pairs are never materialized as rows: a tile emits link counts and a spanning
   forest.
5. The connected components of those forests are the clusters.

Bucket sizes are not capped. Exact link counts take quadratic work in a group of distinct, mutually
similar texts, but that work runs as matrix products distributed across executors. Deduplication
needs only cluster membership, so a first pass links the texts of a hot bucket along a tree of its
blocks and marks them as *joined*. Joined texts are not compared with each other again, so a large
group of near duplicates takes linear work.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from deedmart.llm.arrays import (
    list_array,
    counts_to_offsets,
    counts_to_row_indices,
    run_start_mask,
)
from deedmart.llm.frames import (
    join_by_key,
    document_key,
    deduplicate_by_key,
    settled,
    slice_batches,
    with_arrow_columns,
)
from deedmart.llm.minhash import Banding, hash_ngrams
from deedmart.llm.parcels import reduce_by_bucket, serialize_table
from deedmart.llm.workers import map_batches
from deedmart.operators.components import connected_components
from deedmart.operators.lookup import broadcast_if_small, lookup

# Approximate limits on the text size and node count of a block.
BLOCK_BYTES = 2 * 2**20
BLOCK_NODES = 1024
# For groups with at least this many blocks, linking them first is cheaper than verifying all tiles.
CROWD_BLOCKS = 5

_MATRIX_CELLS = 2**22
_TREE_FAN_OUT = 64


def cluster_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
) -> DataFrame:
    """Return each document's ``key``, ``doc_id``, ``class_id``, ``n_links`` and ``is_first``.

    Two documents are linked if their word ``n``-gram sets have a Jaccard similarity of at least
    ``threshold``. An isolated pair exactly at the threshold is found with probability ``recall``.
    More similar pairs and pairs within a group are almost always found, and pairs below the
    threshold are never linked. ``n_links`` counts the other documents linked to this one, including
    exact duplicates. A cluster is a connected component whose ``class_id`` is its smallest document
    id; ``is_first`` marks that document. ``key`` is the ``document_key``.

    A text with fewer than ``n`` words is a single n-gram. Null texts and texts without words have
    no links. Null ids sort last. Rows with the same id and text count as one document.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    return _cluster_sketches(
        docs, _compute_sketches(docs, n, banding), n, threshold, every_link=True
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
) -> DataFrame:
    """Keep one row, with all its columns, for the first document in each near-duplicate cluster.

    Clusters are defined as in ``cluster_near_duplicates``. A candidate pair is verified unless its
    two texts are already connected by verified links.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    sketches = _compute_sketches(docs, n, banding)
    clusters = _cluster_sketches(docs, sketches, n, threshold, every_link=False)
    keys_to_drop = settled(clusters.where("NOT is_first").select("key"))
    duplicate_keys = sketches.groupBy("key").count().where("count > 1")
    unique_docs = deduplicate_by_key(docs, document_key(), duplicate_keys)
    return join_by_key(unique_docs, document_key(), keys_to_drop, "left_anti")


def _compute_sketches(docs: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Return each row's ``key`` and ``doc_id`` with its text ``digest``, ``size`` and ``bands``."""
    keyed = docs.select(document_key().alias("key"), "doc_id", "text")
    hashed = keyed.withColumns(
        {"digest": unhex(md5("text")), "size": octet_length("text")}
    )
    return settled(
        with_arrow_columns(
            hashed,
            lambda texts: [banding.band_hashes(texts, n)],
            ["text"],
            "bands array<long>",
            drop=["text"],
        )
    )


def _cluster_sketches(
    docs: DataFrame, sketches: DataFrame, n: int, threshold: float, every_link: bool
) -> DataFrame:
    """Cluster documents by their sketches. ``n_links`` is only accurate with ``every_link``."""
    texts = docs.select(document_key().alias("key"), "text")
    doc_digests = sketches.select("key", "doc_id", "digest").distinct()
    nodes = _build_nodes(sketches)
    members = _get_shared_bucket_members(nodes)

    def find_links(tiles: DataFrame, assignments: DataFrame) -> DataFrame:
        blocks = _pack_blocks(texts, nodes, assignments, n)
        return _verify(tiles, blocks, threshold)

    assignments = _assign_blocks(_assign_primary_groups(members))
    hot_groups = assignments.where(F.col("parts") >= CROWD_BLOCKS)
    if every_link or hot_groups.isEmpty():
        links = find_links(_build_candidate_tiles(members, assignments), assignments)
    else:
        tree_edges = hot_groups.withColumn(
            "partner", _block_id(f"part DIV {_TREE_FAN_OUT}")
        )
        tree_links = find_links(_assign_tile_ids(tree_edges), hot_groups)
        assignments = _assign_blocks(_regroup_by_component(assignments, tree_links))
        links = tree_links.union(
            find_links(_build_candidate_tiles(members, assignments), assignments)
        )

    clusters = _summarize_clusters(nodes, links)
    labeled = lookup(
        doc_digests, clusters, ["digest"], ["leader", "n_links"], spread_by="key"
    )
    is_singleton = F.col("leader").isNull()
    return labeled.select(
        "key",
        "doc_id",
        when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("leader.doc_id"))
        .alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (is_singleton | (F.col("leader.key") == F.col("key"))).alias("is_first"),
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct text that contains words.

    ``first`` is the first document with that text, and ``copies`` is the number of such documents.
    """
    unique_sketches = sketches.where("size(bands) > 0").distinct()
    texts = unique_sketches.groupBy("digest", "size", "bands").agg(
        F.min(struct("key", "doc_id")).alias("first"), count("*").alias("copies")
    )
    return settled(texts.withColumn("node", monotonically_increasing_id()))


def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the bucket's ``rank`` by size."""
    members = nodes.select("node", "size", explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n"), F.min("node").alias("home")
    )
    shared = settled(buckets.where("n > 1"))
    matched = lookup(
        members, shared, ["bucket"], ["n", "home"], spread_by="node"
    ).where("n > 1")
    return settled(
        matched.select("node", "size", "bucket", struct("n", "home").alias("rank"))
    )


def _assign_primary_groups(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to the group (``home``) of its largest bucket, with ``joined`` false."""
    weight = greatest("size", lit(BLOCK_BYTES // BLOCK_NODES)).alias("weight")
    groups = members.groupBy("node", weight).agg(F.max("rank").home.alias("home"))
    return groups.withColumn("joined", lit(False))


def _regroup_by_component(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Move each component of ``links`` that can fill a block into its own ``joined`` group."""
    nodes = settled(groups.join(_find_components(links), "node", "left"))
    sizes = nodes.groupBy("component").agg(F.sum("weight").alias("load"))
    large_components = settled(
        sizes.where(f"component IS NOT NULL AND load >= {BLOCK_BYTES}")
    )
    return lookup(
        nodes, large_components, ["component"], ["load"], spread_by="node"
    ).selectExpr(
        "node",
        "weight",
        "nvl2(load, component, home) AS home",
        "load IS NOT NULL AS joined",
    )


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Assign each node a ``block``, hash-partitioning large groups into ``parts`` blocks."""
    keys = ["home", "joined"]
    counts = groups.groupBy(*keys).agg(
        ceil(F.sum("weight") / BLOCK_BYTES).alias("parts")
    )
    sized = lookup(
        groups, settled(counts.where("parts > 1")), keys, ["parts"], spread_by="node"
    )
    salted = sized.withColumn("part", pmod(xxhash64("node"), coalesce("parts", lit(1))))
    return settled(salted.withColumn("block", _block_id("part")))


def _block_id(part_expr: str) -> Column:
    return xxhash64("home", "joined", expr(part_expr))


def _build_candidate_tiles(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build tiles for block pairs, including self-pairs, that share a bucket and are not joined.

    The blocks of a joined group form one *unit*, and every other block is its own unit. Blocks are
    paired with units first, so pairs within a joined group are never generated.
    """
    units = assignments.selectExpr(
        "node", "if(joined, xxhash64(home), block) AS unit", "block"
    )
    bucket_blocks = members.join(broadcast_if_small(units), "node").select(
        "bucket", "unit", "block"
    )
    bucket_blocks = bucket_blocks.distinct()
    partners = bucket_blocks.toDF("bucket", "other", "partner")
    block_unit_pairs = bucket_blocks.join(partners.drop("partner").distinct(), "bucket")
    candidate_pairs = block_unit_pairs.where("unit < other OR block = other")
    return _assign_tile_ids(candidate_pairs.join(partners, ["bucket", "other"]))


def _assign_tile_ids(pairs: DataFrame) -> DataFrame:
    """Assign a ``tile`` id to each distinct ``block``/``partner`` pair, as ``low`` and ``high``."""
    tiles = pairs.selectExpr(
        "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    return settled(tiles.distinct().withColumn("tile", monotonically_increasing_id()))


def _pack_blocks(
    texts: DataFrame, nodes: DataFrame, assignments: DataFrame, n: int
) -> DataFrame:
    """Serialize each ``block`` into a ``parcel`` of nodes, copy counts, bands and n-gram sets."""
    candidates = nodes.join(
        broadcast_if_small(assignments.select("node", "block")), "node"
    )
    metadata = settled(
        candidates.select("first.key", "block", "node", "copies", "bands")
    )
    rows = texts.join(broadcast_if_small(metadata), "key").drop("key").distinct()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: dict[int, list[pa.RecordBatch]] = {}
        for batch in slice_batches(batches, "text"):
            records = batch.drop_columns(["text", "block"])
            records = records.append_column(
                "grams", _build_ngram_sets(batch["text"], n)
            )
            block_ids = batch["block"].to_numpy()
            starts = np.flatnonzero(run_start_mask(block_ids))
            for start, end in zip(starts, [*starts[1:], len(block_ids)]):
                buffered.setdefault(block_ids[start], []).append(records[start:end])
            unfinished = {block_ids[-1]: buffered.pop(block_ids[-1])}
            yield _blocks_to_batch(buffered)
            buffered = unfinished
        yield _blocks_to_batch(buffered)

    sorted_rows = rows.repartition("block").sortWithinPartitions("block")
    return settled(
        map_batches(sorted_rows, pack_partition, "block long, parcel binary")
    )


def _blocks_to_batch(blocks: dict[int, list[pa.RecordBatch]]) -> pa.RecordBatch:
    payloads = [
        serialize_table(pa.Table.from_batches(batches)) for batches in blocks.values()
    ]
    columns = [pa.array(blocks.keys(), pa.int64()), pa.array(payloads, pa.binary())]
    return pa.record_batch(columns, names=["block", "parcel"])


def _build_ngram_sets(texts: pa.Array, n: int) -> pa.ListArray:
    ngrams, counts = hash_ngrams(texts, n)
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        ngrams[start:end].sort()
    distinct_mask = run_start_mask(counts_to_row_indices(counts), ngrams)
    return list_array(
        ngrams[distinct_mask], np.diff(counts_to_offsets(distinct_mask)[offsets])
    )


def _verify(tiles: DataFrame, blocks: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs and return one row per tile and linked ``node``.

    ``links`` counts the node's linked documents in the tile; ``root`` is its local component root.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def verify_tile(_: int, tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        sides = list(tables)
        left, right = _find_similar_pairs(sides[0], sides[-1], min_similarity)
        nodes = pa.concat_tables(side.select(["node", "copies"]) for side in sides)
        right += len(nodes) - len(sides[-1])
        node_ids = nodes["node"].to_numpy()
        copies = nodes["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(nodes))
        link_counts = (
            link_counts + np.bincount(right, copies[left], len(nodes))
        ).astype(np.int64)
        columns = [node_ids, _find_component_roots(node_ids, left, right), link_counts]
        yield pa.record_batch(
            [col[link_counts > 0] for col in columns], ["node", "root", "links"]
        )

    sides = tiles.selectExpr(
        "tile AS bucket", "explode(array_distinct(array(low, high))) AS block"
    )
    # Base the task count on two-block tiles, because most other tiles hold only a few short texts.
    parallelism_hint = tiles.where("low < high").count() // 16
    payloads = blocks.join(broadcast_if_small(sides), "block")
    return settled(
        reduce_by_bucket(
            payloads, parallelism_hint, verify_tile, "node long, root long, links long"
        )
    )


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, min_similarity: Fraction
) -> tuple[np.ndarray, ...]:
    """Return row indices of the unique similar pairs among texts with a candidate in this tile.

    The matrix product compares all pairs of those texts, so a pair is found even if it shares no
    band. In a large group, this recovers the false negatives of LSH banding.
    """
    bands = [
        side["bands"].combine_chunks().flatten().to_numpy() for side in (left, right)
    ]
    candidates = np.zeros((len(left), len(right)), bool)
    for left_hashes, right_hashes in zip(
        bands[0].reshape(len(left), -1).T, bands[1].reshape(len(right), -1).T
    ):
        candidates |= left_hashes[:, None] == np.ascontiguousarray(right_hashes)
    if left is right:
        candidates = np.triu(candidates, 1)
    rows = np.flatnonzero(candidates.any(1))
    columns = np.flatnonzero(candidates.any(0))
    left_hashes, right_hashes = (
        side["grams"].take(indices).combine_chunks()
        for side, indices in ((left, rows), (right, columns))
    )
    intersection = _intersection_sizes(left_hashes, right_hashes)
    union = (
        left_hashes.value_lengths().to_numpy()[:, None]
        + right_hashes.value_lengths().to_numpy()
        - intersection
    )
    is_similar = (
        intersection * min_similarity.denominator >= union * min_similarity.numerator
    )
    matches = np.nonzero(
        is_similar & (rows[:, None] < columns) if left is right else is_similar
    )
    return rows[matches[0]], columns[matches[1]]


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the intersection size of each left set with each right set.

    Only items that occur on both sides get a column in the two incidence matrices, which are
    multiplied one chunk of columns at a time.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    present = np.zeros((2, len(encoded.dictionary)), bool)
    present[0, codes[0]] = present[1, codes[1]] = True
    shared = present.all(axis=0)
    code_to_column = np.where(shared, np.cumsum(shared) - 1, -1)
    width = np.count_nonzero(shared)
    coordinates = [
        (
            len(sets),
            counts_to_row_indices(sets.value_lengths().to_numpy()),
            code_to_column[items],
        )
        for sets, items in zip((left, right), codes)
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_width = _MATRIX_CELLS // max(len(left), len(right), 1)
    for start in range(0, width, chunk_width):
        matrices = []
        for height, rows, columns in coordinates:
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            matrices.append(
                np.zeros((height, min(chunk_width, width - start)), np.float32)
            )
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes


def _find_component_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's smallest reachable id, given edges between rows ``left`` and ``right``."""
    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
    return roots


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b"))


def _summarize_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster representative (``leader``) per linked text ``digest``."""
    components = _find_components(links)
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = nodes.join(
        link_counts.join(components, "node"), "node", "left"
    ).selectExpr(
        "digest",
        "first",
        "coalesce(component, node) AS component",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    linked = settled(linked.where("n_links > 0"))
    leader_candidates = linked.selectExpr("component", "first AS leader")
    with_leader = lookup(
        linked, leader_candidates, ["component"], ["leader"], spread_by="digest"
    )
    return settled(with_leader.select("digest", "leader", "n_links"))
