"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

1. Identical texts collapse into one *node*, whose BagMinHash signature is split into LSH bands.
2. Nodes with a matching band share a bucket. A bucket's most connected member is its *hub*, and all
   buckets of a hub form one *canopy*. Each text is thus shuffled about once, not once per band.
3. Each canopy is verified in a task that computes exact multiset overlaps and returns only enough
   edges to connect similar nodes. A large canopy is split into blocks that each include the hub.
4. Members of a split canopy not connected to its hub are *unmatched* (``is_stray``). Shingles unique
   to a text bound the size of any match, which prunes most; the rest are compared across blocks.
5. Duplicate classes are the connected components of the resulting graph.

Any two nodes that share a bucket are therefore compared, connected or proven dissimilar, and a very
large group of near-duplicates is processed in linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pricetide.llm import corpus
from pricetide.llm.arrays import random_uint64, list_array
from pricetide.llm.bagminhash import Bags
from pricetide.llm.batches import map_texts, slice_batches
from pricetide.llm.corpus import KEY
from pricetide.operators.components import find_component_roots, with_components
from pricetide.operators.joins import broadcast_if_small, join_null_safe
from pricetide.sources.scratch import checkpoint, materialized


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their exact similarity is at least ``threshold``.

    With the default bands, the LSH false negative rate at similarity 0.8 is three in a million. A
    block holds about ``block_nodes`` texts or ``block_shingles`` shingles; neither limits matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_nodes: int = 512
    block_shingles: int = 500_000


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``class_size`` and ``corpus.KEY`` columns.

    A class is a connected component of the similarity graph, identified by its smallest id.
    ``is_duplicate`` is false only for the document with that id. Case and punctuation are ignored.
    Texts shorter than a shingle must have the same words to match, and texts without words must be
    identical; null is treated as empty. Null ids sort last, and different texts with the same id
    are ordered by hash. Duplicate rows are counted and returned once per occurrence.
    """
    texts = docs.select(*corpus.key(), corpus.doc_id(), corpus.text())
    texts = texts.withColumn("node", unhex(md5("text")))
    signatures_plan = map_texts(
        texts, partial(_compute_lsh_bands, similarity), "size long, bands array<long>"
    )
    with materialized(signatures_plan) as signatures:
        members = checkpoint(_build_canopies(signatures))
        # Fetch text only for candidate nodes, from one representative document each.
        lookup_keys = signatures.groupBy("node").agg(F.min("place").alias("place"))
        lookup_keys = broadcast_if_small(lookup_keys.join(members, "node", "left_semi"))
        candidates_plan = (
            texts.join(lookup_keys, ["node", "place"]).select("node", "text").distinct()
        )
        with materialized(candidates_plan) as candidates:
            edges = _build_similarity_edges(members, candidates, similarity)
        edges = edges.select([F.hex(column).alias(column) for column in edges.columns])
        df = signatures.select("doc_id", *KEY, F.hex("node").alias("node"))
        df = checkpoint(with_components(df, "node", edges).drop("node"))

    classes = df.groupBy("component").agg(
        F.min(struct(*KEY, "doc_id")).alias("first"), count("*").alias("class_size")
    )
    return join_null_safe(df, classes, ["component"]).select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (struct(*KEY, "doc_id") != col("first")).alias("is_duplicate"),
        *KEY,
    )


def _build_canopies(signatures: DataFrame) -> DataFrame:
    """Pair each ``hub`` with every ``node`` in its buckets, along with that node's ``size``."""
    entries = (
        signatures.select("node", "size", "bands")
        .distinct()
        .select("node", "size", explode("bands").alias("bucket"))
    )
    buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    memberships = checkpoint(
        entries.join(broadcast_if_small(buckets), "bucket")
        .groupBy("node", "size")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
    ).select("node", "size", "company", explode("buckets").alias("bucket"))
    hubs = memberships.groupBy("bucket").agg(
        F.max(struct("company", "node")).node.alias("hub")
    )
    return (
        join_null_safe(memberships, hubs, ["bucket"])
        .select("hub", "node", "size")
        .distinct()
    )


def _build_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    n_blocks = _block_count(col("size"), similarity).alias("n_blocks")
    members = join_null_safe(members, members.groupBy("hub").agg(n_blocks), ["hub"])
    hashed_block = array(pmod(xxhash64("node"), "n_blocks"))
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    is_hub = col("node") == col("hub")
    blocks = when(is_hub, all_blocks).otherwise(hashed_block)
    edges = _verify_candidates(
        members.withColumn("cell", explode(blocks)), texts, similarity
    )

    split_members = checkpoint(members.filter(col("n_blocks") > 1).drop("n_blocks"))
    if split_members.isEmpty():
        return edges
    hub_edges = edges.select(
        col("left").alias("hub"), col("right").alias("node"), "right"
    )
    flagged = split_members.join(hub_edges.distinct(), ["hub", "node"], "left").select(
        *split_members.columns, (isnull("right") & ~is_hub).alias("is_stray")
    )
    cells = _assign_block_pairs(
        _filter_by_overlap_bound(flagged, texts, similarity), similarity
    )
    return edges.unionByName(_verify_candidates(cells, texts, similarity))


def _filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could have a match, adding the maximum size of that match as ``reach``.

    Texts of sizes a and b need an overlap of (a + b) t / (1 + t) to meet the threshold t, and a
    shingle unique to one member cannot contribute to that overlap.
    """
    unique_counts = (
        texts.join(members, "node", "left_semi")
        .select(xxhash64("node").alias("owner"), "text")
        .mapInArrow(
            partial(_count_shingle_units, similarity.shingle_words),
            "unit long, owner long, n long",
        )
        .groupBy("unit")
        .agg(F.sum("n").alias("n"), F.min("owner").alias("owner"))
        .filter(col("n") == 1)
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )
    size = col("size")
    max_match_size = col("reach")
    max_overlap = size - coalesce("n_private", lit(0))
    size_bound = ceil(max_overlap + max_overlap / similarity.threshold - size)
    candidates = checkpoint(
        members.join(unique_counts, xxhash64("node") == col("owner"), "left")
        .filter(max_overlap / size >= similarity.threshold)
        .select(*members.columns, size_bound.alias("reach"))
    )
    min_sizes = candidates.groupBy("hub").agg(F.min(size).alias("smallest"))
    return checkpoint(
        join_null_safe(candidates, min_sizes, ["hub"]).filter(
            max_match_size >= col("smallest")
        )
    )


def _assign_block_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition members into blocks by ``kind`` and assign a cell to each block pair.

    Kind 0 members are unmatched and are compared with all blocks. The others skip block pairs of
    their own kind: kind 1 members are unmatched but can only match smaller texts, so no two of them
    are similar, and kind 2 members are already connected through the hub.
    """
    size, kind = col("size"), col("kind")
    members = members.withColumn(
        "kind", when(~col("is_stray"), 2).when(col("reach") < size, 1).otherwise(0)
    )
    block_counts = [_block_count(when(kind == i, size), similarity) for i in range(3)]
    offsets = members.groupBy("hub").agg(
        array(lit(0), *accumulate(block_counts)).alias("firsts")
    )
    start, end, n_blocks = (col("firsts")[i] for i in (kind, kind + 1, 3))
    block = start + pmod(xxhash64("node"), end - start)
    n_skipped = when(kind > 0, end - start).otherwise(0)
    paired_blocks = transform(
        sequence(lit(0), n_blocks - n_skipped - 1),
        lambda i: when(i < start, i).otherwise(i + n_skipped),
    )
    return (
        join_null_safe(members, offsets, ["hub"])
        .filter(n_blocks > n_skipped)
        .withColumn("partner", explode(paired_blocks))
        .withColumn("cell", sort_array(array(block, "partner")))
    )


def _block_count(size: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed for nodes of these sizes."""
    by_nodes = ceil(count(size) / similarity.block_nodes)
    by_shingles = ceil(F.sum(size) / similarity.block_shingles)
    return least(greatest(by_nodes, by_shingles), count(size))


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that connect the similar nodes within each ``(hub, cell)`` group."""
    return checkpoint(
        assignments.select("hub", "cell", "node")
        .join(texts, "node")
        .groupBy("hub", "cell")
        .applyInArrow(
            lambda cell: _spanning_edges(similarity, cell), "left binary, right binary"
        )
    )


def _compute_lsh_bands(
    similarity: SimilarityConfig, texts: pa.Array
) -> list[np.ndarray | pa.Array]:
    bags = Bags.of(texts, similarity.shingle_words)
    signatures = bags.signatures(similarity.bands * similarity.band_slots).astype(
        np.uint64
    )
    bands = (
        random_uint64(signatures, np.arange(signatures.shape[1]))
        .reshape(-1, similarity.band_slots)
        .sum(axis=1)
    )
    offsets = np.arange(len(texts) + 1) * similarity.bands
    return [bags.sizes, list_array(bands.view(np.int64), offsets)]


def _spanning_edges(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    """Link each node to the first node of its connected component, with the hub sorted first."""
    cell = cell.take(pc.sort_indices(pc.not_equal(cell["node"], cell["hub"])))
    bags = Bags.of(cell["text"].combine_chunks(), similarity.shingle_words)
    is_similar = np.triu(bags.similarities() >= similarity.threshold, 1)
    roots = find_component_roots(cell.num_rows, *np.nonzero(is_similar))
    non_roots = np.flatnonzero(roots != np.arange(cell.num_rows))
    return pa.table(
        {
            "left": cell["node"].take(roots[non_roots]),
            "right": cell["node"].take(non_roots),
        }
    )


def _count_shingle_units(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        bag_idx, units = Bags.of(batch["text"], width).units()
        units, first_idx, counts = np.unique(
            units, return_index=True, return_counts=True
        )
        owner = batch["owner"].take(bag_idx[first_idx])
        yield pa.record_batch(
            {"unit": units.view(np.int64), "owner": owner, "n": counts}
        )
