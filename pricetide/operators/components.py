"""Edge construction and distributed connected components.

An *edge* (or link) is a row with the string columns ``left`` and ``right``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    split,
    xxhash64,
)

from pricetide.operators.joins import join_null_safe
from pricetide.session import ship_to_executors
from pricetide.sources.scratch import checkpoint

EDGES_PER_CHUNK = 1_000_000


def build_shared_key_edges(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Connect each node to the smallest node with the same key, using n - 1 edges for n nodes."""
    hubs_df = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("left"), count("*").alias("_members"))
        .filter(col("_members") > 1)
    )
    edges_df = join_null_safe(df, hubs_df, keys).select(
        "left", col(node_col).alias("right")
    )
    return edges_df.filter(col("left") != col("right"))


def build_one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges between nodes whose strings have a Levenshtein distance of 1.

    ``df`` must have one row per node, with distinct, non-empty strings. To avoid pairwise
    comparisons, each string is expanded into its single-character deletion variants. Variants that
    match at the same deletion position indicate a substitution, and a variant that matches another
    full string indicates an insertion.

    The variant strings are never materialized. A string's 128-bit fingerprint is the XOR of its
    (position, character) hashes, so all variant fingerprints can be derived from cumulative XORs in
    time linear in the string's length.
    """
    position = col("_position")
    prefix_window = (
        Window.partitionBy(node_col)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hash_cols = ["_high", "_low"]
    fingerprints = {}
    for hash_col in hash_cols:
        char_hash, shifted_hash = (
            xxhash64(lit(hash_col), pos, "_char") for pos in (position, position - 1)
        )
        fingerprints[f"_whole{hash_col}"] = bit_xor(char_hash).over(full_window)
        fingerprints[hash_col] = (
            bit_xor(char_hash.bitwiseXOR(shifted_hash))
            .over(prefix_window)
            .bitwiseXOR(bit_xor(shifted_hash).over(full_window))
            .bitwiseXOR(char_hash)
        )
    variants_df = checkpoint(
        # Repartition first: the input has too few partitions once exploded to a row per character.
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, node_col)
        .select(node_col, posexplode(split(text_col, "")).alias("_position", "_char"))
        .withColumns(fingerprints)
        .drop("_char")
    )
    full_hashes_df = variants_df.filter(position == 0).select(
        node_col, "_whole_high", "_whole_low"
    )
    insertions_df = join_null_safe(
        variants_df, full_hashes_df.toDF("left", *hash_cols), hash_cols
    )
    substitutions_df = build_shared_key_edges(
        variants_df, node_col, [*hash_cols, "_position"]
    )
    return substitutions_df.unionByName(
        insertions_df.select("left", col(node_col).alias("right"))
    )


def with_components(
    df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    chunk_links: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Add ``component``, the representative node of each row's connected component.

    In each iteration, tasks merge their edges in bounded chunks into trees whose roots are chosen
    by random priority. When a node has several roots, they are connected by edges for the next
    iteration. The graph contracts geometrically, so a long path takes a logarithmic number of
    iterations and a large component never has to fit in a single task.
    """
    levels = []
    while not levels or not edges_df.isEmpty():
        level_df = checkpoint(_merge_chunks(edges_df, len(levels), chunk_links))
        min_root = array_min("roots")
        levels.append(
            level_df.select(col("node").alias("component"), min_root.alias("_leader"))
        )
        edges_df = level_df.select(
            min_root.alias("left"), explode("roots").alias("right")
        )
        edges_df = edges_df.filter(col("left") != col("right"))

    # Resolve roots starting from the smallest level so the large input is joined only once.
    roots_df = levels.pop()
    for level_df in reversed(levels):
        parent_roots_df = roots_df.toDF("_leader", "_higher")
        roots_df = level_df.join(parent_roots_df, "_leader", "left").select(
            "component", coalesce("_higher", "_leader").alias("_leader")
        )
    labelled_df = join_null_safe(
        df, roots_df.withColumnRenamed("component", node_col), [node_col], "left"
    )
    return labelled_df.select(
        *df.columns, coalesce("_leader", node_col).alias("component")
    )


def _merge_chunks(edges_df: DataFrame, seed: int, chunk_links: int) -> DataFrame:
    """Return each node with its assigned roots, at most one per chunk.

    Sorting makes the chunks deterministic, which keeps the output consistent across task retries.
    """
    priorities = [
        xxhash64(lit(seed), side).alias(f"{side}_luck") for side in ("left", "right")
    ]
    return (
        edges_df.hint("rebalance", "left")
        .sortWithinPartitions("left", "right")
        .select("left", "right", *priorities)
        .mapInArrow(
            partial(_find_roots, chunk_links=chunk_links), "node string, root string"
        )
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
    )


@ship_to_executors
def _find_roots(
    batches: Iterable[pa.RecordBatch], chunk_links: int
) -> Iterator[pa.RecordBatch]:
    for edges in _iter_chunks(batches, chunk_links):
        endpoints = pa.concat_arrays(
            edges["left"].chunks + edges["right"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[codes] = np.concatenate([edges["left_luck"], edges["right_luck"]])
        priority_order = np.argsort(priorities)
        nodes = endpoints.dictionary.take(priority_order)
        left, right = np.split(np.argsort(priority_order)[codes], 2)
        roots = find_component_roots(len(nodes), left, right)
        yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while pending.num_rows > chunk_size:
            yield pending.slice(0, chunk_size)
            pending = pending.slice(chunk_size)
    if pending is not None and pending.num_rows:
        yield pending


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while left.size:
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent
