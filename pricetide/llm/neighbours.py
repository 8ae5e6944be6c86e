"""Approximate nearest neighbour search by inner product, using an inverted-file (IVF) index.

Vectors are assigned to inverted *lists* by nearest centroid. The lists are concatenated and
partitioned into *cells* of bounded size, so a heavily skewed list simply spans many cells. A query
is routed once to each cell that holds a list it probes, and ``dimension_scan`` scans that cell. The
number of lists to probe is calibrated against brute-force results for a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from pricetide.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from pricetide.llm.dimension_scan import (
    TopKCandidates,
    Rotation,
    inner_products,
    to_matrix,
    normalize_vectors,
    scan_lists,
)
from pricetide.operators.joins import broadcast_if_small
from pricetide.sources.scratch import checkpoint, materialized

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_STORED_LIST_SCHEMA = (
    "cell long, list int, ids binary, originals binary, norms binary, blocks binary"
)
_KMEANS_ITERATIONS = 10
_SAMPLE_PER_LIST = 8
# Maximum number of elements in a single matrix product.
_MAX_MATMUL_VALUES = 4_000_000


@dataclass(frozen=True)
class VectorIndex:
    """Each list's centroid, size, first and last cell; ``lists`` has a row per list and cell."""

    centroids: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray
    rotation: Rotation
    lists: DataFrame


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the ``id`` and ``vector`` of the rows that are valid for search.

    A valid row has a non-null id and a non-zero vector with no null or non-finite components. Rows
    are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vector = col("vector")
    return (
        df.select(
            col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
        )
        .filter(col("id").isNotNull() & exists(vector, lambda value: value != 0))
        .filter(forall(vector, lambda value: F.abs(value) < math.inf))
        .groupBy("id")
        .agg(F.max(vector).alias("vector"))
    )


def build_index(
    vectors: DataFrame,
    sample_size: int = 32_768,
    cell_values: int = 1_000_000,
    block_columns: int = 16,
    significance: float = 1e-3,
) -> VectorIndex:
    """Build an IVF index on the output of ``filter_valid_vectors``, zero-padding shorter vectors.

    For n vectors, about sqrt(n) centroids are fitted on a sample of at most ``sample_size``. Each
    cell holds about ``cell_values`` vector components in total. ``significance`` is the probability
    that a single test wrongly prunes a borderline candidate.
    """
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    rotation = Rotation.random(dimensions or 1, block_columns, significance)
    sample = to_matrix(
        _sample(vectors, count, sample_size)["vector"], rotation.dimensions
    )
    centroids = _fit_centroids(
        sample, min(math.isqrt(count), sample_size // _SAMPLE_PER_LIST + 1)
    )

    rows_per_cell = math.ceil(cell_values / rotation.dimensions)
    schema = f"{vectors.schema.toDDL()}, list int"
    with materialized(
        vectors.mapInArrow(partial(_assign_to_lists, centroids), schema)
    ) as assigned:
        counts = dict(assigned.groupBy("list").count().collect())
        sizes = np.array([counts.get(i, 0) for i in range(len(centroids))])
        starts = lengths_to_offsets(sizes)[:-1]
        list_id = col("list")
        position = lit(starts)[list_id] + pmod(xxhash64("id"), lit(sizes)[list_id])
        lists = checkpoint(
            assigned.withColumn("cell", floor(position / rows_per_cell))
            .groupBy("cell", "list")
            .applyInArrow(
                lambda members: _serialize_list(rotation, members), _STORED_LIST_SCHEMA
            )
        )
    cells = (
        np.column_stack([starts, starts + np.maximum(sizes - 1, 0)]) // rows_per_cell
    )
    return VectorIndex(centroids, sizes, cells, rotation, lists)


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_size: int = 256,
) -> int:
    """Estimate how many lists to probe to reach ``recall``, using a bounded sample of the queries.

    The target recall is raised by two standard errors to allow for small samples.
    """
    sample = _sample(queries, queries.count(), sample_size)
    ground_truth = index.lists.mapInArrow(
        partial(_brute_force_knn, index.rotation, sample, k),
        f"{_CANDIDATE_SCHEMA}, list int",
    )
    ground_truth = _select_top_k(ground_truth, k).toArrow()
    if not ground_truth.num_rows:
        return len(index.centroids)
    matrix = to_matrix(sample["vector"], index.rotation.dimensions)
    probe_rank = np.argsort(
        _nearest_lists(matrix, index.centroids, len(index.centroids)), axis=1
    )
    query_idx = np.searchsorted(
        sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    target = min(
        1.0, recall + 2 * math.sqrt(recall * (1 - recall) / ground_truth.num_rows)
    )
    return (
        int(
            np.quantile(
                probe_rank[query_idx, ground_truth["list"].to_numpy()],
                target,
                method="higher",
            )
        )
        + 1
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    block_queries: int = 2_048,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query, excluding the query's own id.

    ``queries`` is the output of ``filter_valid_vectors``. Returns ``query_id``, a one-based
    ``rank``, ``vec_id`` and ``score``, the exact double-precision inner product of the original
    vectors. Ties go to the smaller id. A query probes additional lists until they hold k other
    vectors, so it returns fewer than k rows only if the index is too small. Each task scans one
    cell for about ``block_queries`` queries.
    """
    routed = checkpoint(
        queries.mapInArrow(
            partial(
                _route_queries, index.centroids, index.cells, index.sizes, probes, k
            ),
            f"{queries.schema.toDDL()}, cell long, lists array<int>",
        )
    )
    n_blocks = ceil(F.count("*") / block_queries).alias("n_blocks")
    block_counts = broadcast_if_small(routed.groupBy("cell").agg(n_blocks))
    salted_queries = routed.join(block_counts, "cell").withColumn(
        "block", pmod(xxhash64("id"), "n_blocks")
    )
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    replicated_lists = index.lists.join(block_counts, "cell").withColumn(
        "block", all_blocks
    )
    rotation = index.rotation
    candidates = (
        salted_queries.groupBy("cell", "block")
        .cogroup(replicated_lists.groupBy("cell", "block"))
        .applyInArrow(
            lambda probes, lists: scan_lists(rotation, k, probes, lists),
            _CANDIDATE_SCHEMA,
        )
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k)


def _sample(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Sample at most ``size`` of the ``count`` vectors by id hash and return them sorted by id."""
    sample_key = xxhash64("id", lit("sample")) / 2.0**64 + 0.5
    sampled = (
        vectors.filter(sample_key * count <= 2 * size + 50)
        .orderBy(sample_key)
        .limit(size)
    )
    return sampled.toArrow().sort_by("id")


def _fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from distinct unit vectors."""
    if not n_centroids:
        return np.ones((1, sample.shape[1]), np.float32)
    unit_vectors = normalize_vectors(sample)[1].astype(np.float32)
    centroids = np.random.default_rng(0).permutation(np.unique(unit_vectors, axis=0))[
        :n_centroids
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = 1e-6 * centroids
        np.add.at(sums, _nearest_lists(unit_vectors, centroids, 1)[:, 0], unit_vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _nearest_lists(
    vectors: np.ndarray, centroids: np.ndarray, n_lists: int
) -> np.ndarray:
    """Return the ids of the ``n_lists`` nearest lists for each vector, nearest first."""
    scale = np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(vectors.dtype).tiny
    )
    n_chunks = len(vectors) * len(centroids) // _MAX_MATMUL_VALUES + 1
    nearest = []
    for chunk in np.array_split((vectors / scale).astype(np.float32), n_chunks):
        distances = -(chunk @ centroids.T)
        order = (
            distances.argmin(axis=1)[:, None]
            if n_lists == 1
            else distances.argsort(axis=1)
        )
        nearest.append(order[:, :n_lists].astype(np.int32))
    return np.concatenate(nearest)


def _assign_to_lists(
    centroids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nearest = _nearest_lists(
            to_matrix(batch["vector"], centroids.shape[1]), centroids, 1
        )
        yield batch.append_column("list", pa.array(nearest[:, 0]))


def _serialize_list(rotation: Rotation, members: pa.Table) -> pa.Table:
    vectors = rotation.apply(members.sort_by("id"))
    arrays = {name: [array.tobytes()] for name, array in vars(vectors).items()}
    return pa.table(
        {"cell": members["cell"][:1], "list": members["list"][:1], **arrays}
    )


def _route_queries(
    centroids: np.ndarray,
    cells: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target cell, with the lists to probe there, nearest first."""
    step = _MAX_MATMUL_VALUES // (len(centroids) + cells.max()) // 4 + 1
    for chunk in (
        batch.slice(i, step) for batch in batches for i in range(0, len(batch), step)
    ):
        order = _nearest_lists(
            to_matrix(chunk["vector"], centroids.shape[1]), centroids, len(sizes)
        )
        n_preceding = np.cumsum(sizes[order], axis=1) - sizes[order]
        query_idx, probe_rank = np.nonzero(
            (np.arange(len(sizes)) < probes) | (n_preceding <= k)
        )
        list_ids = order[query_idx, probe_rank]
        first_cell, last_cell = cells[list_ids].T
        spans = last_cell - first_cell + 1
        query_idx = query_idx.repeat(spans)
        list_ids = list_ids.repeat(spans)
        cell_ids = concat_ranges(first_cell, spans)
        sort_idx = np.lexsort((cell_ids, query_idx))
        group_starts = np.flatnonzero(
            run_starts(query_idx[sort_idx], cell_ids[sort_idx])
        )
        yield (
            chunk.take(query_idx[sort_idx[group_starts]])
            .append_column("cell", pa.array(cell_ids[sort_idx[group_starts]]))
            .append_column(
                "lists",
                list_array(list_ids[sort_idx], np.append(group_starts, len(list_ids))),
            )
        )


def _brute_force_knn(
    rotation: Rotation, sample: pa.Table, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each sampled query's exact top k within each batch of lists, with their list ids."""
    queries = rotation.apply(sample)
    for batch in batches:
        top_k = TopKCandidates(len(queries.ids), k)
        list_by_id = {}
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            members = rotation.unpack(row)
            upper_bounds = queries.originals @ members.originals.T
            upper_bounds += 1e-9 * np.outer(queries.norms, members.norms)
            is_not_self = queries.ids[:, None] != members.ids
            query_idx, member_idx = np.nonzero(
                (upper_bounds >= top_k.scores[:, -1:]) & is_not_self
            )
            n_chunks = len(query_idx) * rotation.dimensions // _MAX_MATMUL_VALUES + 1
            for q, m in zip(
                np.array_split(query_idx, n_chunks),
                np.array_split(member_idx, n_chunks),
            ):
                scores = inner_products(queries.originals[q], members.originals[m])
                top_k.offer(q, members.ids[m], scores)
            list_by_id |= dict.fromkeys(members.ids.tolist(), row["list"])
        neighbours = top_k.table(queries.ids)
        list_ids = pa.array(
            map(list_by_id.get, neighbours["vec_id"].to_pylist()), pa.int32()
        )
        yield from neighbours.append_column("list", list_ids).to_batches()
