"""Maximum inner product search over inverted lists, with early candidate pruning.

After a random rotation, the fraction of a squared distance that falls in the leading dimensions
follows a known beta distribution. A partial distance therefore serves as a hypothesis test of
whether a candidate is close enough to enter a query's current top k (ADSampling, Gao and Long,
2023). Lists store their rotated unit vectors in column blocks, and each subsequent block is read
only for the pairs not yet pruned. Pairs that pass every test are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import flat, parent_indices

# Allows for float32 rounding error in squared distances between unit vectors.
_TOLERANCE = 1e-4
# Candidates are scanned in tiles so that each query's score bound tightens between tiles.
_TILE_ROWS = 128
_TILE_VALUES = 2_000_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, truncated or zero-padded to ``dimensions``."""
    values, offsets = flat(pa.chunked_array(vectors).combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.maximum(
        np.hypot.reduce(vectors, axis=1, initial=0.0), np.finfo(float).tiny
    )
    return norms, vectors / norms[:, None]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing left to right so that equal vectors tie exactly."""
    return np.cumsum(left * right, axis=1)[:, -1]


@dataclass(frozen=True)
class Vectors:
    """A batch of original vectors with their norms and rotated unit vectors in column ``blocks``."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(
            self.ids[rows], self.originals[rows], self.norms[rows], self.blocks[:, rows]
        )


@dataclass(frozen=True)
class Rotation:
    """A random rotation, stored as one matrix per column block.

    ``shares`` holds each block's pruning threshold: the cumulative fraction of a squared distance,
    up to and including that block, that is exceeded only with probability ``significance``.
    """

    matrices: np.ndarray
    shares: np.ndarray

    @classmethod
    def random(
        cls, dimensions: int, block_columns: int, significance: float
    ) -> Rotation:
        n_blocks = -(-dimensions // block_columns)
        width = n_blocks * block_columns
        basis, _ = np.linalg.qr(
            np.random.default_rng(0).standard_normal((width, width))
        )
        prefix_dims = block_columns * np.arange(1, n_blocks)
        quantiles = [
            _beta_quantile(d / 2, (width - d) / 2, 1 - significance)
            for d in prefix_dims
        ]
        return cls(
            np.stack(np.hsplit(basis[:dimensions], n_blocks)),
            np.array([*quantiles, 1.0]),
        )

    @property
    def dimensions(self) -> int:
        return self.matrices.shape[1]

    def apply(self, rows: pa.Table | pa.RecordBatch) -> Vectors:
        originals = to_matrix(rows["vector"], self.dimensions)
        norms, unit_vectors = normalize_vectors(originals)
        blocks = (unit_vectors @ self.matrices).astype(np.float32)
        return Vectors(rows["id"].to_numpy(), originals, norms, blocks)

    def unpack(self, serialized: dict[str, bytes]) -> Vectors:
        """Deserialize the vectors of one inverted list."""
        n_blocks, dimensions, block_columns = self.matrices.shape
        return Vectors(
            np.frombuffer(serialized["ids"], np.int64),
            np.frombuffer(serialized["originals"]).reshape(-1, dimensions),
            np.frombuffer(serialized["norms"]),
            np.frombuffer(serialized["blocks"], np.float32).reshape(
                n_blocks, -1, block_columns
            ),
        )


class TopKCandidates:
    """The running top k candidates per query, ranked by score with ties going to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx])
        ids = np.concatenate([self.ids[updated_idx].ravel(), ids])
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.ids[updated_idx], self.scores[updated_idx] = ids[top_idx], scores[top_idx]

    def table(self, query_ids: np.ndarray) -> pa.Table:
        query_idx, rank = np.nonzero(self.scores > -np.inf)
        columns = [
            query_ids[query_idx],
            self.ids[query_idx, rank],
            self.scores[query_idx, rank],
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])


def scan_lists(
    rotation: Rotation, k: int, probes: pa.Table, lists: pa.Table
) -> pa.Table:
    """Return each query's top k candidates from the inverted ``lists`` that it probes."""
    probes, lists = probes.sort_by("id"), lists.sort_by("list")
    queries = rotation.apply(probes)
    top_k = TopKCandidates(probes.num_rows, k)
    vectors_by_list = {row["list"]: rotation.unpack(row) for row in lists.to_pylist()}
    probed_lists, offsets = flat(probes["lists"].combine_chunks())
    probe_to_query = parent_indices(offsets)
    is_nearest = np.arange(len(probed_lists)) == offsets[probe_to_query]
    step = max(1, _TILE_VALUES // (_TILE_ROWS * rotation.dimensions))
    # Scan each query's nearest list first to get a tight bound for pruning the remaining lists.
    for probe_mask in (is_nearest, ~is_nearest):
        for list_id, vectors in vectors_by_list.items():
            query_rows = probe_to_query[probe_mask & (probed_lists == list_id)]
            for start in range(0, len(vectors.ids), _TILE_ROWS):
                tile = vectors[start : start + _TILE_ROWS]
                for i in range(0, len(query_rows), step):
                    _scan_tile(
                        queries, query_rows[i : i + step], tile, rotation.shares, top_k
                    )
    return top_k.table(queries.ids)


def prune_candidate_pairs(
    queries: Vectors, bounds: np.ndarray, candidates: Vectors, quantiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may still reach the score bound."""
    # An inner product reaches the bound if the unit vectors' squared distance is at most this.
    max_dist = 2 - 2 * bounds[:, None] / queries.norms[:, None] / candidates.norms
    left = queries.blocks[0]
    right = candidates.blocks[0]
    partial_dist = (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )
    query_idx, candidate_idx = np.nonzero(
        partial_dist <= max_dist * quantiles[0] + _TOLERANCE
    )
    partial_dist = partial_dist[query_idx, candidate_idx]
    max_dist = max_dist[query_idx, candidate_idx]
    for left, right, quantile in zip(
        queries.blocks[1:], candidates.blocks[1:], quantiles[1:]
    ):
        diffs = left.take(query_idx, axis=0) - right.take(candidate_idx, axis=0)
        partial_dist += np.einsum("ij,ij->i", diffs, diffs)
        keep_idx = np.flatnonzero(partial_dist <= max_dist * quantile + _TOLERANCE)
        query_idx = query_idx[keep_idx]
        candidate_idx = candidate_idx[keep_idx]
        partial_dist = partial_dist[keep_idx]
        max_dist = max_dist[keep_idx]
    return query_idx, candidate_idx


def _scan_tile(
    queries: Vectors,
    query_rows: np.ndarray,
    tile: Vectors,
    quantiles: np.ndarray,
    top_k: TopKCandidates,
) -> None:
    query_idx, candidate_idx = prune_candidate_pairs(
        queries[query_rows], top_k.scores[query_rows, -1], tile, quantiles
    )
    is_not_self = queries.ids[query_rows[query_idx]] != tile.ids[candidate_idx]
    query_idx = query_rows[query_idx[is_not_self]]
    candidate_idx = candidate_idx[is_not_self]
    scores = inner_products(queries.originals[query_idx], tile.originals[candidate_idx])
    top_k.offer(query_idx, tile.ids[candidate_idx], scores)


def _beta_quantile(
    a: float, b: float, probability: float, steps: int = 20_000
) -> float:
    grid = (np.arange(steps) + 0.5) / steps
    log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return (
        np.searchsorted(cumulative_mass, probability * cumulative_mass[-1]) + 1
    ) / steps
