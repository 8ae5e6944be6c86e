import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import neighbours, queries
from pricetide.llm.dimension_scan import Rotation, prune_candidate_pairs
from pricetide.operators.frames import create_small_df
from pricetide.sources.scratch import checkpoint
from tests.llm.corpora import read_column_by_key
from tests.support import collect_sorted_rows


def inner_product(left, right):
    return reduce(lambda acc, pair: acc + pair[0] * pair[1], zip(left, right), 0.0)


def brute_force_neighbours(vectors, query_stride, k):
    for query_id in (
        vec_id for vec_id in sorted(vectors) if vec_id % query_stride == 0
    ):
        candidates = [
            (-inner_product(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def recall(actual, expected):
    actual, expected = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def search(spark, rows, query_stride, k, probes=None, **index_options):
    embeddings = create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    vectors = checkpoint(
        neighbours.filter_valid_vectors(embeddings, "vec_id", "embedding")
    )
    index = neighbours.build_index(vectors, **index_options)
    query_vectors = vectors.filter(vectors.id % query_stride == 0)
    probes = probes or neighbours.probes_for_recall(index, query_vectors, k)
    return (
        collect_sorted_rows(
            neighbours.search(index, query_vectors, k, probes, block_queries=16)
        ),
        index,
        probes,
    )


def test_neighbours_query_meets_recall_target_with_exact_scores(spark, medium_data):
    expected = list(
        brute_force_neighbours(
            read_column_by_key(medium_data, "embeddings", "embedding"), 20, 20
        )
    )
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, medium_data))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 40))
    points = centroids[rng.integers(30, size=1_500)] + rng.normal(size=(1_500, 40)) / 4
    vectors = dict(enumerate((points * rng.uniform(0.5, 2, (1_500, 1))).tolist()))
    actual, index, probes = search(spark, vectors.items(), 30, 10, cell_values=8_000)
    assert recall(actual, list(brute_force_neighbours(vectors, 30, 10))) >= 0.95
    assert probes <= len(index.centroids) / 5


def test_duplicate_vectors_are_split_across_cells_and_ties_break_by_lowest_id(spark):
    points = np.random.default_rng(1).normal(size=(600, 8))
    points[::2] = points[0]
    vectors = dict(enumerate(points.tolist()))
    actual, index, _ = search(
        spark, vectors.items(), 15, 5, 99, cell_values=400, significance=1e-9
    )
    assert actual == list(brute_force_neighbours(vectors, 15, 5))
    assert max(len(ids) // 8 for (ids,) in collect_sorted_rows(index.lists, "ids")) < 80


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 2.0], 3: [-1.0, -1e30], 4: [3.0], -10: [1e-30, 0.0, 5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        *zip(range(10, 70, 10), invalid_vectors),
        (None, [1.0]),
        (4, [3.0]),
        (4, [2.0]),
    ]
    assert search(spark, rows, 10, 20, probes=1)[0] == list(
        brute_force_neighbours(valid_vectors, 10, 20)
    )


@pytest.mark.parametrize("significance", [0.001, 0.05])
def test_early_pruning_drops_distant_candidates_and_rarely_those_at_the_bound(
    significance,
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4_001, 64))
    points[:, 0] = 0
    points *= 0.6 / np.linalg.norm(points, axis=1, keepdims=True)
    points[:, 0], points[0] = 0.8, np.eye(64)[0]
    rotation = Rotation.random(64, 16, significance)
    vectors = rotation.apply(
        pa.table({"id": np.arange(len(points)), "vector": points.tolist()})
    )

    def compute_pass_rate(bound, n_blocks):
        shares = rotation.shares[:n_blocks]
        return (
            len(
                prune_candidate_pairs(
                    vectors[:1], np.array([bound]), vectors[1:], shares
                )[0]
            )
            / 4_000
        )

    assert compute_pass_rate(0.8, 4) >= 1 - 4 * significance
    assert compute_pass_rate(0.95, 2) < 0.01
