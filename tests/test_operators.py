"""Test the generic operators against NumPy and brute-force implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc

from pricetide.operators import distributions, joins, quantiles, ranking
from pricetide.operators.clustering import cluster_on_log_scale
from pricetide.operators.components import with_components
from pricetide.operators.frames import combine_single_row_frames, create_small_df
from pricetide.operators.least_squares import fit_effects, term
from pricetide.operators.pairwise import sum_pairwise_differences
from tests.brute_force import find_connected_components, min_within_cluster_sse
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def make_value_counts_df(spark, **groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return quantiles.value_counts(
        create_small_df(spark, rows, "name string, x double"), ["name"], "x"
    )


@pytest.mark.parametrize(
    ("rule", "method"),
    [(quantiles.linear_position, "linear"), (quantiles.midpoint_position, "hazen")],
)
def test_exact_quantiles_match_numpy(spark, rule, method):
    rng = np.random.default_rng(1)
    groups = {
        "signed": rng.normal(size=1_001),
        "crowded": 100 + rng.random(500) * 1e-6,
        "tied": rng.integers(-2, 3, 400),
        "extreme": [-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e300],
        "single": [7],
    }
    probabilities = {
        f"p{index}": p for index, p in enumerate([0, 0.25, 0.5, 0.75, 0.98, 1])
    }
    actual = quantiles.exact_quantiles(
        make_value_counts_df(spark, **groups), ["name"], probabilities, rule
    )
    expected = [
        (
            name,
            len(values),
            *np.quantile(values, list(probabilities.values()), method=method),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_box_plot_whiskers_end_at_last_value_within_fences(spark):
    counts_df = make_value_counts_df(
        spark,
        skewed=[1, 2, 3, 4, 5, 100],
        flat=[2, 2, 2],
        on_fence=[0.1, 0.1, 0.2, 0.3, 0.6],
    )
    assert_same_rows(
        collect_sorted_rows(distributions.compute_box_stats(counts_df, ["name"])),
        [
            ("skewed", 6, 2.25, 3.5, 4.75, 1, 5, 1),
            ("flat", 3, 2, 2, 2, 2, 2, 0),
            ("on_fence", 5, 0.1, 0.2, 0.3, 0.1, 0.6, 0),
        ],
    )


@pytest.mark.parametrize("bins", [None, 3])
@pytest.mark.parametrize(
    "values", [[1, 2, 3, 4, 5, 100], np.random.default_rng(2).lognormal(size=700)]
)
def test_histogram_matches_numpy(spark, values, bins):
    counts, edges = np.histogram(np.asarray(values, float), bins or "auto")
    actual = distributions.compute_histogram(
        make_value_counts_df(spark, only=values), bins
    )
    assert_same_rows(
        collect_sorted_rows(actual), zip(itertools.count(), edges, edges[1:], counts)
    )


def test_constant_values_produce_single_bin_and_empty_density(spark):
    counts_df = make_value_counts_df(spark, only=[4, 4])
    assert collect_sorted_rows(distributions.compute_histogram(counts_df)) == [
        (0, 4.0, 4.0, 2)
    ]
    assert collect_sorted_rows(distributions.density(counts_df)) == []


def test_density_matches_brute_force_gaussian_kde(spark):
    values = np.append(np.random.default_rng(3).normal(size=3_000).round(2), 5_000)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    densities = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    densities[densities < 1e-100] = 0
    actual = np.array(
        collect_sorted_rows(
            distributions.density(make_value_counts_df(spark, only=values))
        )
    )
    np.testing.assert_allclose(
        actual, np.column_stack([range(200), grid, densities]), rtol=1e-9
    )


def test_ranks_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = ranking.rank_all(spark.range(500), [desc("id")], "place")
    assert collect_sorted_rows(ranked_df) == [(500 - i, i) for i in range(499, -1, -1)]


def test_deduplicated_and_dropped_rows_reconcile_with_input(spark):
    rows = [
        (key, value % 4) for key in ("hot", None, "hot", "cold") for value in range(20)
    ]
    df = create_small_df(spark, rows, "key string, value int")
    deduped_rows = collect_sorted_rows(
        ranking.dedup_by_priority(df, ["key"], ["value"])
    )
    dropped_rows = collect_sorted_rows(
        ranking.get_dropped_duplicates(df, ["key"], ["value"])
    )
    assert deduped_rows == [("cold", 0), ("hot", 0), (None, 0)]
    assert Counter(deduped_rows + dropped_rows) == Counter(rows)


def test_as_of_join_never_matches_future_rows(spark):
    days = [date(2024, 1, day) for day in (1, 2, 3, 4)]
    schema = "key string, day date"
    df = create_small_df(spark, [("a", day) for day in days] + [("b", days[3])], schema)
    history_df = create_small_df(
        spark, [("a", days[1], 1), ("a", days[3], 2)], f"{schema}, rate int"
    )
    joined = collect_sorted_rows(joins.join_as_of(df, history_df, "key", "day", "rate"))
    assert [rate for _, _, rate in joined] == [None, 1, 1, 2, None]


@pytest.mark.parametrize(
    "mark", [joins.broadcast_table_if_small, joins.broadcast_if_small]
)
def test_broadcasts_only_within_size_threshold(spark, configure, mark):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_dfs = [
        spark.range(10).join(mark(spark.range(100), threshold), "id")
        for threshold in (10_000, 100)
    ]
    assert ["Broadcast" in get_physical_plan(df) for df in joined_dfs] == [True, False]


def test_combine_single_row_frames_fills_null_for_empty_input(spark):
    dfs = spark.range(1).toDF("present"), spark.range(0).toDF("missing")
    assert collect_sorted_rows(combine_single_row_frames(*dfs)) == [(0, None)]


@pytest.mark.parametrize("chunk_links", [5, 1_000_000])
def test_connected_components_handle_long_paths(spark, chunk_links):
    rng = random.Random(4)
    nodes = [f"n{i}" for i in range(700)]
    edges = [
        *itertools.pairwise(nodes[:300]),
        *[(nodes[300], leaf) for leaf in nodes[301:450]],
    ]
    edges += [tuple(rng.sample(nodes[450:], 2)) for _ in range(130)]
    components_df = with_components(
        create_small_df(spark, zip(nodes), "name string"),
        "name",
        create_small_df(spark, edges + edges[:9], "left string, right string"),
        chunk_links,
    )
    nodes_by_component = defaultdict(set)
    for name, component in collect_sorted_rows(components_df):
        nodes_by_component[component].add(name)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(nodes, edges)


def test_pairwise_differences_match_brute_force(spark):
    rng = random.Random(5)
    keys = itertools.product("abcdefghijkl", range(3), ["US", "DE", "us", "É"])
    values = {key: rng.random() for key in keys if rng.random() < 0.6}

    comparisons_by_pair = defaultdict(list)
    for (item, _), group in itertools.groupby(sorted(values), key=lambda key: key[:2]):
        members = list(group)
        for a, b in itertools.combinations(members, 2):
            comparisons_by_pair[a[2], b[2]].append(
                (item, values[a] - values[b], 1 / len(members))
            )
    expected = []
    for pair, comparisons in comparisons_by_pair.items():
        items, differences, weights = zip(*comparisons)
        sums = sum(differences), sum(weights), np.dot(differences, weights)
        expected.append((*pair, len(items), len(set(items)), *sums))

    rows = [(*key, value) for key, value in values.items()]
    df = create_small_df(
        spark, rows, "item string, occasion int, member string, value double"
    )
    assert_same_rows(collect_sorted_rows(sum_pairwise_differences(df)), expected)


@pytest.mark.parametrize("block_size", [1, 64])
def test_fitted_values_match_numpy_for_rank_deficient_design(spark, block_size):
    rows = [
        ("a", "x", 1.0, 5),
        ("a", "y", 2.0, 1),
        ("b", "x", 4.0, 900),
        ("b", "y", 3.0, 2),
    ]
    rows += [("c", "z", 7.0, 1)]
    equations_df = create_small_df(
        spark, rows, "one string, two string, target double, weight int"
    )
    terms = array(term(col("one")), term(col("two")))
    effects = dict(
        collect_sorted_rows(
            fit_effects(equations_df.withColumn("terms", terms), block_size)
        )
    )

    design = np.array([[name in row[:2] for name in effects] for row in rows], float)
    sqrt_weights = np.sqrt([row[3] for row in rows])
    target = np.array([row[2] for row in rows])
    coefficients = np.linalg.lstsq(
        design * sqrt_weights[:, None], target * sqrt_weights
    )[0]
    np.testing.assert_allclose(design @ list(effects.values()), design @ coefficients)


def test_fit_effects_converges_when_unknowns_far_exceed_block_size(spark):
    rng = random.Random(3)
    true_effects = {f"{factor}{i}": rng.gauss() for factor in "ab" for i in range(600)}
    pairs = [(f"a{rng.randrange(600)}", f"b{rng.randrange(600)}") for _ in range(6_000)]
    rows = [
        (a, b, true_effects[a] + true_effects[b], rng.randint(1, 50)) for a, b in pairs
    ]
    equations_df = create_small_df(
        spark, rows, "one string, two string, target double, weight int"
    )
    terms = array(term(col("one")), term(col("two")))
    effects = dict(
        collect_sorted_rows(fit_effects(equations_df.withColumn("terms", terms)))
    )
    assert max(abs(effects[a] + effects[b] - target) for a, b, target, _ in rows) < 1e-9


def test_histogram_handles_extreme_range_without_overflow(spark):
    histogram_df = distributions.compute_histogram(
        make_value_counts_df(spark, only=[-1e308, 0, 0, 0, 1e308]), 2
    )
    assert collect_sorted_rows(histogram_df) == [
        (0, -1e308, 0.0, 1),
        (1, 0.0, 1e308, 4),
    ]


def test_clustering_minimizes_within_cluster_sse(spark):
    rng = np.random.default_rng(6)
    groups = {
        "few": [3, 3, 9],
        "tight": [10, 10.0001, 10.0004, 500],
        "wide": rng.lognormal(3, 1, 60).round(),
        "many": rng.lognormal(3, 1, 3_000),
    }
    ranges = collect_sorted_rows(
        cluster_on_log_scale(make_value_counts_df(spark, **groups), "name", 3)
    )
    for name, values in groups.items():
        values = np.array(values)
        bounds = [
            (low, high) for group_name, _, low, high, _ in ranges if group_name == name
        ]
        clusters = [values[(values >= low) & (values <= high)] for low, high in bounds]
        assert len(clusters) == min(3, len(set(values))) and sum(
            map(len, clusters)
        ) == len(values)
        sse = sum(np.log(cluster).var() * len(cluster) for cluster in clusters)
        assert sse == pytest.approx(min_within_cluster_sse(np.log(values)), rel=1e-3)
