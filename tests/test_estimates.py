"""Test sketch- and sample-based estimates against exact counts."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from pricetide.analytics import estimates, queries
from pricetide.sources.inputs import raw_prices
from tests.support import collect_sorted_rows, collect_sql_rows

on_both_tables = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward"], indirect=True
)


@on_both_tables
def test_assortment_sizes_are_within_three_percent(spark, data_dir):
    expected = collect_sql_rows(
        """SELECT
            ['country_month', 'country', 'month', 'total'][grouping(country_code, month) + 1],
            country_code, month, count(*), count(DISTINCT sku)
        FROM (
            SELECT *, date_trunc('month', snapshot_date)::DATE AS month FROM ${clean_observations}
        )
        WHERE country_code IS NOT NULL AND month IS NOT NULL AND sku IS NOT NULL
        GROUP BY CUBE (country_code, month)""",
        data_dir,
    )
    actual = collect_sorted_rows(queries.approx_assortment_sizes(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert all(
        abs(approx[4] - exact[4]) <= 0.03 * exact[4] + 1
        for approx, exact in zip(actual, expected)
    )


def assert_frequent_labels(actual, labels):
    counts, total = Counter(labels), len(labels)
    assert {label for label, count in counts.items() if count >= total / 1_000} <= {
        label for label, _, _ in actual
    }
    for label, estimate, total_rows in actual:
        assert total_rows == total and counts[label] >= total / 2_000
        assert abs(estimate - counts[label]) <= total / 2_000


@on_both_tables
def test_finds_frequent_subcategories(spark, data_dir):
    labels = [
        label
        for (label,) in collect_sorted_rows(raw_prices(spark, data_dir), "subcategory")
    ]
    actual = collect_sorted_rows(queries.approx_frequent_subcategories(spark, data_dir))
    assert_frequent_labels(actual, [label for label in labels if label is not None])


def test_finds_frequent_labels_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    label = when(row_id % 10 == 0, floor(sqrt(row_id / 10))).otherwise(-row_id)
    labels = spark.range(300_000).select(label.cast("string").alias("label"))
    actual = collect_sorted_rows(estimates.approx_frequent_labels(labels, "label"))
    assert len(actual) > 20
    assert_frequent_labels(actual, [label for (label,) in collect_sorted_rows(labels)])


@on_both_tables
def test_market_overlap_covers_every_pair(spark, data_dir):
    assortments = collect_sql_rows(
        """SELECT country_code, list(DISTINCT sku) FROM ${clean_observations}
        WHERE country_code IS NOT NULL AND sku IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    expected = [
        (
            country_a,
            country_b,
            pytest.approx(
                len({*skus_a} & {*skus_b}) / len({*skus_a, *skus_b}), abs=0.03
            ),
        )
        for (country_a, skus_a), (country_b, skus_b) in itertools.combinations(
            assortments, 2
        )
    ]
    assert (
        collect_sorted_rows(queries.approx_market_overlap(spark, data_dir)) == expected
    )


def test_sketches_stay_accurate_in_estimation_mode(spark):
    def make_market_df(country, start, end):
        return spark.range(start, end).select(
            lit(country).alias("country_code"),
            col("id").cast("string").alias("sku"),
            lit("2024-01-01").cast("date").alias("snapshot_date"),
        )

    observations = (
        make_market_df("A", 0, 150_000)
        .union(make_market_df("B", 50_000, 200_000))
        .union(make_market_df("C", 0, 20))
    )
    similarities = [
        jaccard
        for _, _, jaccard in collect_sorted_rows(
            estimates.approx_market_overlap(observations)
        )
    ]
    assert similarities == pytest.approx([0.5, 0, 0], abs=0.03)
    sizes = estimates.approx_assortment_sizes(
        estimates.assortment_sketches(observations)
    )
    assert sizes.filter("grain = 'total'").first().approx_skus == pytest.approx(
        200_000, rel=0.03
    )
