"""Test the physical plan properties that keep queries fast on large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, when

from pricetide.models import publishing
from pricetide.models.loading import build_marts
from pricetide.operators.components import build_shared_key_edges
from pricetide.registry import discover_queries
from tests.support import capture_executed_plans, get_physical_plan

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("price_report", 2),
        ("price_trend", 2),
        ("price_changes", 2),
        ("price_spikes", 2),
        ("discount_episodes", 2),
        ("filled_weekly_prices", 2),
        ("cross_market_spread", 2),
        ("size_availability", 1),
        ("coerce_numeric", 0),
    ],
)
def test_query_scans_feed_once_with_expected_shuffle_count(
    spark, small_data, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert plan.count("raw_prices.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_price_trend_prunes_product_name_column(spark, small_data):
    assert "product_name" not in get_physical_plan(
        QUERIES["price_trend"](spark, small_data)
    )


def test_fact_write_avoids_range_partition_sampling(spark, small_data):
    with capture_executed_plans(spark) as plans:
        QUERIES["fct_daily_prices"](spark, small_data)
    assert len(plans) == 1 and "rangepartitioning" not in plans[0]


def test_latest_snapshot_avoids_window_over_product_history(spark, small_data):
    with capture_executed_plans(spark) as plans:
        QUERIES["filtered_latest_snapshot"](spark, small_data).collect()
    leading_window_keys = re.findall(r"windowspecdefinition\((\w+)", "".join(plans))
    assert set(leading_window_keys) == {"snapshot_date"}


def test_market_pair_gaps_avoids_python_udfs(spark, small_data):
    plan = get_physical_plan(QUERIES["market_pair_gaps"](spark, small_data))
    assert "Arrow" not in plan and plan.count("Exchange hashpartitioning") == 3


def test_sku_lookup_uses_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(QUERIES["lookup_sku"](spark, small_data))
    assert re.search(r"PushedFilters: .*EqualTo\(sku,", plan)


def test_report_filters_use_partition_pruning_and_predicate_pushdown(
    spark, awkward_data
):
    report_df = publishing.read_report(build_marts(spark, awkward_data))
    plan = get_physical_plan(
        report_df.filter("date_day = '2024-01-08' AND gender = 'KIDS'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-01-08", plan)
    assert "EqualTo(gender,KIDS)" in plan


def test_aqe_splits_skewed_partition_in_aggregate_self_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    row_id = col("id")
    skewed_df = spark.range(60_000).withColumn(
        "name", when(row_id % 3 == 0, 0).otherwise(row_id)
    )
    edges_df = build_shared_key_edges(skewed_df, "id", ["name"])
    assert len(edges_df.collect()) == 19_999
    assert "skew=true" in get_physical_plan(edges_df)
