"""Test on small inputs that the large-feed code paths return the same rows with less data movement."""

import re
from hashlib import md5

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from pricetide.dashboard.page import page_items, serve_dashboard
from pricetide.models import loading, marts, publishing, staging
from pricetide.models.publishing import DIM_GEOGRAPHY, DIM_PRODUCT, FACT
from pricetide.models.staging import DetailLevel, PartitionStrategy
from pricetide.operators import ranking
from pricetide.plans import resume
from pricetide.registry import discover_queries
from pricetide.sources import inputs, scans
from pricetide.sources import warehouse as storage
from tests.support import (
    list_data_files,
    capture_executed_plans,
    make_feed_df,
    make_feed_row,
    get_physical_plan,
    make_rates_df,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    monkeypatch.setattr(staging, "SMALL_FEED_BYTES", -1)
    monkeypatch.setattr(ranking, "TASK_ROWS", 60)
    monkeypatch.setattr(storage, "MIN_FILE_ROWS", 1)
    monkeypatch.setattr(storage, "UNPACKING_FACTOR", 2**40)


@pytest.fixture
def feed(spark):
    """Build a feed with ties across date formats, null dates and two hot SKUs (one null)."""
    days = ("2024-01-08", "2024-1-8", " 2024-01-08", "2024-01-15", None)
    rows = [
        make_feed_row(sku=f"S{i}", snapshot_date=day) for i in range(16) for day in days
    ]
    hot_key_rows = [
        make_feed_row(sku=sku, price_local=str(price))
        for sku in ("G", None)
        for price in range(40)
    ]
    return make_feed_df(spark, *rows, *hot_key_rows)


def find_write_plans(plans, table):
    table_dir = table.replace(".", "/")
    return [
        plan for plan in plans if re.search(rf"RelationCommand \S*{table_dir}/", plan)
    ]


def assert_clustered(warehouse):
    keys_by_partition = {}
    for file in list_data_files(warehouse, FACT):
        keys = pq.ParquetFile(file).read()["product_key"].to_pylist()
        keys_by_partition.setdefault(file.parent.name, []).append(keys)
    assert max(map(len, keys_by_partition.values())) > 1
    assert all(
        sum(sorted(file_keys), []) == sorted(sum(file_keys, []))
        for file_keys in keys_by_partition.values()
    )


@pytest.mark.parametrize("grouping", PartitionStrategy)
def test_dedup_is_consistent_across_partition_strategies(feed, grouping):
    expected = staging.deduplicate(
        staging.clean_observations(feed), DetailLevel.FULL.value
    )
    actual = staging.dedup_observations(feed, grouping=grouping)
    assert (actual.dtypes, collect_sorted_rows(actual)) == (
        expected.dtypes,
        collect_sorted_rows(expected),
    )


def test_plan_partitions_scales_with_row_count_and_detects_hot_keys(feed):
    num_partitions, hot_keys = ranking.plan_partitions(feed, "sku")
    assert (num_partitions, set(hot_keys)) == (3, {"G", None})


def test_large_table_is_read_in_small_splits_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "numbers.parquet")
    original_conf = spark.conf.getAll
    pq.write_table(spark.range(20_000).toArrow(), path, row_group_size=2_000)
    monkeypatch.setattr(scans, "SPLIT_BYTES", 4_000)
    df = scans.read_in_small_splits(spark, lambda reader: reader.parquet(path))
    assert (
        collect_sorted_rows(df.groupBy(spark_partition_id()).count(), "count")
        == [(2_000,)] * 10
    )
    assert spark.conf.getAll == original_conf


def test_fact_write_reuses_staging_partitioning(spark, warehouse, feed):
    rates_df = make_rates_df(spark)
    with capture_executed_plans(spark) as plans:
        fact_df = publishing.publish_fact(warehouse, feed, rates_df)
    (write_plan,) = find_write_plans(plans, FACT)
    assert "Exchange" not in write_plan
    assert collect_sorted_rows(fact_df) == collect_sorted_rows(
        marts.fct_daily_prices(staging.stage_prices(feed, rates_df))
    )
    assert_clustered(warehouse)


def test_write_parallelism_scales_with_unclustered_input_size(
    spark, warehouse, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    day = when(col("id") % 10 > 0, 1).alias("day")
    df = spark.range(1_000).select(day, F.md5(col("id").cast("string")).alias("key"))
    published_df = warehouse.publish(
        "mart.keys", df, storage.TableLayout("day", ["key"], range_bytes=4_800)
    )
    assert collect_sorted_rows(published_df) == collect_sorted_rows(df)
    assert (
        max(
            pq.read_metadata(f).num_rows
            for f in list_data_files(warehouse, "mart.keys")
        )
        < 150
    )


def test_observation_ids_are_shuffled_only_for_non_canonical_dates(feed):
    _, before_shuffle = get_physical_plan(staging.dedup_observations(feed)).split(
        "Exchange"
    )
    assert "observation_id" not in before_shuffle


def test_resumed_refresh_does_not_restage_feed(spark, warehouse, feed, awkward_data):
    def inject_failure(task):
        if task == "dim_geography":
            raise InterruptedError(task)

    payloads_df = inputs.fx_payloads(spark, awkward_data)
    with pytest.raises(InterruptedError):
        resume.resume_refresh(warehouse, feed, payloads_df, "run", inject_failure)
    with capture_executed_plans(spark) as plans:
        resume.resume_refresh(warehouse, feed, payloads_df, "run")
    assert not any("row_number" in plan for plan in plans if "RelationCommand" in plan)
    assert warehouse.read(FACT).count() == staging.dedup_observations(feed).count()


def test_dashboard_page_reads_fact_table_once(spark, warehouse, feed):
    with publishing.staged_for_marts(
        feed, make_rates_df(spark), DetailLevel.PRODUCTS
    ) as staged_df:
        publishing.publish_star(warehouse, staged_df)
    with capture_executed_plans(spark) as plans:
        page_items(serve_dashboard(warehouse)).collect()
    assert sum("fct_daily_prices" in plan for plan in plans) == 1


def test_star_join_uses_shuffled_hash_join_for_products(spark, feed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    staged_df = staging.stage_prices(feed, make_rates_df(spark))
    star_tables = (
        marts.fct_daily_prices(staged_df),
        marts.dim_product(staged_df),
        marts.dim_geography(staged_df),
    )
    report_df = marts.star_join(*star_tables)
    assert "ShuffledHashJoin [product_key" in get_physical_plan(report_df)
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        marts.price_report(staged_df)
    )


@pytest.mark.parametrize("detail", [DetailLevel.NAMES, DetailLevel.PRODUCTS])
def test_product_level_loads_colocate_rows_by_sku(
    spark, feed, tmp_path, configure, detail
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    feed.write.parquet(str(tmp_path / "raw_prices.parquet"))
    observations_df = loading.load_observations(spark, str(tmp_path), detail)
    sku_partitions = set(
        collect_sorted_rows(observations_df.select("sku", spark_partition_id()))
    )
    assert (
        len(sku_partitions) == 18
        and len({partition_id for _, partition_id in sku_partitions}) > 1
    )


@pytest.fixture
def folder(spark, feed, tmp_path):
    feed.write.parquet(str(tmp_path / "raw_prices.parquet"))
    make_rates_df(spark, EUR=1.25).write.parquet(str(tmp_path / "fx_rates.parquet"))
    return str(tmp_path)


def test_build_marts_writes_fact_table_without_shuffle(spark, folder):
    with capture_executed_plans(spark) as plans:
        assert_clustered(loading.build_marts(spark, folder))
    (write_plan,) = find_write_plans(plans, FACT)
    assert "Exchange" not in write_plan


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_summary",
        "product_attribute_conflicts",
        "top_families",
        "facet_filter",
        "latest_snapshot",
    ],
)
def test_product_queries_partition_staging_by_product(spark, folder, name):
    with capture_executed_plans(spark) as plans:
        discover_queries()[name](spark, folder).collect()
    assert re.search(
        r"Exchange \w+\((direct_shuffle_partition_id\()?_group", "".join(plans)
    )


def test_dashboard_summary_prunes_unused_amount_columns(spark, folder, configure):
    configure("spark.sql.adaptive.enabled", False)
    with capture_executed_plans(spark) as plans:
        summary_df = discover_queries()["dashboard_summary"](spark, folder)
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[([^\]]*)\].*fct_daily_prices", "\n".join(plans)
    )
    amount_columns = set(re.findall(r"\w*(?:price|discount)\w*", scanned_columns))
    assert amount_columns == {"effective_price_usd", "discount_amount_usd"}
    assert len(find_write_plans(plans, "dashboard")) == 7
    assert collect_sorted_rows(summary_df, "total_records", "avg_price_usd") == [
        (50, 96.0)
    ]


@pytest.fixture
def catalogue(spark, tmp_path, monkeypatch):
    """Write input tables with no hot SKUs and return their directory.

    A was renamed and shares its old name with B, C has a null name, and D is missing from the
    latest snapshot.
    """
    monkeypatch.setattr(ranking, "LEAST_TASK_ROWS", 2)
    latest_snapshot = {"snapshot_date": "2024-01-08"}
    make_feed_df(
        spark,
        make_feed_row(sku="A", product_name="Racer", gender_segment="WOMEN"),
        make_feed_row(sku="A", product_name="Runner", **latest_snapshot),
        make_feed_row(
            sku="A", product_name="Walker", record_source="archive", **latest_snapshot
        ),
        make_feed_row(
            sku="B", product_name="racer", price_local="120", **latest_snapshot
        ),
        make_feed_row(sku="C", product_name=None, price_local="90", **latest_snapshot),
        make_feed_row(sku="D", product_name="Walker", price_local="80"),
        make_feed_row(sku=None, product_name="Racer", **latest_snapshot),
    ).write.parquet(str(tmp_path / "raw_prices.parquet"))
    make_rates_df(spark, EUR=1.25).write.parquet(str(tmp_path / "fx_rates.parquet"))
    return str(tmp_path)


def test_attribute_conflicts_reuse_staging_partitioning(spark, catalogue):
    conflicts_df = discover_queries()["product_attribute_conflicts"](spark, catalogue)
    assert get_physical_plan(conflicts_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(conflicts_df) == [("A", 2, 1, 1, 2, True)]


def test_top_families_stages_feed_once(spark, catalogue):
    with capture_executed_plans(spark) as plans:
        ranked = collect_sorted_rows(
            discover_queries()["top_families"](spark, catalogue)
        )
    assert sum("record_source" in plan for plan in plans) == 1
    assert ranked == [
        (1, "A", 2, "B", "racer", 120.0),
        (2, "C", 1, "C", None, 90.0),
        (3, "D", 1, "D", "Walker", 80.0),
    ]


def test_facet_filter_adds_no_shuffle_or_sort_after_staging(spark, catalogue):
    filtered_df = discover_queries()["facet_filter"](spark, catalogue)
    plan = get_physical_plan(filtered_df)
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert (
        collect_sorted_rows(filtered_df, "sku", "product_name", "gender")
        == [("A", "Runner", "WOMEN")] * 2
    )


def test_latest_snapshot_materializes_products_after_one_shuffle(
    spark, catalogue, configure
):
    configure("spark.sql.adaptive.enabled", False)
    with capture_executed_plans(spark) as plans:
        snapshot_df = discover_queries()["latest_snapshot"](spark, catalogue)
    (staging_plan,) = [plan for plan in plans if "record_source" in plan]
    assert (
        staging_plan.count("Exchange hashpartitioning"),
        staging_plan.count("Sort ["),
    ) == (1, 1)
    assert "RelationCommand" in staging_plan
    expected = [("A", "Runner"), ("B", "racer"), ("C", None), (None, "Racer")]
    assert collect_sorted_rows(snapshot_df, "sku", "product_name") == expected
