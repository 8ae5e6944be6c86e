"""Tests for streaming job crash recovery and batch replay."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricetide.models.loading import load_observations
from pricetide.models.staging import DetailLevel
from pricetide.sources import inputs
from pricetide.sources.warehouse import Warehouse
from pricetide.sql_forms import load_sql_form
from pricetide.streaming import jobs, state
from pricetide.streaming.inbox import run_available_now, read_updates
from tests.support import (
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    make_update_row,
    make_updates_df,
)


class CrashingWarehouse(Warehouse):
    """Warehouse that raises after the given write method, before Spark commits the batch."""

    def __init__(self, warehouse: Warehouse, method_name: str):
        super().__init__(warehouse.spark, warehouse.root)
        original_method = getattr(self, method_name)

        def write_then_crash(*args):
            original_method(*args)
            raise InterruptedError(method_name)

        setattr(self, method_name, write_then_crash)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.mark.parametrize(
    ("name", "table", "write"),
    [
        ("land_updates", jobs.LANDED_UPDATES, "append"),
        ("price_trend", jobs.PRICE_TREND, "append"),
        ("price_trend", jobs.PRICE_TREND, "commit"),
        ("current_prices", jobs.CURRENT_PRICES, "append"),
        ("current_prices", jobs.CURRENT_PRICES, "commit"),
        ("price_drop_alerts", jobs.PRICE_DROP_ALERTS, "append"),
        ("feed_health", jobs.FEED_HEALTH, "append"),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, warehouse, inbox, awkward_data, name, table, write
):
    job = getattr(jobs, name)
    if name == "price_trend":
        job = partial(job, rates=inputs.fx_rates(spark, awkward_data))
    if name == "price_drop_alerts":
        observations_df = load_observations(spark, awkward_data, DetailLevel.PRICES)
        jobs.publish_baselines(warehouse, observations_df, bucket_rows=10)
    updates_df = inputs.price_updates(spark, awkward_data)

    updates_df.limit(600).write.parquet(inbox)
    run_available_now(job(read_updates(spark, inbox), warehouse))
    updates_df.offset(600).write.parquet(inbox, mode="append")
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_available_now(
            job(read_updates(spark, inbox), CrashingWarehouse(warehouse, write))
        )
    restarted = Warehouse(spark, warehouse.root)
    run_available_now(job(read_updates(spark, inbox), restarted))

    columns = run_sql(load_sql_form(f"stream_{name}"), awkward_data).column_names
    is_keyed = table == jobs.CURRENT_PRICES
    result_df = (
        jobs.current_price_table(restarted).read()
        if is_keyed
        else restarted.read(table)
    )
    assert_matches_sql(result_df.select(columns), f"stream_{name}", awkward_data)


def test_batch_replay_recovers_rows_after_partial_write(
    spark, warehouse, inbox, monkeypatch
):
    def append_partial_then_crash(name, rows):
        Warehouse.append(warehouse, name, rows.filter("sku = 'B'"))
        raise InterruptedError

    make_updates_df(spark, make_update_row(1, sku="A")).write.parquet(inbox)
    run_available_now(jobs.current_prices(read_updates(spark, inbox), warehouse))
    second_batch_df = make_updates_df(
        spark, make_update_row(2, sku="B"), make_update_row(3, sku="C")
    )
    second_batch_df.write.parquet(inbox, mode="append")
    monkeypatch.setattr(warehouse, "append", append_partial_then_crash)
    with pytest.raises(StreamingQueryException):
        run_available_now(jobs.current_prices(read_updates(spark, inbox), warehouse))

    run_available_now(
        jobs.current_prices(
            read_updates(spark, inbox), Warehouse(spark, warehouse.root)
        )
    )
    assert collect_sorted_rows(jobs.current_price_table(warehouse).read(), "sku") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_small_batch_across_all_markets_writes_only_updated_rows(
    spark, warehouse, inbox
):
    def ingest_batch(first_id, n_skus, price):
        rows = [
            make_update_row(
                first_id + n,
                country_code=f"{n % 40}",
                sku=f"{n // 40}",
                price_local=price,
            )
            for n in range(40 * n_skus)
        ]
        make_updates_df(spark, *rows).write.parquet(inbox, mode="append")
        run_available_now(jobs.current_prices(read_updates(spark, inbox), warehouse))
        return list_data_files(warehouse, jobs.CURRENT_PRICES)

    files_before = ingest_batch(0, 500, "100")
    files_after = ingest_batch(10**6, 1, "90")
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 40
    )
    price_counts_df = (
        jobs.current_price_table(warehouse).read().groupBy("price_local").count()
    )
    assert collect_sorted_rows(price_counts_df) == [(90, 40), (100, 19_960)]


def test_live_table_deletes_versions_beyond_retention_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(state, "KEPT_VERSIONS", 2)
    table = state.LiveTable(warehouse, "live.counter")
    for batch_id in range(4):
        total_df = table.add(spark.range(1, 2), [], batch_id)
    assert collect_sorted_rows(total_df) == [(4,)]
    assert len(warehouse.superseded("live.counter")) == 1
