"""Structured Streaming jobs. Each takes the update stream and returns an unstarted writer."""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lit,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pricetide.analytics.history import SERIES_KEY, latest_prices
from pricetide.functions.calendar import utc_day, utc_hour
from pricetide.functions.labels import normalize_currency
from pricetide.functions.prices import effective_price
from pricetide.models import staging
from pricetide.models.rates import join_fx_rates, usd_rate
from pricetide.models.staging import PRICE_CAP
from pricetide.operators.frames import all_not_null
from pricetide.operators.joins import broadcast_if_small
from pricetide.operators.ranking import dedup_by_priority
from pricetide.plans.incremental import quarantine_updates
from pricetide.schemas import FEED_COLUMNS, LISTING_KEY, OBSERVATION_KEY
from pricetide.session import run_concurrently
from pricetide.sources.scratch import checkpoint, materialized
from pricetide.sources.warehouse import TableLayout, Warehouse
from pricetide.streaming.state import AppendOnlyTable, KeyedTable, LiveTable

LANDED_UPDATES = "raw.price_updates"
PRICE_TREND = "live.price_trend"
CURRENT_PRICES = "state.current_prices"
BASELINES = "live.price_baselines"
PRICE_DROP_ALERTS = "live.price_drop_alerts"
FEED_HEALTH = "live.feed_health"

ALERT_RATIO = Decimal("0.8")
STALE_AFTER_DAYS = 7

_RANK_COLUMNS = ("record_source", *staging.UPDATE_COLUMNS)


def land_updates(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append every message to the raw table exactly once, unchanged.

    Redelivered messages keep their delivery time, so deduplication scans only that day's partition.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_date = utc_day("delivered_at").alias("delivery_date")
        messages = batch_df.select(
            *staging.UPDATE_COLUMNS, delivery_date, *FEED_COLUMNS
        )
        warehouse.create_if_missing(
            LANDED_UPDATES, messages.schema, TableLayout("delivery_date")
        )
        warehouse.append_new(LANDED_UPDATES, messages, "update_id")

    return _build_batch_writer(updates, warehouse, LANDED_UPDATES, append_batch)


def price_trend(
    updates: DataFrame,
    warehouse: Warehouse,
    rates: DataFrame,
    price_cap: int | None = PRICE_CAP,
) -> DataStreamWriter:
    """Incrementally maintain the average USD price per snapshot date.

    A higher-priority update retracts the contribution of the row it supersedes. Sums are decimals
    in local currency, so retractions are exact. Only the keys in the batch are re-ranked.
    """
    journal = AppendOnlyTable(warehouse, "state.trend_candidates", "snapshot_date")
    totals = LiveTable(warehouse, "state.trend_totals")
    trend = LiveTable(warehouse, PRICE_TREND)

    def update_trend(batch_df: DataFrame, batch_id: int) -> None:
        cleaned = staging.clean_updates(batch_df, price_cap).filter(
            all_not_null("snapshot_date")
        )
        price = effective_price().alias("price")
        candidates = cleaned.select(*OBSERVATION_KEY, *_RANK_COLUMNS, "currency", price)
        with materialized(_deduplicate_updates(candidates)) as incoming:
            before = _deduplicate_updates(
                journal.earlier(incoming, OBSERVATION_KEY, batch_id)
            )
            after = _deduplicate_updates(before.unionByName(incoming))
            deltas = _aggregate_local_totals(after, sign=1).unionByName(
                _aggregate_local_totals(before, sign=-1)
            )
            updated_totals, *_ = run_concurrently(
                warehouse.spark,
                [
                    lambda: totals.add(deltas, ["snapshot_date", "currency"], batch_id),
                    lambda: journal.record(incoming, batch_id),
                    lambda: quarantine_updates(warehouse, batch_df),
                ],
            )
        trend.replace(_compute_usd_trend(updated_totals, rates), batch_id)

    return _build_batch_writer(updates, warehouse, PRICE_TREND, update_trend)


def current_price_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of latest observations per listing. Late data never replaces newer rows."""
    order = [desc("snapshot_date"), staging.update_rank().desc()]
    return KeyedTable(warehouse, CURRENT_PRICES, LISTING_KEY, order)


def current_prices(
    updates: DataFrame, warehouse: Warehouse, price_cap: int | None = PRICE_CAP
) -> DataStreamWriter:
    """Upsert each batch into ``current_price_table``."""
    table = current_price_table(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = (
            staging.clean_updates(batch_df, price_cap)
            .filter(all_not_null(*OBSERVATION_KEY))
            .select(
                *LISTING_KEY,
                "snapshot_date",
                *_RANK_COLUMNS,
                "currency",
                "price_local",
                "sale_price_local",
                effective_price().alias("effective_price_local"),
            )
        )
        table.upsert(incoming, batch_id)

    return _build_batch_writer(updates, warehouse, CURRENT_PRICES, upsert_batch)


def publish_baselines(
    warehouse: Warehouse, observations: DataFrame, bucket_rows: int = 500_000
) -> None:
    """Publish the latest price of each series as the baseline for price drop alerts.

    Listings are hash-partitioned into buckets of about ``bucket_rows`` rows, so a batch reads only
    the buckets that contain its listings.
    """
    renames = {
        "snapshot_date": "baseline_date",
        "effective_price_local": "baseline_price",
    }
    baselines = checkpoint(latest_prices(observations).withColumnsRenamed(renames))
    layout = TableLayout(
        "bucket", buckets=max(1, math.ceil(baselines.count() / bucket_rows))
    )
    warehouse.publish(BASELINES, baselines.select("*", _bucket_column(layout)), layout)


def price_drop_alerts(
    updates: DataFrame,
    warehouse: Warehouse,
    price_cap: int | None = PRICE_CAP,
    ratio: Decimal = ALERT_RATIO,
) -> DataStreamWriter:
    """Append one alert per message whose price is at most ``ratio`` times the series baseline."""

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        price = col("new_price")
        new_prices = staging.clean_updates(batch_df, price_cap).select(
            "update_id",
            *LISTING_KEY,
            normalize_currency("currency").alias("currency_code"),
            "snapshot_date",
            effective_price().alias("new_price"),
        )
        # Broadcast the batch when it is small enough, to avoid shuffling the baselines.
        bucket = _bucket_column(warehouse.current(BASELINES).layout)
        bucketed_prices = broadcast_if_small(new_prices.select("*", bucket))
        drops = (
            warehouse.read_touched(BASELINES, bucketed_prices)
            .join(bucketed_prices, list(SERIES_KEY))
            .filter(col("snapshot_date") > col("baseline_date"))
            .filter((price > 0) & (price <= col("baseline_price") * lit(ratio)))
            .select(*new_prices.columns, "baseline_date", "baseline_price")
        )
        warehouse.create_if_missing(
            PRICE_DROP_ALERTS, drops.schema, TableLayout("snapshot_date")
        )
        with materialized(drops) as alerts:
            warehouse.append_new(PRICE_DROP_ALERTS, alerts, "update_id")

    return _build_batch_writer(updates, warehouse, PRICE_DROP_ALERTS, append_alerts)


def feed_health(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count rows and distinct, malformed and stale messages per source and delivery hour."""
    journal = AppendOnlyTable(warehouse, "state.counted_messages", "delivery_date")
    health = LiveTable(warehouse, FEED_HEALTH)

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(_summarize_deliveries(batch_df)) as deliveries:
            ids = deliveries.select("update_id", "delivery_date")
            seen_ids = (
                journal.earlier(ids, ["update_id"], batch_id)
                .select("update_id")
                .distinct()
            )
            is_new = isnull("was_seen")
            deltas = (
                deliveries.join(
                    seen_ids.withColumn("was_seen", lit(True)), "update_id", "left"
                )
                .groupBy("hour_start", "record_source")
                .agg(
                    F.sum("copies").alias("received_rows"),
                    count_if(is_new).alias("message_count"),
                    count_if(is_new & col("is_malformed")).alias("malformed_messages"),
                    count_if(is_new & col("is_stale")).alias("stale_messages"),
                )
            )
            run_concurrently(
                warehouse.spark,
                [
                    lambda: health.add(
                        deltas, ["hour_start", "record_source"], batch_id
                    ),
                    lambda: journal.record(ids, batch_id),
                ],
            )

    return _build_batch_writer(updates, warehouse, FEED_HEALTH, update_metrics)


def _build_batch_writer(
    updates: DataFrame,
    warehouse: Warehouse,
    table: str,
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` writer.

    The checkpoint is stored in the warehouse because it must stay consistent with the tables.
    """
    checkpoint_dir = f"{warehouse.root}/_progress/{table}"
    return updates.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )


def _bucket_column(layout: TableLayout) -> Column:
    return pmod(F.hash(*LISTING_KEY), lit(layout.buckets)).alias(layout.partition_by)


def _deduplicate_updates(df: DataFrame) -> DataFrame:
    return dedup_by_priority(df, OBSERVATION_KEY, [staging.update_rank().desc()])


def _aggregate_local_totals(df: DataFrame, sign: int) -> DataFrame:
    return df.groupBy("snapshot_date", "currency").agg(
        (sign * count("*")).alias("row_count"),
        (sign * count("price")).alias("price_count"),
        F.sum(sign * col("price")).alias("price_sum"),
    )


def _compute_usd_trend(totals: DataFrame, rates: DataFrame) -> DataFrame:
    converted_count = F.sum(when(usd_rate().isNotNull(), col("price_count")))
    return (
        join_fx_rates(totals, rates)
        .groupBy("snapshot_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            try_divide(F.sum(col("price_sum") * usd_rate()), converted_count).alias(
                "avg_price_usd"
            ),
        )
    )


def _summarize_deliveries(batch_df: DataFrame) -> DataFrame:
    """Return one row per message with its delivery count (``copies``) and data quality flags."""
    delivery_date = utc_day("delivered_at")
    is_malformed = staging.is_malformed()
    is_stale = ~is_malformed & (
        datediff(delivery_date, "typed_date") > STALE_AFTER_DAYS
    )
    return (
        staging.validate_feed(batch_df)
        .groupBy(
            "update_id",
            "record_source",
            delivery_date.alias("delivery_date"),
            utc_hour("delivered_at").alias("hour_start"),
            is_malformed.alias("is_malformed"),
            is_stale.alias("is_stale"),
        )
        .agg(count("*").alias("copies"))
    )
