"""Named queries that run the streaming jobs over a directory of input tables.

Each query replays the stored messages through its job, stopping and restarting the stream partway,
and returns the final output table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pricetide.models.loading import load_observations
from pricetide.models.staging import DetailLevel
from pricetide.sources import inputs
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming import jobs
from pricetide.streaming.inbox import replay


def stream_land_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages with redeliveries deduplicated."""
    return _replay_stream(
        Warehouse.scratch(spark), data_dir, jobs.land_updates, jobs.LANDED_UPDATES
    )


def stream_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average USD price per date, including late and higher-priority updates."""
    job = partial(jobs.price_trend, rates=inputs.fx_rates(spark, data_dir))
    return _replay_stream(Warehouse.scratch(spark), data_dir, job, jobs.PRICE_TREND)


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price of every product in every market."""
    warehouse = Warehouse.scratch(spark)
    _replay_stream(warehouse, data_dir, jobs.current_prices, jobs.CURRENT_PRICES)
    return (
        jobs.current_price_table(warehouse).read().drop("record_source", "delivered_at")
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for messages priced at least 20% below the latest warehouse price."""
    warehouse = Warehouse.scratch(spark)
    jobs.publish_baselines(
        warehouse, load_observations(spark, data_dir, DetailLevel.PRICES)
    )
    return _replay_stream(
        warehouse, data_dir, jobs.price_drop_alerts, jobs.PRICE_DROP_ALERTS
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics per source: volume, redeliveries, and malformed and stale messages."""
    return _replay_stream(
        Warehouse.scratch(spark), data_dir, jobs.feed_health, jobs.FEED_HEALTH
    )


def _replay_stream(
    warehouse: Warehouse,
    data_dir: str,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
    table: str,
) -> DataFrame:
    replay(
        inputs.price_updates(warehouse.spark, data_dir),
        lambda stream: job(stream, warehouse),
    )
    return warehouse.read(table)
