"""Named queries that run the models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.models import marts, publishing, staging
from pricetide.models.loading import (
    load_observations,
    load_quotes,
    load_report,
    load_staged,
)
from pricetide.models.staging import DetailLevel
from pricetide.sources import inputs
from pricetide.sources.warehouse import Warehouse


def parse_fx_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FX quote history from all stored rate payloads."""
    return load_quotes(spark, data_dir)


def refresh_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rate lookup table from the latest valid payload, via the CSV seed."""
    return publishing.publish_rates(
        Warehouse.scratch(spark), inputs.fx_payloads(spark, data_dir)
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed feed rows below the price cap and quarantine malformed rows."""
    feed = inputs.raw_prices(spark, data_dir)
    publishing.quarantine_feed(Warehouse.scratch(spark), feed)
    return staging.clean_observations(feed)


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority observation for each date, country and SKU."""
    return load_observations(spark, data_dir, DetailLevel.FULL)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the product dimension."""
    products = marts.dim_product(
        load_observations(spark, data_dir, DetailLevel.PRODUCTS)
    )
    return publishing.publish_mart(
        Warehouse.scratch(spark), publishing.DIM_PRODUCT, products
    )


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the geography dimension."""
    geography = marts.dim_geography(
        load_observations(spark, data_dir, DetailLevel.PRICES)
    )
    return publishing.publish_mart(
        Warehouse.scratch(spark), publishing.DIM_GEOGRAPHY, geography
    )


def fct_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the price fact table, partitioned by day."""
    feed = inputs.raw_prices(spark, data_dir)
    rates = inputs.fx_rates(spark, data_dir)
    return publishing.publish_fact(Warehouse.scratch(spark), feed, rates)


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's report table: every fact with its product attributes and country."""
    return load_report(spark, data_dir)
