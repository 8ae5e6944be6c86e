"""Loaders that build models from a directory of input tables, for use by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.models import marts, publishing, staging
from pricetide.models.staging import DetailLevel, PartitionStrategy
from pricetide.sources import inputs
from pricetide.sources.rate_payloads import parse_fx_payloads
from pricetide.sources.warehouse import Warehouse


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load FX quotes from the rate payloads in ``data_dir``."""
    return parse_fx_payloads(inputs.fx_payloads(spark, data_dir))


def load_observations(
    spark: SparkSession, data_dir: str, detail: DetailLevel
) -> DataFrame:
    """Load, clean and deduplicate the price feed in ``data_dir``."""
    feed = inputs.raw_prices(spark, data_dir)
    return staging.dedup_observations(feed, detail, grouping=_grouping(detail))


def load_staged(spark: SparkSession, data_dir: str, detail: DetailLevel) -> DataFrame:
    """Build the staging model from the price feed and FX rates in ``data_dir``."""
    feed = inputs.raw_prices(spark, data_dir)
    rates = inputs.fx_rates(spark, data_dir)
    return staging.stage_prices(feed, rates, detail, grouping=_grouping(detail))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report table from the feed in ``data_dir`` without materializing any marts."""
    return marts.price_report(load_staged(spark, data_dir, DetailLevel.PRODUCTS))


def build_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build the star schema from the feed in ``data_dir`` in a new scratch warehouse."""
    warehouse = Warehouse.scratch(spark)
    feed = inputs.raw_prices(spark, data_dir)
    rates = inputs.fx_rates(spark, data_dir)
    with publishing.staged_for_marts(feed, rates, DetailLevel.PRODUCTS) as staged:
        publishing.publish_star(warehouse, staged)
    return warehouse


def _grouping(detail: DetailLevel) -> PartitionStrategy:
    """Partition by SKU when product attributes are read, so aggregating them per SKU is cheap."""
    return (
        PartitionStrategy.PRODUCT
        if detail in (DetailLevel.NAMES, DetailLevel.PRODUCTS)
        else PartitionStrategy.KEY
    )
