"""Price analytics as named queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import discounts, estimates, history, markets
from pricetide.models.loading import (
    load_observations,
    load_quotes,
    load_report,
    load_staged,
)
from pricetide.models.staging import DetailLevel, clean_observations
from pricetide.profiling.numbers import coerce_numeric
from pricetide.sources.inputs import raw_prices
from pricetide.sources.warehouse import Warehouse

PRICE_HISTORY = "mart.price_history"
ASSORTMENT_SKETCHES = "mart.assortment_sketches"


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all effective price changes per product and market."""
    return history.price_changes(load_observations(spark, data_dir, DetailLevel.PRICES))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list price outliers per listing, such as misplaced decimal points."""
    return history.price_spikes(load_observations(spark, data_dir, DetailLevel.PRICES))


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per market over matched products."""
    return history.like_for_like_index(
        load_observations(spark, data_dir, DetailLevel.PRICES)
    )


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, relisted and delisted SKUs per market and snapshot."""
    return history.assortment_changes(clean_observations(raw_prices(spark, data_dir)))


def filled_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each listing to weekly prices, forward-filling up to four weeks per gap."""
    return history.filled_weekly_prices(
        load_observations(spark, data_dir, DetailLevel.PRICES)
    )


def price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each listing and return the stored table."""
    versions = history.price_history_versions(
        load_observations(spark, data_dir, DetailLevel.NAMES)
    )
    return Warehouse.scratch(spark).publish(PRICE_HISTORY, versions)


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly discount frequency and depth per market and category."""
    return discounts.discount_performance(load_report(spark, data_dir))


def discount_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous discount periods per product and market."""
    return discounts.discount_episodes(
        load_observations(spark, data_dir, DetailLevel.PRICES)
    )


def size_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size availability of discounted and full-price products per market and category."""
    numeric_cols = (
        "price_local",
        "sale_price_local",
        "size_count",
        "available_size_count",
    )
    return discounts.size_availability(
        coerce_numeric(raw_prices(spark, data_dir), numeric_cols)
    )


def cross_market_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest- and highest-priced market for each product and date."""
    return markets.cross_market_spread(load_staged(spark, data_dir, DetailLevel.PRICES))


def market_pair_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices for each pair of markets, matching on SKU and date."""
    return markets.market_pair_gaps(load_staged(spark, data_dir, DetailLevel.PRICES))


def premium_skus_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced SKUs per category in each market's latest snapshot."""
    return markets.premium_skus_per_market(load_report(spark, data_dir))


def trend_at_historical_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the USD price trend at both historical and latest exchange rates."""
    observations = load_observations(spark, data_dir, DetailLevel.PRICES)
    return markets.trend_at_historical_rates(observations, load_quotes(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate USD price percentiles per market."""
    return estimates.approx_price_quantiles(
        load_staged(spark, data_dir, DetailLevel.PRICES)
    )


def approx_assortment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKUs per market and month, with totals, from stored sketches."""
    sketches = estimates.assortment_sketches(
        clean_observations(raw_prices(spark, data_dir))
    )
    stored_sketches = Warehouse.scratch(spark).publish(ASSORTMENT_SKETCHES, sketches)
    return estimates.approx_assortment_sizes(stored_sketches)


def approx_frequent_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which subcategories account for at least one in 1,000 labelled rows."""
    return estimates.approx_frequent_labels(raw_prices(spark, data_dir), "subcategory")


def approx_market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SKU overlap (Jaccard similarity) for each pair of markets."""
    return estimates.approx_market_overlap(
        clean_observations(raw_prices(spark, data_dir))
    )
