"""Named queries that fit models to a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode_outer

from pricetide.dashboard.totals import product_totals
from pricetide.learning import classifiers, matching, pricing, taxonomy
from pricetide.models.loading import load_observations, load_report, load_staged
from pricetide.models.marts import dim_product
from pricetide.models.staging import DetailLevel
from pricetide.sources.inputs import raw_prices
from pricetide.sources.scratch import write_and_reload


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into families by shared names, including historical and localised names."""
    return matching.product_families(
        load_observations(spark, data_dir, DetailLevel.NAMES)
    )


def top_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten families by maximum USD price, so a renamed product is ranked only once.

    The feed is staged once and aggregated to one row per SKU with its maximum price and all names.
    """
    staged = load_staged(spark, data_dir, DetailLevel.PRODUCTS)
    totals = product_totals(staged, collect_set("product_name").alias("names"))
    products = write_and_reload(
        totals.select("sku", "product_name", "price_max", "names")
    )
    names = products.select("sku", explode_outer("names").alias("product_name"))
    return matching.top_families(matching.product_families(names), products)


def subcategory_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each subcategory label to its preferred spelling."""
    return matching.cluster_spellings(raw_prices(spark, data_dir), "subcategory")


def subcategory_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map subcategory labels in any language to a small set of learned product types."""
    return taxonomy.subcategory_taxonomy(raw_prices(spark, data_dir))


def product_type_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean USD price per market and learned product type, across languages."""
    staged = load_staged(spark, data_dir, DetailLevel.PRODUCTS)
    return taxonomy.product_type_prices(staged, subcategory_taxonomy(spark, data_dir))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product so uncategorised products can appear in the charts."""
    products = dim_product(load_observations(spark, data_dir, DetailLevel.PRODUCTS))
    return classifiers.predict_category(products)


def markdown_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each recent full-price listing is on sale a week later."""
    return classifiers.markdown_propensity(raw_prices(spark, data_dir))


def market_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's price level relative to the US, adjusted for SKU mix."""
    return pricing.market_price_levels(load_staged(spark, data_dir, DetailLevel.PRICES))


def expected_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's list price with the prediction from category, gender and market."""
    return pricing.expected_list_prices(load_report(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's products into entry, mid-range and premium price tiers."""
    return pricing.price_tiers(load_report(spark, data_dir))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the mean USD price per market and category for the next four weeks."""
    return pricing.price_forecast(load_report(spark, data_dir))
