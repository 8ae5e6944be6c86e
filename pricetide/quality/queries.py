"""Data quality checks and audits, exposed as named queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.functions.keys import product_key
from pricetide.functions.labels import GENDERS, normalize_currency
from pricetide.models import marts, staging
from pricetide.models.loading import load_observations, load_staged
from pricetide.models.publishing import staged_for_marts
from pricetide.models.rates import BASE_CURRENCY, normalize_rates
from pricetide.models.staging import DetailLevel
from pricetide.operators import checks
from pricetide.profiling.numbers import coerce_numeric
from pricetide.quality import audits
from pricetide.schemas import OBSERVATION_KEY, REQUIRED_COLUMNS
from pricetide.sources import inputs
from pricetide.sources.scratch import checkpoint
from pricetide.sources.warehouse import Warehouse

DROPPED_ROWS = "quarantine.dropped_rows"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate fact keys, which occur when currency codes collide in the rate lookup."""
    fact_df = marts.fct_daily_prices(load_staged(spark, data_dir, DetailLevel.PRICES))
    return checks.check_unique(fact_df, "fact_key")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null list price."""
    return checks.check_not_null(
        load_staged(spark, data_dir, DetailLevel.FULL), "price_local"
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a negative effective price."""
    staged_df = load_staged(spark, data_dir, DetailLevel.FULL)
    return checks.check_non_negative(staged_df, "effective_price_local")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gender labels in update messages that are not among the five accepted values."""
    updates_df = inputs.price_updates(spark, data_dir)
    return checks.check_accepted_values(updates_df, "gender_segment", GENDERS)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations in a non-base currency that is missing from the rate lookup."""
    observations_df = load_observations(spark, data_dir, DetailLevel.PRICES)
    foreign_currency_df = observations_df.select(
        *OBSERVATION_KEY, normalize_currency("currency").alias("currency_code")
    ).filter(col("currency_code") != BASE_CURRENCY)
    rates_df = normalize_rates(inputs.fx_rates(spark, data_dir))
    return checks.check_relationship(
        foreign_currency_df, "currency_code", rates_df, "currency_code"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys before deduplication as harmless duplicates or price conflicts."""
    return audits.duplicate_keys(
        staging.clean_observations(inputs.raw_prices(spark, data_dir))
    )


def unaccepted_gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw gender labels outside the five accepted values, and how staging maps them."""
    return audits.unaccepted_gender_labels(inputs.raw_prices(spark, data_dir))


def orphan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates whose product or geography is not yet in the dimension tables."""
    observations_df = load_observations(spark, data_dir, DetailLevel.PRICES)
    products_df = (
        observations_df.select("sku")
        .distinct()
        .select(product_key().alias("product_key"))
    )
    updates_df = staging.clean_updates(inputs.price_updates(spark, data_dir))
    return audits.orphan_updates(
        updates_df, products_df, marts.dim_geography(observations_df)
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts per market and quarantine dropped rows with their drop reason."""
    feed_df = inputs.raw_prices(spark, data_dir)
    dropped_df = Warehouse.scratch(spark).publish(
        DROPPED_ROWS, audits.dropped_rows(feed_df)
    )
    return audits.cleaning_funnel(feed_df, dropped_df)


def currency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which currencies convert to USD and which yield null, zero or duplicate prices."""
    observations_df = load_observations(spark, data_dir, DetailLevel.PRICES)
    return audits.currency_coverage(observations_df, inputs.fx_rates(spark, data_dir))


def price_cap_in_dollars(
    spark: SparkSession, data_dir: str, dollar_cap: float = 100_000
) -> DataFrame:
    """Report the local price cap in USD per currency, and what a USD cap would retain."""
    feed_df = inputs.raw_prices(spark, data_dir)
    rates_df = inputs.fx_rates(spark, data_dir)
    return audits.price_cap_in_dollars(feed_df, rates_df, dollar_cap)


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs whose attributes differ between observations."""
    return audits.product_attribute_conflicts(
        load_observations(spark, data_dir, DetailLevel.PRODUCTS)
    )


def stated_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stated discounts with the discounts implied by list and sale prices."""
    numeric_columns = ("price_local", "sale_price_local", "discount_pct")
    return audits.stated_discount_audit(
        coerce_numeric(inputs.raw_prices(spark, data_dir), numeric_columns)
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weeks in which a market's snapshot is missing or has an unusually low row count."""
    cleaned_df = staging.clean_observations(inputs.raw_prices(spark, data_dir))
    return audits.snapshot_completeness(cleaned_df)
