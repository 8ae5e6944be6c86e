"""Individual model steps exposed as named queries, for inspecting each transformation's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, isnull, trim

from pricetide.functions import keys, labels, parsing, prices
from pricetide.models import marts, publishing, rates, staging
from pricetide.models.loading import (
    build_marts,
    load_observations,
    load_quotes,
    load_staged,
)
from pricetide.models.staging import DetailLevel
from pricetide.schemas import OBSERVATION_KEY
from pricetide.sources import inputs
from pricetide.sources.catalog import query_warehouse

FACTS_PER_CURRENCY = """
    SELECT country_code, currency, count(*) AS row_count, min(date_day) AS first_date,
        max(date_day) AS last_date
    FROM mart_fct_daily_prices JOIN mart_dim_geography USING (geography_key)
    GROUP BY country_code, currency
"""


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct list or sale price string with its count and parsed amount."""
    price_text = explode(array("price_local", "sale_price_local")).alias("text")
    grouped_prices = (
        inputs.raw_prices(spark, data_dir).select(price_text).groupBy("text")
    )
    return grouped_prices.agg(
        count("*").alias("row_count"), parsing.parse_price(col("text")).alias("amount")
    )


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct gender label in the feed with its normalized value."""
    segments_df = inputs.raw_prices(spark, data_dir).select("gender_segment").distinct()
    return segments_df.withColumn(
        "gender", labels.normalize_gender(trim("gender_segment"))
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's key columns and hash, to trace an ``observation_id`` to its source."""
    key = keys.surrogate_key(*OBSERVATION_KEY).alias("observation_id")
    return inputs.raw_prices(spark, data_dir).select(*OBSERVATION_KEY, key)


def project_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed raw rows cast to their target types, before the price cap is applied."""
    validated_df = staging.validate_feed(inputs.raw_prices(spark, data_dir))
    return staging.project_typed(validated_df.filter(~staging.is_malformed())).drop(
        "observation_id"
    )


def filter_price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed rows that pass the price cap, with their raw values unchanged."""
    raw_df = inputs.raw_prices(spark, data_dir)
    return (
        staging.validate_feed(raw_df)
        .filter(isnull("drop_reason"))
        .select(raw_df.columns)
    )


def effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row's list price, sale price and effective (paid) price."""
    effective_price_col = prices.effective_price().alias("effective_price_local")
    clean_df = staging.clean_observations(inputs.raw_prices(spark, data_dir))
    return clean_df.select(
        *OBSERVATION_KEY, "price_local", "sale_price_local", effective_price_col
    )


def invert_fx_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored FX quote with its inverse rate, in USD per currency unit."""
    quotes_df = load_quotes(spark, data_dir)
    return quotes_df.withColumn(
        "to_usd_rate", prices.invert_fx_quote(col("units_per_usd"))
    )


def join_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to every FX rate that matches its currency."""
    observations_df = load_observations(spark, data_dir, DetailLevel.PRICES)
    joined_df = rates.join_fx_rates(observations_df, inputs.fx_rates(spark, data_dir))
    return joined_df.select(*OBSERVATION_KEY, "currency", "to_usd_rate")


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's three prices in local currency and USD."""
    price_columns = (*rates.USD_COLUMNS.keys(), *rates.USD_COLUMNS.values())
    staged_df = load_staged(spark, data_dir, DetailLevel.PRICES)
    return staged_df.select(*OBSERVATION_KEY, "currency", *price_columns)


def discount_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's discount in local currency and USD."""
    discounts_df = marts.with_discounts(
        load_staged(spark, data_dir, DetailLevel.PRICES)
    )
    return discounts_df.select(
        *OBSERVATION_KEY, "discount_amount", "discount_amount_usd"
    )


def discount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's discount as a fraction of its list price."""
    ratio = prices.discount_ratio(col("price_local"), col("effective_price_local"))
    observations_df = load_observations(spark, data_dir, DetailLevel.PRICES)
    return observations_df.select(*OBSERVATION_KEY, ratio.alias("discount_ratio"))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report table from the published marts."""
    return publishing.read_report(build_marts(spark, data_dir))


def read_source(
    spark: SparkSession, data_dir: str, statement: str = FACTS_PER_CURRENCY
) -> DataFrame:
    """Run SQL on the published marts; by default, return date ranges per market and currency."""
    return query_warehouse(build_marts(spark, data_dir), statement)
