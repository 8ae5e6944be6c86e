"""Star schema marts and the denormalized report table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetide.functions.keys import (
    compact_key,
    geography_key,
    product_key,
    surrogate_key,
)
from pricetide.functions.prices import discount_ratio
from pricetide.models.rates import USD_COLUMNS
from pricetide.operators.joins import broadcast_table_if_small
from pricetide.schemas import OBSERVATION_KEY, PRODUCT_ATTRIBUTES
from pricetide.session import memoize_per_context

DISCOUNT_COLUMNS = (
    "discount_amount",
    "discount_amount_usd",
    "discount_percentage_local",
)
REPORT_COLUMNS = (
    "date_day",
    "category",
    "product_name",
    "sku",
    "gender",
    "country_code",
    "price_local",
    "effective_price_local",
    "price_usd",
    "effective_price_usd",
    *DISCOUNT_COLUMNS,
)


def product_attributes() -> dict[str, Column]:
    """Return aggregates that resolve each SKU attribute independently to its maximum value."""
    return {name: F.max(name) for name in PRODUCT_ATTRIBUTES}


def dim_product(observations: DataFrame, *measures: Column) -> DataFrame:
    """Build one row per SKU, plus any ``measures``. Attributes may come from different rows."""
    attributes = [expr.alias(name) for name, expr in product_attributes().items()]
    products = observations.groupBy("sku").agg(*attributes, *measures)
    return products.select(product_key().alias("product_key"), "*")


def dim_geography(observations: DataFrame) -> DataFrame:
    """Build the geography dimension: one row per country and raw currency value."""
    geography = observations.select("country_code", "currency").distinct()
    return geography.select(geography_key().alias("geography_key"), "*")


def with_discounts(df: DataFrame) -> DataFrame:
    """Add the discount in local currency, in USD and as a fraction of the list price."""
    return df.withColumns(_discounts())


def fct_daily_prices(staged: DataFrame) -> DataFrame:
    """Build one fact per staged row. Surrogate keys are computed, avoiding dimension joins."""
    return with_discounts(staged).select(
        surrogate_key(*OBSERVATION_KEY).alias("fact_key"),
        product_key().alias("product_key"),
        geography_key().alias("geography_key"),
        col("snapshot_date").alias("date_day"),
        *USD_COLUMNS.keys(),
        *USD_COLUMNS.values(),
        *DISCOUNT_COLUMNS,
    )


def star_join(fact: DataFrame, products: DataFrame, geography: DataFrame) -> DataFrame:
    """Build the report table by joining stored facts to the product and geography dimensions.

    The product dimension grows with the feed, so it is not broadcast. A shuffle hash join avoids
    the sort that a sort-merge join would need.
    """
    join_key = compact_key(col("product_key"))
    fact_with_geo = fact.join(
        broadcast_table_if_small(geography), "geography_key"
    ).withColumn("product_key", join_key)
    product_lookup = products.withColumn("product_key", join_key).hint("shuffle_hash")
    joined = fact_with_geo.join(product_lookup, "product_key")
    return joined.select(*REPORT_COLUMNS)


def market_facts(staged: DataFrame) -> DataFrame:
    """Add discounts and apply report column names, for metrics that need no product attributes."""
    return with_discounts(staged).withColumnRenamed("snapshot_date", "date_day")


def price_report(staged: DataFrame) -> DataFrame:
    """Build the same rows as ``star_join`` directly from staging, when no marts are stored.

    Building the marts only to join them again would stage the feed three times, so a single window
    is used instead. After deduplication a SKU has one row per date and market, so there is no skew.
    """
    sku_window = Window.partitionBy("sku")
    attributes = {
        name: expr.over(sku_window) for name, expr in product_attributes().items()
    }
    return market_facts(staged.withColumns(attributes)).select(*REPORT_COLUMNS)


@memoize_per_context
def _discounts() -> dict[str, Column]:
    list_price = col("price_local")
    effective_price = col("effective_price_local")
    return {
        "discount_amount": list_price - effective_price,
        "discount_amount_usd": col("price_usd") - col("effective_price_usd"),
        "discount_percentage_local": discount_ratio(list_price, effective_price),
    }
