"""Cross-market price comparisons in USD."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from pricetide.functions.calendar import utc_day
from pricetide.functions.labels import normalize_currency
from pricetide.models.rates import BASE_CURRENCY
from pricetide.operators.frames import all_not_null
from pricetide.operators.joins import join_as_of, latest_snapshot
from pricetide.operators.pairwise import sum_pairwise_differences
from pricetide.operators.ranking import top_per_group
from pricetide.schemas import OBSERVATION_KEY
from pricetide.sources.scratch import checkpoint


def lowest_prices(staged: DataFrame) -> DataFrame:
    """Find the lowest positive USD ``price`` per date, country and SKU. Reuses staging's shuffle."""
    price = col("effective_price_usd")
    priced = staged.filter(all_not_null(*OBSERVATION_KEY) & (price > 0))
    return priced.groupBy(*OBSERVATION_KEY).agg(F.min(price).alias("price"))


def cross_market_spread(staged: DataFrame) -> DataFrame:
    """Find the lowest- and highest-priced country per date for SKUs sold in multiple countries."""
    price = col("price")
    country = col("country_code")
    return (
        lowest_prices(staged)
        .groupBy("sku", "snapshot_date")
        .agg(
            count("*").alias("market_count"),
            F.min(struct(price, country))["country_code"].alias("cheapest_country"),
            F.min(price).alias("min_price_usd"),
            F.min(struct(-price, country))["country_code"].alias("dearest_country"),
            F.max(price).alias("max_price_usd"),
        )
        .filter(col("market_count") > 1)
        .select(
            "snapshot_date",
            "sku",
            "market_count",
            "cheapest_country",
            "min_price_usd",
            "dearest_country",
            "max_price_usd",
            (col("max_price_usd") / col("min_price_usd")).alias("spread_ratio"),
        )
    )


def market_pair_gaps(staged: DataFrame) -> DataFrame:
    """Compute the geometric mean price ratio for each country pair, matching on SKU and date."""
    log_prices = lowest_prices(staged).select(
        col("sku").alias("item"),
        col("snapshot_date").alias("occasion"),
        col("country_code").alias("member"),
        log("price").alias("value"),
    )
    return sum_pairwise_differences(log_prices).select(
        col("member_a").alias("country_a"),
        col("member_b").alias("country_b"),
        col("shared_count").alias("shared_offers"),
        col("shared_items").alias("shared_skus"),
        exp(col("gap_sum") / col("shared_count")).alias("price_ratio"),
    )


def premium_skus_per_market(report: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-priced SKUs per category in each country's latest snapshot.

    Ranking by date first finds the latest date and its top SKUs in one pass. Rows missing a SKU
    or price get a null category and are dropped last, because they still count for the latest date.
    """
    price_col = "effective_price_usd"
    category = when(all_not_null("sku", price_col), col("category")).alias("category")
    listings = (
        report.filter(all_not_null("country_code", "date_day"))
        .groupBy("sku", "country_code", "date_day", category, "product_name")
        .agg(F.max(price_col).alias(price_col))
    )
    order_by = [desc("date_day"), desc(price_col), "sku"]
    top_skus = top_per_group(
        listings, ["country_code", "category"], order_by, k, "price_rank"
    )
    return (
        latest_snapshot(checkpoint(top_skus), "date_day", by=["country_code"])
        .filter(all_not_null("category"))
        .select(
            "country_code",
            "category",
            "price_rank",
            "date_day",
            "sku",
            "product_name",
            price_col,
        )
    )


def trend_at_historical_rates(observations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the mean USD price per date at both historical and latest exchange rates.

    Prices are pre-aggregated by date and currency to keep the as-of join small.
    """
    daily_quotes = (
        quotes.filter(col("units_per_usd") > 0)
        .groupBy(
            normalize_currency("currency_code").alias("code"),
            utc_day("fetched_at").alias("snapshot_date"),
        )
        .agg(F.max(struct("fetched_at", "fetch_id", "units_per_usd")).alias("last"))
        .select("code", "snapshot_date", col("last.units_per_usd").alias("historical"))
    )
    current_quotes = daily_quotes.groupBy("code").agg(
        max_by("historical", "snapshot_date").alias("current")
    )
    daily_totals = (
        observations.filter(all_not_null("snapshot_date", "effective_price_local"))
        .groupBy(normalize_currency("currency").alias("code"), "snapshot_date")
        .agg(count("*").alias("rows"), F.sum("effective_price_local").alias("amount"))
    )

    def get_rate(rate_col: str) -> Column:
        return when(col("code") == BASE_CURRENCY, 1.0).otherwise(col(rate_col))

    has_rate = get_rate("historical").isNotNull()
    converted_rows = F.sum(when(has_rate, col("rows")).otherwise(0))

    def mean_usd(rate_col: str) -> Column:
        total_usd = F.sum(when(has_rate, col("amount") / get_rate(rate_col)))
        return try_divide(total_usd, converted_rows)

    return (
        join_as_of(daily_totals, daily_quotes, "code", "snapshot_date", "historical")
        .join(current_quotes, "code", "left")
        .groupBy("snapshot_date")
        .agg(
            F.sum("rows").alias("row_count"),
            converted_rows.alias("converted_rows"),
            mean_usd("historical").alias("avg_historical_usd"),
            mean_usd("current").alias("avg_current_usd"),
        )
    )
