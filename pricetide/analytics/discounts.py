"""Discount frequency, depth and duration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    when,
)

from pricetide.analytics.history import listing_window
from pricetide.functions.calendar import month_start
from pricetide.functions.prices import discount_ratio
from pricetide.operators.frames import all_not_null
from pricetide.schemas import LISTING_KEY, OBSERVATION_KEY


def discount_performance(report: DataFrame) -> DataFrame:
    """Compute the discounted share of rows and mean discount per month, country and category."""
    has_valid_prices = (col("price_local") > 0) & (col("effective_price_local") >= 0)
    is_discounted = col("discount_amount") > 0
    return (
        report.filter(all_not_null("date_day") & has_valid_prices)
        .groupBy(
            month_start("date_day").alias("month_start"), "country_code", "category"
        )
        .agg(
            count("*").alias("row_count"),
            count_if(is_discounted).alias("discounted_rows"),
            (count_if(is_discounted) / count("*")).alias("discounted_share"),
            avg(when(is_discounted, col("discount_percentage_local"))).alias(
                "avg_depth"
            ),
            avg("discount_amount_usd").alias("avg_discount_usd"),
        )
    )


def discount_episodes(observations: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each listing's consecutive discounted observations into episodes.

    An episode ends at a full-price observation or a gap longer than ``max_gap_days``;
    ``back_to_list`` flags the former. Both windows and the final aggregation share one shuffle.
    """
    window = listing_window()
    date = col("snapshot_date")
    list_price = col("price_local")
    effective_price = col("effective_price_local")
    on_sale = effective_price < list_price
    days_since_sale = datediff(date, lag(when(on_sale, date)).over(window))
    days_to_full_price = datediff(lead(when(~on_sale, date)).over(window), date)
    discounted = (
        observations.filter(
            all_not_null(*OBSERVATION_KEY) & (list_price > 0) & (effective_price > 0)
        )
        .withColumns(
            {
                "start": when(days_since_sale <= max_gap_days, None).otherwise(date),
                "returns": coalesce(days_to_full_price <= max_gap_days, lit(False)),
            }
        )
        .filter(on_sale)
    )
    return (
        discounted.withColumn("start_date", F.max("start").over(window))
        .groupBy(*LISTING_KEY, "start_date")
        .agg(
            F.max(date).alias("end_date"),
            count("*").alias("snapshot_count"),
            F.max(discount_ratio(list_price, effective_price)).alias("max_depth"),
            bool_or("returns").alias("back_to_list"),
        )
    )


def size_availability(numeric_feed: DataFrame) -> DataFrame:
    """Compute size availability of discounted and full-price products per country and category."""
    price = col("price_local")
    total_sizes = col("size_count")
    available_sizes = col("available_size_count")
    on_sale = coalesce(col("sale_price_local") < price, lit(False))
    return (
        numeric_feed.filter(
            (price > 0) & (total_sizes > 0) & available_sizes.between(0, total_sizes)
        )
        .groupBy("country_code", "category", on_sale.alias("on_sale"))
        .agg(
            count("*").alias("row_count"),
            count_if(available_sizes == 0).alias("sold_out_rows"),
            count_if(available_sizes == total_sizes).alias("fully_stocked_rows"),
            (F.sum(available_sizes) / F.sum(total_sizes)).alias("availability"),
        )
    )
