"""Source tables for the dashboard charts. Each chart excludes rows with a null grouping key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc_nulls_last, inline, struct

from pricetide.dashboard.totals import PRICE, mean_price, row_count
from pricetide.operators.distributions import compute_box_stats, find_outliers
from pricetide.operators.frames import all_not_null
from pricetide.operators.quantiles import midpoint_position, value_counts
from pricetide.operators.ranking import rank_all, top_k

SEGMENT = ("category", "gender")
OUTLIER_COLUMNS = ("date_day", "country_code", "sku", *SEGMENT, PRICE)


def price_trend(totals: DataFrame) -> DataFrame:
    """Compute the mean price per date. Missing dates are not filled in."""
    return _mean_prices(totals, "date_day")


def category_gender_prices(totals: DataFrame) -> DataFrame:
    """Compute the mean price per category and gender."""
    return _mean_prices(totals, *SEGMENT)


def market_ranking(totals: DataFrame) -> DataFrame:
    """Rank all countries by mean price in descending order."""
    order_by = [desc_nulls_last("avg_price_usd"), "country_code"]
    return rank_all(_mean_prices(totals, "country_code"), order_by, "price_rank")


def gender_share(totals: DataFrame) -> DataFrame:
    """Compute the row count and share of all rows for each gender."""
    counts = totals.groupBy("gender").agg(row_count().alias("row_count"))
    # Staging produces at most five gender values, so it is safe to collect the counts into one row.
    summary = counts.agg(
        collect_list(struct("*")).alias("counts"), row_count().alias("total")
    )
    return summary.select(inline("counts"), "total").select(
        "gender", "row_count", (col("row_count") / col("total")).alias("row_share")
    )


def top_products(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` product names (not SKUs) by maximum observed price."""
    grouped = totals.filter(all_not_null("product_name")).groupBy("product_name")
    max_prices = grouped.agg(F.max("price_max").alias("max_price_usd"))
    return top_k(
        max_prices, [desc_nulls_last("max_price_usd"), "product_name"], k, "price_rank"
    )


def price_box_stats(report: DataFrame) -> DataFrame:
    """Compute exact price quartiles and box plot whiskers per category and gender."""
    counts = value_counts(report.filter(all_not_null("category")), SEGMENT, PRICE)
    return compute_box_stats(counts, SEGMENT, midpoint_position)


def price_outliers(report: DataFrame) -> DataFrame:
    """Return the rows with prices outside the whiskers of ``price_box_stats``."""
    priced = report.filter(all_not_null("category", PRICE)).select(*OUTLIER_COLUMNS)
    return find_outliers(priced, SEGMENT, PRICE, midpoint_position)


def _mean_prices(totals: DataFrame, *keys: str) -> DataFrame:
    grouped = totals.filter(all_not_null(*keys)).groupBy(*keys)
    return grouped.agg(
        row_count().alias("row_count"), mean_price().alias("avg_price_usd")
    )
