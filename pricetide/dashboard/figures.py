"""Dashboard KPIs and insights. Each takes pre-aggregated totals and returns at most one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, max_by, sqrt, try_divide

from pricetide.dashboard.totals import mean_discount, mean_price, row_count
from pricetide.operators.frames import all_not_null, combine_single_row_frames


def kpi_summary(totals: DataFrame) -> DataFrame:
    """Return the record count, mean price and distinct category count."""
    return totals.agg(
        row_count().alias("total_records"),
        mean_price().alias("avg_price_usd"),
        count_distinct("category").alias("category_count"),
    )


def category_leader(totals: DataFrame) -> DataFrame:
    """Return the category with the highest mean price."""
    return (
        totals.groupBy("category")
        .agg(mean_price().alias("mean"))
        .filter(all_not_null("category", "mean"))
        .orderBy(desc("mean"), "category")
        .limit(1)
        .select(col("category").alias("leader_category"))
    )


def top_gender(totals: DataFrame) -> DataFrame:
    """Return the gender with the most records and its record count."""
    return (
        totals.groupBy(col("gender").alias("top_gender"))
        .agg(row_count().alias("top_gender_rows"))
        .orderBy(desc("top_gender_rows"), "top_gender")
        .limit(1)
    )


def price_volatility(totals: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of price from within- and between-group variance."""
    count = col("price_count")
    mean_diff = try_divide("price_sum", count) - totals.agg(mean_price()).scalar()
    sums_of_squares = totals.select(
        count, (count * (col("price_variance") + mean_diff**2)).alias("squares")
    )
    variance = try_divide(F.sum("squares"), F.sum(count) - 1)
    return sums_of_squares.agg(sqrt(variance).alias("price_stddev_usd"))


def market_reach(totals: DataFrame) -> DataFrame:
    """Count distinct countries."""
    return totals.agg(count_distinct("country_code").alias("country_count"))


def avg_discount(totals: DataFrame) -> DataFrame:
    """Return the mean USD discount, including undiscounted records."""
    return totals.agg(mean_discount().alias("avg_discount_usd"))


def latest_avg_price(totals: DataFrame) -> DataFrame:
    """Return the latest date and its mean price."""
    daily_means = totals.groupBy("date_day").agg(mean_price().alias("mean"))
    return daily_means.agg(
        F.max("date_day").alias("latest_date"),
        max_by("mean", "date_day").alias("latest_avg_price_usd"),
    )


def dashboard_summary(totals: DataFrame) -> DataFrame:
    """Combine all KPIs into exactly one row. For empty input, counts are 0 and the rest null."""
    kpi_funcs = (
        kpi_summary,
        category_leader,
        top_gender,
        price_volatility,
        market_reach,
        avg_discount,
        latest_avg_price,
    )
    return combine_single_row_frames(*[func(totals) for func in kpi_funcs]).fillna(
        0, ["top_gender_rows"]
    )
