"""Additive totals of the report table, from which most dashboard metrics are rolled up.

A metric accepts totals at any grain that includes its grouping columns. One fact table scan can
therefore serve a whole page, while a single chart aggregates only to the grain it needs. "Price" is
the effective price in USD, and means weight every report row equally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, var_pop

from pricetide.models import marts
from pricetide.session import memoize_per_context

PRICE = "effective_price_usd"
PAGE_GRAIN = ("date_day", "country_code", "category", "gender")


@memoize_per_context
def measures() -> list[Column]:
    """Return the aggregate expressions for a totals row. Spark prunes any that are unused."""
    return [
        count("*").alias("row_count"),
        count(PRICE).alias("price_count"),
        F.sum(PRICE).alias("price_sum"),
        var_pop(PRICE).alias("price_variance"),
        F.max(PRICE).alias("price_max"),
        count("discount_amount_usd").alias("discount_count"),
        F.sum("discount_amount_usd").alias("discount_sum"),
    ]


def totals_by(report: DataFrame, *grain: str) -> DataFrame:
    """Aggregate report rows by the ``grain`` columns."""
    return report.groupBy(*grain).agg(*measures())


def product_totals(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute per-SKU totals and attributes from staged rows in one aggregation, without a join."""
    return marts.dim_product(marts.with_discounts(staged), *measures(), *extra_aggs)


@memoize_per_context
def row_count() -> Column:
    """Roll up totals into the number of underlying report rows."""
    return coalesce(F.sum("row_count"), lit(0))


@memoize_per_context
def mean_price(prefix: str = "") -> Column:
    """Roll up totals into the mean price. Use ``prefix`` for totals nested in a struct."""
    return try_divide(F.sum(f"{prefix}price_sum"), F.sum(f"{prefix}price_count"))


@memoize_per_context
def mean_discount() -> Column:
    """Roll up totals into the mean USD discount."""
    return try_divide(F.sum("discount_sum"), F.sum("discount_count"))
