"""Named dashboard queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetide.dashboard import charts, cube, figures, filters
from pricetide.dashboard.page import DASHBOARD_SCHEMA, page_items, serve_dashboard
from pricetide.dashboard.totals import PAGE_GRAIN, product_totals, totals_by
from pricetide.models import marts
from pricetide.models.loading import (
    build_marts,
    load_observations,
    load_report,
    load_staged,
)
from pricetide.models.staging import DetailLevel
from pricetide.operators import joins
from pricetide.sources import inputs
from pricetide.sources.scratch import checkpoint, write_and_reload
from pricetide.sources.warehouse import Warehouse

# Default filters for the inventory view; None matches the unknown (null) category.
INVENTORY_CATEGORIES = ("FOOTWEAR", "APPAREL", None)
INVENTORY_GENDERS = ("WOMEN", "UNISEX", "KIDS")


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    categories: filters.Selection = None,
    genders: filters.Selection = None,
) -> DataFrame:
    """Build the marts, publish the summary and chart tables, and return the summary."""
    warehouse = build_marts(spark, data_dir)
    page = serve_dashboard(warehouse, categories, genders, sample_columns=())
    del page["filter_options"], page["sample"]
    return warehouse.publish_all(DASHBOARD_SCHEMA, page)["dashboard_summary"]


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    categories: filters.Selection = INVENTORY_CATEGORIES,
    genders: filters.Selection = INVENTORY_GENDERS,
) -> DataFrame:
    """Publish all dashboard tables for the given filters and return a row per displayed item."""
    warehouse = build_marts(spark, data_dir)
    page = serve_dashboard(warehouse, categories, genders)
    return page_items(warehouse.publish_all(DASHBOARD_SCHEMA, page))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, mean USD price and distinct category count."""
    return figures.kpi_summary(_product_totals(spark, data_dir))


def category_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest mean USD price."""
    return figures.category_leader(_product_totals(spark, data_dir))


def top_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender with the most records."""
    return figures.top_gender(_product_totals(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample standard deviation of the USD price."""
    return figures.price_volatility(checkpoint(_market_totals(spark, data_dir)))


def market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monitored countries."""
    return figures.market_reach(_market_totals(spark, data_dir, "country_code"))


def avg_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean USD discount per record."""
    return figures.avg_discount(_market_totals(spark, data_dir))


def latest_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date and its mean USD price."""
    return figures.latest_avg_price(_market_totals(spark, data_dir, "date_day"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the metrics by date, market, category and gender, with all subtotals."""
    cube_df = cube.dashboard_cube(load_report(spark, data_dir))
    return Warehouse.scratch(spark).publish(f"{DASHBOARD_SCHEMA}.cube", cube_df)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and gender filter options."""
    products = marts.dim_product(
        load_observations(spark, data_dir, DetailLevel.PRODUCTS)
    )
    return filters.facet_values(products)


def facet_filter(
    spark: SparkSession,
    data_dir: str,
    categories: filters.Selection = INVENTORY_CATEGORIES,
    genders: filters.Selection = INVENTORY_GENDERS,
) -> DataFrame:
    """Return the records matching the filters across all dates."""
    return filters.facet_filter(load_report(spark, data_dir), categories, genders)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full current inventory: all records for the latest date."""
    return filtered_latest_snapshot(spark, data_dir, categories=None, genders=None)


def filtered_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    categories: filters.Selection = INVENTORY_CATEGORIES,
    genders: filters.Selection = INVENTORY_GENDERS,
) -> DataFrame:
    """Return the records matching the filters on the latest date that has a match.

    The full history is only aggregated by SKU. The feed is then filtered by date before shuffling.
    """
    staged = load_staged(spark, data_dir, DetailLevel.PRODUCTS)
    products = marts.dim_product(staged, F.max("snapshot_date").alias("last_seen"))
    filtered = write_and_reload(filters.facet_filter(products, categories, genders))
    (latest_date,) = filtered.agg(F.max("last_seen")).first()
    facts = marts.market_facts(load_staged(spark, data_dir, DetailLevel.PRICES))
    active_products = joins.broadcast_if_small(
        filtered.filter(col("last_seen") == latest_date)
    )
    snapshot = joins.join_null_safe(
        facts.filter(col("date_day") == latest_date), active_products, ["sku"]
    )
    return snapshot.select(*marts.REPORT_COLUMNS)


def answer_filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each user filter request."""
    totals = totals_by(load_report(spark, data_dir), *PAGE_GRAIN)
    return filters.answer_filter_requests(
        totals, inputs.filter_requests(spark, data_dir)
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean USD price per snapshot date."""
    return charts.price_trend(_market_totals(spark, data_dir, "date_day"))


def market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all markets by mean USD price in descending order."""
    return charts.market_ranking(_market_totals(spark, data_dir, "country_code"))


def category_gender_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean USD price per category and gender."""
    return charts.category_gender_prices(_product_totals(spark, data_dir))


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender's share of the records."""
    return charts.gender_share(_product_totals(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by maximum USD price."""
    return charts.top_products(_product_totals(spark, data_dir))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot quartiles and whiskers of the USD price per category and gender."""
    return charts.price_box_stats(load_report(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records priced outside the box plot whiskers for their category and gender."""
    report = load_report(spark, data_dir).select(*charts.OUTLIER_COLUMNS)
    return charts.price_outliers(checkpoint(report))


def _market_totals(spark: SparkSession, data_dir: str, *grain: str) -> DataFrame:
    return totals_by(
        marts.market_facts(load_staged(spark, data_dir, DetailLevel.PRICES)), *grain
    )


def _product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_totals(load_staged(spark, data_dir, DetailLevel.PRODUCTS))
