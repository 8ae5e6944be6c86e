"""Raw data profiles exposed as named queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import distributions
from pricetide.profiling import feed, numbers, studies, tables
from pricetide.profiling.studies import PROFILE_SCHEMA
from pricetide.sources.inputs import landed_market_files, raw_prices
from pricetide.sources.warehouse import Warehouse

MARKET_TABLES = "market_*"
GIFT_CARD_SKU = "GC0000000-000"


def exploration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile of the five numeric columns and the chart tables; return the profile."""
    results = studies.explore_feed(raw_prices(spark, data_dir))
    return Warehouse.scratch(spark).publish_all(PROFILE_SCHEMA, results)[
        "exploration_profile"
    ]


def acceptance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicate keys, label counts and implausible prices; also publish detail tables."""
    results = studies.audit_acceptance(raw_prices(spark, data_dir))
    return Warehouse.scratch(spark).publish_all(PROFILE_SCHEMA, results)[
        "acceptance_audit"
    ]


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed's five numeric columns, replacing invalid values with null."""
    return numbers.coerce_numeric(raw_prices(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per category, most frequent first."""
    return feed.category_counts(raw_prices(spark, data_dir))


def segment_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw gender label, most frequent first."""
    counts = feed.count_labels(raw_prices(spark, data_dir), "gender_segment")
    return feed.rank_by_frequency(counts, "gender_segment")


def subcategory_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most and 20 least frequent subcategories."""
    return feed.label_extremes(_count_subcategories(spark, data_dir), "subcategory")


def top_subcategories(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent subcategories."""
    return feed.most_frequent(_count_subcategories(spark, data_dir), "subcategory", k)


def rare_subcategories(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` least frequent subcategories."""
    return feed.least_frequent(_count_subcategories(spark, data_dir), "subcategory", k)


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw local list price percentiles used as chart axis limits."""
    return numbers.axis_percentiles(_count_list_prices(spark, data_dir)).drop(
        "column_name"
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the raw local list price with automatic binning."""
    return distributions.compute_histogram(_count_list_prices(spark, data_dir))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the raw local list price."""
    return numbers.price_density(_count_list_prices(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and whiskers of the raw local list price per raw gender label."""
    return numbers.segment_box_stats(raw_prices(spark, data_dir))


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose local list price is outside the whiskers for their gender label."""
    return numbers.segment_outliers(raw_prices(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and percentages for the feed's identifying columns."""
    return feed.null_profile(raw_prices(spark, data_dir))


def sale_above_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows whose sale price exceeds their list price."""
    return feed.count_implausible_prices(raw_prices(spark, data_dir)).select(
        "sale_above_list"
    )


def zero_or_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows whose list price is zero, null or unparsable."""
    return feed.count_implausible_prices(raw_prices(spark, data_dir)).select(
        "zero_or_missing_price"
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, distinct keys and duplicate rows in the raw feed."""
    return feed.duplicate_summary(raw_prices(spark, data_dir)).drop(
        "first_repeated_sku"
    )


def duplicate_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows for one SKU with a duplicate key, to show how its duplicates differ."""
    raw_df = raw_prices(spark, data_dir)
    return feed.duplicate_drilldown(raw_df, feed.duplicate_summary(raw_df))


def lookup_sku(
    spark: SparkSession, data_dir: str, sku: str = GIFT_CARD_SKU
) -> DataFrame:
    """Return all raw rows for a SKU, defaulting to the gift card."""
    return feed.lookup_sku(raw_prices(spark, data_dir), sku)


def _count_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.count_labels(raw_prices(spark, data_dir), "subcategory")


def _count_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    value_counts = numbers.count_raw_values(
        raw_prices(spark, data_dir), ["price_local"]
    )
    return numbers.get_numeric_value_counts(value_counts, "price_local")
