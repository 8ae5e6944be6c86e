"""Time-series analytics on listing prices.

A *listing* is a SKU in a country, and a *series* is a listing in one currency. All functions take
deduplicated observations, so a window partitioned by either has at most one row per date.
Country-level metrics are aggregated by date before any window function is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from pricetide.functions.calendar import week_start
from pricetide.functions.labels import normalize_currency
from pricetide.functions.prices import ratio
from pricetide.operators.frames import all_not_null
from pricetide.operators.ranking import dedup_by_priority, with_lower_median
from pricetide.schemas import LISTING_KEY, OBSERVATION_KEY

SERIES_KEY = (*LISTING_KEY, "currency_code")

# Spark sorts by a prefix of the first key, so put the highest-cardinality window key first.
_LISTING_BY_SKU = ("sku", "country_code")
_SERIES_BY_SKU = (*_LISTING_BY_SKU, "currency_code")


def listing_window() -> WindowSpec:
    """Return a window partitioned by listing and ordered by snapshot date."""
    return Window.partitionBy(*_LISTING_BY_SKU).orderBy("snapshot_date")


def filter_priced_rows(
    observations: DataFrame, price_col: str = "effective_price_local"
) -> DataFrame:
    """Keep rows with non-null keys and a positive ``price_col``. Each currency is its own series."""
    valid_df = observations.filter(
        all_not_null(*OBSERVATION_KEY, "currency") & (col(price_col) > 0)
    )
    currency = normalize_currency("currency").alias("currency_code")
    return valid_df.select(*LISTING_KEY, currency, "snapshot_date", price_col)


def latest_prices(observations: DataFrame) -> DataFrame:
    """Return the latest priced row for each series."""
    return dedup_by_priority(
        filter_priced_rows(observations), _SERIES_BY_SKU, [desc("snapshot_date")]
    )


def price_changes(observations: DataFrame) -> DataFrame:
    """Return effective price changes between consecutive priced rows of each series."""
    old_price = col("previous_price")
    new_price = col("new_price")
    changes = _with_previous_price(observations).filter(new_price != old_price)
    return changes.withColumn("change_ratio", ratio(new_price - old_price, old_price))


def like_for_like_index(observations: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per country, with a base of 100 on its first date.

    Each link compares only series priced on both dates, so assortment changes don't affect it.
    """
    log_ratio = log(ratio(col("new_price"), col("previous_price")))
    intervals = _aggregate_by_country_and_interval(
        _with_previous_price(observations), F.sum(log_ratio).alias("log_sum")
    )
    matched_count = _sum_where(col("is_consecutive"), "rows")
    log_link = try_divide(_sum_where(col("is_consecutive"), "log_sum"), matched_count)
    links = intervals.groupBy("country_code", "snapshot_date").agg(
        matched_count.alias("matched_count"), zeroifnull(log_link).alias("log_link")
    )
    return links.select(
        "country_code",
        "snapshot_date",
        "matched_count",
        exp("log_link").alias("link_ratio"),
        (100 * exp(F.sum("log_link").over(_country_window()))).alias("price_index"),
    )


def assortment_changes(observations: DataFrame) -> DataFrame:
    """Count listed, new, relisted and delisted SKUs per country and date.

    Only distinct keys are used, so the observations need not be deduplicated.
    """
    listed = (
        observations.filter(all_not_null(*OBSERVATION_KEY))
        .select(*OBSERVATION_KEY)
        .distinct()
    )
    lagged_df = listed.withColumn(
        "previous_date", lag("snapshot_date").over(listing_window())
    )
    counts = (
        _aggregate_by_country_and_interval(lagged_df)
        .groupBy("country_code", "snapshot_date")
        .agg(
            F.sum("rows").alias("listed_skus"),
            _sum_where(isnull("previous_date"), "rows").alias("new_skus"),
            _sum_where(col("is_consecutive"), "rows").alias("stayed"),
        )
    )
    previous_sku_count = lag("listed_skus", default=0).over(_country_window())
    return counts.withColumns(
        {
            "returned_skus": col("listed_skus") - col("new_skus") - col("stayed"),
            "dropped_skus": previous_sku_count - col("stayed"),
        }
    ).drop("stayed")


def price_spikes(
    observations: DataFrame, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Find list prices at least ``factor`` times above or below their series' lower median."""
    price = col("price_local")
    median = col("usual_price")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    series = filter_priced_rows(observations, "price_local")
    return (
        with_lower_median(series, _SERIES_BY_SKU, "price_local", "usual_price")
        .filter((col("group_size") >= min_rows) & direction.isNotNull())
        .select(
            *OBSERVATION_KEY, "currency_code", price, median, direction.alias("side")
        )
    )


def filled_weekly_prices(
    observations: DataFrame, max_filled_weeks: int = 4
) -> DataFrame:
    """Resample each series to weekly prices, forward-filling up to ``max_filled_weeks`` per gap."""
    week = week_start("snapshot_date")
    next_week = week_start(lead("snapshot_date").over(_series_window()))
    weeks_to_next = coalesce(datediff(next_week, week) / 7, lit(1)).cast("int")
    week_offsets = sequence(
        lit(0), least(col("weeks_to_next") - 1, lit(max_filled_weeks))
    )
    return (
        filter_priced_rows(observations)
        .withColumn("weeks_to_next", weeks_to_next)
        .filter(col("weeks_to_next") > 0)
        .withColumn("age", explode(week_offsets))
        .select(
            *SERIES_KEY,
            date_add(week, 7 * col("age")).alias("week_start"),
            col("snapshot_date").alias("observed_date"),
            "effective_price_local",
            (col("age") > 0).alias("is_filled"),
        )
    )


def price_history_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's name, currency and prices.

    ``valid_to`` is exclusive and null for the latest version. Date gaps do not start a new version.
    """
    tracked_cols = ("product_name", "currency_code", "price_local", "sale_price_local")
    window = listing_window()
    date = col("snapshot_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct(*tracked_cols)
    version_starts = (
        observations.filter(all_not_null(*OBSERVATION_KEY))
        .withColumn("currency_code", normalize_currency("currency"))
        .withColumns(
            {
                "is_start": ~state.eqNullSafe(lag(state).over(window)),
                "previous_date": lag(date).over(window),
                "final_date": F.max(date).over(unbounded_window),
            }
        )
        .filter("is_start")
    )
    return version_starts.select(
        *LISTING_KEY,
        row_number().over(window).alias("version_no"),
        *tracked_cols,
        date.alias("valid_from"),
        lead(date).over(window).alias("valid_to"),
        coalesce(lead("previous_date").over(window), "final_date").alias("last_seen"),
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_BY_SKU).orderBy("snapshot_date")


def _country_window() -> WindowSpec:
    return Window.partitionBy("country_code").orderBy(unix_date("snapshot_date"))


def _with_previous_price(observations: DataFrame) -> DataFrame:
    """Return each priced row with the previous date and price in its series."""
    return filter_priced_rows(observations).select(
        *SERIES_KEY,
        "snapshot_date",
        lag("snapshot_date").over(_series_window()).alias("previous_date"),
        lag("effective_price_local").over(_series_window()).alias("previous_price"),
        col("effective_price_local").alias("new_price"),
    )


def _aggregate_by_country_and_interval(
    lagged_df: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate by country, date and previous date, and flag consecutive snapshot dates."""
    preceding_window = _country_window().rangeBetween(Window.unboundedPreceding, -1)
    is_consecutive = col("previous_date") == F.max("snapshot_date").over(
        preceding_window
    )
    return (
        lagged_df.groupBy("country_code", "snapshot_date", "previous_date")
        .agg(count("*").alias("rows"), *measures)
        .withColumn("is_consecutive", is_consecutive)
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
