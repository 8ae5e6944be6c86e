"""USD price models. All are fitted on log prices, so effects are multiplicative."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    date_add,
    exp,
    explode,
    inline,
    lit,
    log,
    regr_slope,
    sequence,
    unix_date,
)

from pricetide.operators.clustering import cluster_on_log_scale
from pricetide.operators.components import with_components
from pricetide.operators.frames import all_not_null
from pricetide.operators.joins import broadcast_if_small, join_null_safe
from pricetide.operators.least_squares import fit_effects, term
from pricetide.operators.pairwise import sum_pairwise_differences
from pricetide.operators.quantiles import value_counts
from pricetide.operators.ranking import with_lower_median
from pricetide.sources.scratch import checkpoint


def market_price_levels(staged: DataFrame, base_country: str = "US") -> DataFrame:
    """Estimate each country's list price level relative to the base country, adjusted for SKU mix.

    Uses country-product dummy regression, with one fixed effect per SKU and per country.
    Eliminating the SKU effects analytically leaves an equivalent problem on mean pairwise country
    differences, where a SKU sold in m countries has weight 1/m. This gives the exact solution in
    one pass over the data. The level is null for countries that are not connected to the base
    country through shared SKUs.
    """
    mean_log_prices = checkpoint(
        staged.filter(all_not_null("country_code", "sku") & (col("price_usd") > 0))
        .groupBy(col("sku").alias("item"), col("country_code").alias("member"))
        .agg(avg(log("price_usd")).alias("value"))
    )
    pairs = checkpoint(
        sum_pairwise_differences(mean_log_prices.withColumn("occasion", lit(0)))
    )
    country_a = col("member_a")
    country_b = col("member_b")
    effects = fit_effects(
        pairs.select(
            array(term(country_a), term(country_b, -1.0)).alias("terms"),
            (col("weighted_gap_sum") / col("weight")).alias("target"),
            "weight",
        )
    )
    countries = mean_log_prices.groupBy(col("member").alias("country_code")).agg(
        count("*").alias("sku_count")
    )
    fitted = (
        with_components(
            countries,
            "country_code",
            pairs.select(country_a.alias("left"), country_b.alias("right")),
        )
        .join(
            effects.withColumnRenamed("unknown", "country_code"), "country_code", "left"
        )
        .fillna(0.0, ["effect"])
    )
    baseline = fitted.filter(col("country_code") == base_country).select(
        "component", col("effect").alias("base_effect")
    )
    price_level = exp(col("effect") - col("base_effect"))
    return fitted.join(baseline, "component", "left").select(
        "country_code", "sku_count", price_level.alias("price_level")
    )


def expected_list_prices(report: DataFrame) -> DataFrame:
    """Return actual and predicted geometric mean list prices per category, gender and country.

    Rows in a segment share the same predictors, so fitting the segment means weighted by row count
    gives the same effects as fitting every row.
    """
    factors = ("category", "gender", "country_code")

    def build_dummy_term(factor: str) -> Column:
        return term(concat_ws("=", lit(factor), factor))

    segments = checkpoint(
        report.filter(all_not_null("category", "country_code") & (col("price_usd") > 0))
        .groupBy(*factors)
        .agg(count("*").alias("weight"), avg(log("price_usd")).alias("target"))
        .withColumn("terms", array(*map(build_dummy_term, factors)))
    )
    return (
        segments.select("*", inline("terms"))
        .join(fit_effects(segments), "unknown")
        .groupBy(*factors, col("weight").alias("row_count"))
        .agg(
            exp(F.max("target")).alias("actual_price_usd"),
            exp(F.sum("effect")).alias("expected_price_usd"),
        )
    )


def price_tiers(report: DataFrame, num_tiers: int = 3) -> DataFrame:
    """Assign each SKU a tier within its category by lower median list price. Tier 1 is cheapest."""
    priced = report.filter(all_not_null("sku", "category") & (col("price_usd") > 0))
    products = checkpoint(
        with_lower_median(priced, ["sku"], "price_usd", "typical_price_usd")
        .select("sku", "category", "typical_price_usd")
        .distinct()
    )
    price_counts = value_counts(products, ["category"], "typical_price_usd")
    tier_ranges = broadcast_if_small(
        cluster_on_log_scale(price_counts, "category", num_tiers)
    )
    return (
        join_null_safe(products, tier_ranges, ["category"])
        .filter(col("typical_price_usd").between(col("lowest"), col("highest")))
        .select(
            *products.columns,
            col("cluster").alias("tier"),
            col("centre").alias("tier_price_usd"),
        )
    )


def price_forecast(report: DataFrame, weeks: int = 4, min_points: int = 8) -> DataFrame:
    """Forecast the mean price per country and category in weekly steps using a log-linear trend."""
    price = col("effective_price_usd")
    day = unix_date("date_day")
    log_mean = col("log_mean")
    trends = (
        report.filter(
            all_not_null("date_day", "country_code", "category") & (price > 0)
        )
        .groupBy("country_code", "category", "date_day")
        .agg(log(avg(price)).alias("log_mean"))
        .groupBy("country_code", "category")
        .agg(
            count("*").alias("point_count"),
            F.max("date_day").alias("last_date"),
            avg(day).alias("mean_day"),
            avg(log_mean).alias("mean_level"),
            regr_slope(log_mean, day).alias("slope"),
        )
        .filter(col("point_count") >= min_points)
    )
    date = date_add("last_date", 7 * col("week"))
    log_forecast = col("mean_level") + col("slope") * (
        unix_date(date) - col("mean_day")
    )
    return trends.withColumn("week", explode(sequence(lit(1), lit(weeks)))).select(
        "country_code",
        "category",
        date.alias("forecast_date"),
        "point_count",
        exp(log_forecast).alias("forecast_price_usd"),
    )
