"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from pricetide.functions.calendar import month_start
from pricetide.operators.frames import all_not_null
from pricetide.operators.ranking import rank_all
from pricetide.schemas import OBSERVATION_KEY

PERCENTILES = (25, 50, 75, 95, 98)
# The maximum relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500
# 2^14 HyperLogLog registers: 16 KB and a standard error of 0.8%.
HLL_LOG_SIZE = 14
# 2^12 retained hashes: 32 KB and a standard error below 0.008 on a proportion.
THETA_LOG_SIZE = 12
# Merge sketches in two stages so that no single task merges a sketch from every input partition.
MERGE_GROUPS = 64


def approx_price_quantiles(
    staged: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate USD price percentiles per country. Each result is an observed price."""
    price_col = "effective_price_usd"
    quantiles = percentile_approx(
        price_col, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        staged.filter(all_not_null("country_code", price_col))
        .groupBy("country_code")
        .agg(count("*").alias("value_count"), quantiles.alias("prices"))
        .select("*", posexplode("prices").alias("place", "approx_price_usd"))
        .select(
            "country_code",
            lit(list(percentiles))[col("place")].alias("percent_point"),
            "value_count",
            "approx_price_usd",
        )
    )


def assortment_sketches(observations: DataFrame) -> DataFrame:
    """Compute the row count and a storable HyperLogLog sketch of SKUs per country and month."""
    return (
        observations.filter(all_not_null(*OBSERVATION_KEY))
        .groupBy("country_code", month_start("snapshot_date").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(_sku_hash(), HLL_LOG_SIZE).alias("sku_sketch"),
        )
    )


def approx_assortment_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct SKUs from sketches at the country-month, country, month and total grains."""
    grains = lit(["country_month", "country", "month", "total"])
    return (
        sketches.cube("country_code", "month_start")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sku_sketch")).alias("approx_skus"),
        )
        .select("grain", "country_code", "month_start", "row_count", "approx_skus")
    )


def approx_frequent_labels(
    feed: DataFrame, label_col: str, min_share: float = 0.001
) -> DataFrame:
    """Find all labels with at least ``min_share`` of the labelled rows, and none below half that.

    A frequent-items sketch of capacity m has an error of at most 3.5 / m of the rows. It is sized
    for an error of ``min_share / 5``, and the threshold is midway between the two bounds.
    """
    capacity = math.ceil(3.5 / (min_share / 5))
    max_labels = math.ceil(2 / min_share)
    sketch = call_function("approx_top_k_accumulate", col(label_col), lit(capacity))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(capacity))
    top_labels = call_function("approx_top_k_estimate", col("sketch"), lit(max_labels))
    return (
        feed.filter(all_not_null(label_col))
        .groupBy(_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit(label_col).alias("_label"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(inline(top_labels).alias(label_col, "approx_count"), "total_rows")
        .filter(col("approx_count") >= 0.75 * min_share * col("total_rows"))
    )


def approx_market_overlap(observations: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the SKU sets for each pair of countries.

    Pairs are generated from one theta sketch per country, so the join is no larger than the output.
    """
    sketches = (
        observations.filter(all_not_null("country_code", "sku"))
        .groupBy("country_code", _merge_group())
        .agg(theta_sketch_agg(_sku_hash(), THETA_LOG_SIZE).alias("sketch"))
        .groupBy("country_code")
        .agg(theta_union_agg("sketch", THETA_LOG_SIZE).alias("sketch"))
    )
    markets = rank_all(sketches, ["country_code"], "number")
    markets_a = markets.toDF("number_a", "country_a", "sketch_a")
    markets_b = markets.toDF("number_b", "country_b", "sketch_b").filter(
        col("number_b") > 1
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", THETA_LOG_SIZE + 1)
    )
    return (
        markets_b.withColumn("number_a", explode(sequence(lit(1), col("number_b") - 1)))
        .join(markets_a, "number_a")
        .select(
            "country_a",
            "country_b",
            least(intersection_size / union_size, lit(1.0)).alias("approx_overlap"),
        )
    )


def _sku_hash() -> Column:
    """Hash the SKU, because sketches ignore the empty string even though it is a valid SKU."""
    return xxhash64("sku")


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS))
