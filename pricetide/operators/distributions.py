"""Box plot statistics, histograms and kernel density estimates computed from value counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from pricetide.operators.frames import create_small_df
from pricetide.operators.joins import broadcast_if_small, join_null_safe
from pricetide.operators.quantiles import (
    PositionRule,
    exact_quantiles,
    linear_position,
    value_counts,
)

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Prices often lie exactly on a fence. This fraction of the IQR absorbs floating-point error.
FENCE_TOLERANCE = 1e-9

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
NEGLIGIBLE_DENSITY = 1e-100


def compute_box_stats(
    counts: DataFrame, by: Sequence[str], position_rule: PositionRule = linear_position
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each group.

    Whiskers extend to the furthest values within 1.5 * IQR of the box and never end inside it.
    """
    value = col("value")
    is_inlier = value.between(col("lower_fence"), col("upper_fence"))
    return (
        join_null_safe(counts, _compute_fences(counts, by, position_rule), by)
        .groupBy(*by, "value_count", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, value)), "q1").alias("lower_whisker"),
            greatest(F.max(when(is_inlier, value)), "q3").alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("outlier_count"),
        )
    )


def find_outliers(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    position_rule: PositionRule = linear_position,
) -> DataFrame:
    """Return rows outside their group's whiskers, with their ``side``. Scans ``df`` twice."""
    fences_df = _compute_fences(value_counts(df, by, value_col), by, position_rule)
    is_low = col(value_col) < col("lower_fence")
    is_high = col(value_col) > col("upper_fence")
    return (
        join_null_safe(df, broadcast_if_small(fences_df), by)
        .filter(is_low | is_high)
        .select(*df.columns, when(is_low, "low").otherwise("high").alias("side"))
    )


def compute_histogram(counts: DataFrame, bins: int | None = None) -> DataFrame:
    """Compute an equal-width histogram for a single group, including empty bins.

    The last bin includes the maximum. If ``bins`` is omitted, it is derived from the sample size
    and spread.
    """
    spark = counts.sparkSession
    group_cols = [name for name in counts.columns if name not in ("value", "weight")]
    probabilities = {"lowest": 0.0, "q1": 0.25, "q3": 0.75, "highest": 1.0}
    stats = exact_quantiles(counts, group_cols, probabilities).first()
    if stats is None:
        schema = "bin_index int, bin_start double, bin_end double, value_count bigint"
        return create_small_df(spark, [], schema)

    # Halving is exact and prevents overflow when subtracting very large values.
    half_min = stats.lowest / 2
    half_range = stats.highest / 2 - half_min
    if half_range == 0:
        bins = 1
    elif bins is None:
        bins = choose_bin_count(
            stats.value_count, half_range, stats.q3 / 2 - stats.q1 / 2
        )
    half_width = half_range / bins

    raw_index = floor(try_divide(col("value") / 2 - half_min, lit(half_width)))
    bin_counts_df = counts.groupBy(least(raw_index, lit(bins - 1)).alias("id")).agg(
        F.sum("weight").alias("value_count")
    )
    index = col("id")
    bin_end = when(index == bins - 1, stats.highest).otherwise(
        2 * (half_min + (index + 1) * half_width)
    )
    return (
        spark.range(bins)
        .join(bin_counts_df, "id", "left")
        .select(
            index.cast("int").alias("bin_index"),
            (2 * (half_min + index * half_width)).alias("bin_start"),
            bin_end.alias("bin_end"),
            zeroifnull("value_count").alias("value_count"),
        )
    )


def choose_bin_count(count: int, value_range: float, iqr: float) -> int:
    """Return the Freedman-Diaconis bin count.

    The result is capped at twice the square-root rule, with Sturges' rule as a lower bound.
    """
    fd_bins = value_range / iqr * math.cbrt(count) / 2 if iqr else math.inf
    return math.ceil(max(math.log2(count) + 1, min(2 * math.sqrt(count), fd_bins)))


def density(counts: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate for a single group, using Scott's bandwidth.

    The density is evaluated exactly on an evenly spaced grid from the minimum to the maximum value.
    Each distinct value contributes only to grid points within the kernel cutoff. The result is
    empty if there are fewer than two distinct values.
    """
    spark = counts.sparkSession
    value, weight = col("value"), col("weight")
    count, total, min_value, max_value = counts.agg(
        F.sum(weight), F.sum(weight * value), F.min(value), F.max(value)
    ).first()
    if min_value == max_value:
        return create_small_df(
            spark, [], "point_index int, point double, density double"
        )

    step = (max_value - min_value) / (num_points - 1)
    # Scale deviations by the grid step so their squares neither overflow nor underflow.
    (sum_squares,) = counts.agg(
        F.sum(weight * ((value - total / count) / step) ** 2)
    ).first()
    bandwidth = step * math.sqrt(sum_squares / (count - 1)) * count ** (-1 / 5)

    index = col("id")
    point = when(index == num_points - 1, max_value).otherwise(min_value + index * step)
    grid_position = (value - min_value) / step
    radius = KERNEL_CUTOFF * bandwidth / step
    nearby_indices = sequence(
        greatest(floor(grid_position - radius), lit(0)),
        least(ceil(grid_position + radius), lit(num_points - 1)),
    )
    distance = (point - value) / bandwidth
    kernel_sums_df = (
        counts.select(value, weight, explode(nearby_indices).alias("id"))
        .groupBy("id")
        .agg(F.sum(weight * exp(-distance * distance / 2)).alias("mass"))
    )
    estimate = col("mass") / (count * bandwidth * math.sqrt(2 * math.pi))
    return (
        spark.range(num_points)
        .join(kernel_sums_df, "id", "left")
        .select(
            index.cast("int").alias("point_index"),
            point.alias("point"),
            when(estimate >= NEGLIGIBLE_DENSITY, estimate)
            .otherwise(0.0)
            .alias("density"),
        )
    )


def _compute_fences(
    counts: DataFrame, by: Sequence[str], position_rule: PositionRule
) -> DataFrame:
    margin = (WHISKER_IQR_MULTIPLIER + FENCE_TOLERANCE) * (col("q3") - col("q1"))
    return exact_quantiles(counts, by, QUARTILES, position_rule).withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )
