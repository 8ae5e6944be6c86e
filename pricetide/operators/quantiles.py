"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task, and a ranking window
sorts the whole group in one task. This module instead counts equal values and assigns them to
narrow range buckets. Bucket totals identify the few buckets that contain the target positions, and
only those are sorted.

The operators work on *value counts*: group columns, ``value`` and its row count ``weight``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, lit, log, when

from pricetide.operators.joins import join_null_safe
from pricetide.sources.scratch import checkpoint

PositionRule = Callable[[Column, float], Column]

# Each bucket (band) spans 0.1% of its values' magnitude. The log of a double lies within +-745, so
# a group has at most three million buckets regardless of row count. Prices occupy a few thousand.
BANDS_PER_LOG_UNIT = 1_000
_LOG_FLOOR = -746


def linear_position(count: Column, p: float) -> Column:
    """Return the 1-based position (n-1)p+1: Hyndman and Fan (1996) type 7, NumPy's default."""
    return (count - 1) * float(p) + 1


def midpoint_position(count: Column, p: float) -> Column:
    """Return the 1-based position np+1/2, clamped to 1..n.

    This is Hyndman and Fan type 5, commonly used in box plots.
    """
    return least(greatest(count * float(p) + 0.5, lit(1.0)), count.cast("double"))


def value_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences of each non-null value per group and checkpoint the result for reuse."""
    non_null_df = df.filter(col(value_col).isNotNull())
    counts = non_null_df.groupBy(*by, col(value_col).alias("value")).agg(
        F.count("*").alias("weight")
    )
    return checkpoint(counts)


def with_positions(
    counts: DataFrame, by: Sequence[str], bucket_filter: Column | None = None
) -> DataFrame:
    """Add the ``first`` and ``last`` position of each value within its sorted group.

    Also adds ``value_count``, the group's total weight. ``bucket_filter`` is a predicate on these
    three columns, evaluated on each bucket's full position range to prune buckets before sorting.
    """
    value, weight = col("value"), col("weight")
    magnitude = floor((log(F.abs(value)) - _LOG_FLOOR) * BANDS_PER_LOG_UNIT)
    bucket = when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    bucketed_df = counts.withColumn("_band", bucket)

    group_window = Window.partitionBy(*by)
    bucket_ranges_df = (
        bucketed_df.groupBy(*by, "_band")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("last", F.sum(weight).over(group_window.orderBy("_band")))
        .withColumn("first", col("last") - weight + 1)
        .withColumn("value_count", F.sum(weight).over(group_window))
    )
    if bucket_filter is not None:
        bucket_ranges_df = bucket_ranges_df.filter(bucket_filter)
    offsets_df = bucket_ranges_df.select(
        *by, "_band", "value_count", (col("first") - 1).alias("_before")
    )

    bucket_window = (
        Window.partitionBy(*by, "_band")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(bucketed_df, offsets_df, [*by, "_band"])
        .withColumn("last", col("_before") + F.sum(weight).over(bucket_window))
        .withColumn("first", col("last") - weight + 1)
        .drop("_band", "_before")
    )


def exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    position_rule: PositionRule = linear_position,
) -> DataFrame:
    """Compute each group's ``value_count`` and a linearly interpolated quantile per probability."""
    positions = {
        name: position_rule(col("value_count"), p) for name, p in probabilities.items()
    }

    def in_range(position: Column) -> Column:
        return position.between(col("first"), col("last"))

    def interpolate_quantile(position: Column) -> Column:
        lower = F.max(when(in_range(floor(position)), col("value")))
        upper = F.max(when(in_range(ceil(position)), col("value")))
        return lower + (upper - lower) * (position - floor(position))

    bucket_filter = reduce(
        operator.or_,
        [
            in_range(floor(position)) | in_range(ceil(position))
            for position in positions.values()
        ],
    )
    return (
        with_positions(counts, by, bucket_filter)
        .groupBy(*by, "value_count")
        .agg(
            *[
                interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            ]
        )
    )
