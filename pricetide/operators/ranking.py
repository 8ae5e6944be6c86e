"""Ranking, top-k and deduplication operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from pricetide.operators.frames import create_small_df
from pricetide.operators.joins import (
    broadcast_table_if_small,
    broadcast_if_small,
    join_null_safe,
)
from pricetide.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

# Rows per task. The maximum sorts in memory at a few hundred bytes per row; below the minimum,
# a separate task is not worth the overhead.
TASK_ROWS = 1_000_000
LEAST_TASK_ROWS = 50_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in the column ``rank``.

    For ``k`` up to 1,000, Spark applies the limit in every input partition before the shuffle
    (``WindowGroupLimit, Partial``), so a skewed group shuffles only ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def dedup_by_priority(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Keep the first row per key by ``order``, treating null keys as equal.

    Hot keys are partially deduplicated before the shuffle.
    """
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def plan_partitions(df: DataFrame, column: str) -> tuple[int, list]:
    """Return the partition count for an in-memory sort of ``df`` and the hot keys in ``column``.

    A hot key has over half of ``TASK_ROWS`` rows, so there are at most about two per task. Hot
    keys are detected by sampling, which affects only how rows are routed, not the result.
    """
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count / TASK_ROWS),
        min(row_count // LEAST_TASK_ROWS, parallelism),
        1,
    )
    if row_count <= TASK_ROWS:
        return num_partitions, []
    fraction = min(200 / TASK_ROWS, 1.0)
    sample_counts = df.select(column).sample(fraction, seed=0).groupBy(column).count()
    hot_keys = sample_counts.filter(col("count") > fraction * TASK_ROWS / 2)
    return num_partitions, [value for value, _ in hot_keys.collect()]


def with_duplicate_flag(
    df: DataFrame, keys: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every row with a duplicate key.

    Only 64-bit key hashes are counted, making this a cheap prefilter for expensive steps. Hash
    collisions can cause rare false positives.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    hash_flags = hashed.groupBy("_key_hash").agg((count("*") > 1).alias(flag_col))
    flagged = join_null_safe(
        hashed, broadcast_if_small(hash_flags.filter(flag_col)), ["_key_hash"], "left"
    )
    return flagged.drop("_key_hash").fillna(False, [flag_col])


def get_dropped_duplicates(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return every row that ``dedup_by_priority`` drops, including exact duplicates.

    These rows cannot be filtered out before the shuffle, so keys are salted to avoid skew: rows
    are ranked within their input partition, then only each partition's top row is ranked per key.
    """

    def is_first(salt: Column) -> Column:
        return F.row_number().over(Window.partitionBy(*keys, salt).orderBy(*order)) == 1

    partition_id = col("_heat")
    is_first_in_partition = col("_won_heat")
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_won_heat", is_first(partition_id))
        .withColumn(
            "_won",
            is_first_in_partition
            & is_first(when(~is_first_in_partition, partition_id)),
        )
        .filter(~col("_won"))
        .select(df.columns)
    )


def with_lower_median(
    df: DataFrame, keys: Sequence[str], value: str, median_col: str
) -> DataFrame:
    """Add ``group_size`` and ``median_col``, the group's sorted value at position ceil(n / 2).

    Each group is sorted in a single task, so use this for groups bounded by the number of dates,
    such as one listing's observations. Otherwise use ``quantiles.exact_quantiles``.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = col("_position") == ceil(col("group_size") / 2)
    return (
        df.withColumns(
            {
                "_position": F.row_number().over(ordered_window),
                "group_size": count("*").over(unbounded_window),
            }
        )
        .withColumn(
            median_col, F.max(when(is_median, col(value))).over(unbounded_window)
        )
        .drop("_position")
    )


def top_k(df: DataFrame, order: SortOrder, k: int, rank: str) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based row number in a leading column ``rank``.

    Each task keeps its local top ``k``; the window runs only on the final ``k`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias(rank), "*")


def rank_all(df: DataFrame, order: SortOrder, rank: str) -> DataFrame:
    """Prepend a global 1-based row number as ``rank`` without shuffling to a single partition.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    The input is checkpointed first because a recomputed mean may differ in its last bit and move
    its row to another range.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(checkpoint(df).orderBy(*order).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_slot"), count("*")).collect()
    )
    offsets, next_rank = [], 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_rank - first_row_id))
        next_rank += row_count
    offsets_df = broadcast_table_if_small(
        create_small_df(df.sparkSession, offsets, "_partition int, _shift bigint")
    )
    row_number = (col("_slot") + col("_shift")).cast("int")
    return sorted_df.join(offsets_df, "_partition", "left").select(
        row_number.alias(rank), *df.columns
    )
