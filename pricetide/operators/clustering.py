"""Optimal one-dimensional k-means for groups of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, log

from pricetide.operators.quantiles import with_positions
from pricetide.session import ship_to_executors


def cluster_on_log_scale(
    counts: DataFrame,
    by: str,
    k: int,
    cell_width: float = 0.004,
    cell_fraction: float = 1 / 1024,
) -> DataFrame:
    """Cluster each group's positive values into ``k`` ranges, minimizing squared log distance.

    Takes value counts. Returns ``by``, ``cluster`` (1-based, ascending), and each cluster's
    ``lowest`` value, ``highest`` value and geometric mean ``centre``. A group with fewer than ``k``
    distinct values gets one cluster per value. Spark pre-aggregates each group into a few thousand
    cells, and dynamic programming finds the optimal boundaries between them, so there is no random
    seed and no risk of a local optimum.

    A cell is at most ``cell_width`` wide on the log scale and holds at most ``cell_fraction`` of
    its group's distinct values. In a low-cardinality group, each value gets its own cell.
    """
    value, weight = col("value"), col("_rows")
    distinct_df = counts.select(
        by, value, col("weight").alias("_rows"), lit(1).alias("weight")
    )
    fraction_below = (col("first") - 1) / col("value_count")
    cells_df = (
        with_positions(distinct_df, [by])
        .groupBy(
            by, floor(log(value) / cell_width), floor(fraction_below / cell_fraction)
        )
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.sum(weight).alias("weight"),
            F.sum(weight * log(value)).alias("log_sum"),
        )
        .select(by, "lowest", "highest", "weight", "log_sum")
    )
    schema = cells_df.withColumn("cluster", lit(None).cast("int")).schema
    return (
        cells_df.groupBy(by)
        .applyInArrow(lambda group: _assign_cells(group, k), schema)
        .groupBy(by, "cluster")
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            exp(F.sum("log_sum") / F.sum("weight")).alias("centre"),
        )
    )


@ship_to_executors
def _assign_cells(cells: pa.Table, k: int) -> pa.Table:
    cells = cells.sort_by("lowest")
    weights = cells["weight"].to_numpy()
    log_sums = cells["log_sum"].to_numpy()
    starts = _find_cluster_starts(weights, log_sums, min(k, len(cells)))
    cluster_ids = np.searchsorted(starts, np.arange(len(cells)), side="right")
    return cells.append_column("cluster", pa.array(cluster_ids, pa.int32()))


def _find_cluster_starts(weights: np.ndarray, sums: np.ndarray, k: int) -> list[int]:
    """Return the index of the first cell in each cluster.

    Minimizing the within-cluster sum of squares is equivalent to maximizing the total of
    (sum * sum / weight) over clusters. ``best_scores[end]`` is that maximum for the cells before
    ``end``.
    """
    num_cells = len(weights)
    centred_sums = sums - weights * (sums.sum() / weights.sum())
    cum_weights, cum_sums = (
        np.append(0, np.cumsum(values)) for values in (weights, centred_sums)
    )
    best_scores = np.append(0.0, np.full(num_cells, -np.inf))
    backpointers = np.zeros((k, num_cells + 1), int)
    for best_starts in backpointers:
        next_scores = np.full(num_cells + 1, -np.inf)
        for end in range(1, num_cells + 1):
            segment_sums = cum_sums[end] - cum_sums[:end]
            scores = best_scores[:end] + segment_sums**2 / (
                cum_weights[end] - cum_weights[:end]
            )
            best_starts[end] = scores.argmax()
            next_scores[end] = scores[best_starts[end]]
        best_scores = next_scores
    starts = [num_cells]
    for best_starts in backpointers[::-1]:
        starts.insert(0, best_starts[starts[0]])
    return starts[:-1]
