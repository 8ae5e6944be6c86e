"""Pairwise comparisons between members of a small set, such as markets, over many shared items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)


def sum_pairwise_differences(df: DataFrame) -> DataFrame:
    """Sum the differences between members over the (item, occasion) combinations they share.

    ``df`` must have one ``value`` per ``item``, ``occasion`` and ``member``, with no nulls.
    Returns one row per pair ``member_a`` < ``member_b`` with at least one shared combination:

    - ``shared_count`` and ``shared_items``: the number of shared combinations and distinct items;
    - ``gap_sum``: the sum of a's value minus b's;
    - ``weight`` and ``weighted_gap_sum``: totals that weight a combination of m members by 1/m.

    Rows are shuffled once, by item. Pairs are generated only from the members in each combination
    and aggregated within the partition, so they are never shuffled and absent members add no cost.
    """
    members = col("members")
    difference = col("a.value") - col("b.value")
    per_item_df = (
        df.repartition("item")
        .groupBy("item", "occasion")
        .agg(sort_array(collect_list(struct("member", "value"))).alias("members"))
        .select("item", members, posexplode(members).alias("place", "b"))
        .select(
            "item",
            "b",
            (1 / size(members)).alias("share"),
            explode(F.slice(members, 1, "place")).alias("a"),
        )
        .groupBy(
            "item", col("a.member").alias("member_a"), col("b.member").alias("member_b")
        )
        .agg(
            count("*").alias("shared_count"),
            lit(1).alias("shared_items"),
            F.sum(difference).alias("gap_sum"),
            F.sum("share").alias("weight"),
            F.sum(difference * col("share")).alias("weighted_gap_sum"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in per_item_df.columns[3:]]
    return per_item_df.groupBy("member_a", "member_b").agg(*sum_exprs)
