"""Profile keys, labels and missing values in the raw feed, without normalising strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from pricetide.functions.parsing import parse_number
from pricetide.operators.frames import all_not_null
from pricetide.operators.ranking import rank_all, top_k
from pricetide.schemas import OBSERVATION_KEY

IDENTIFYING_COLUMNS = (*OBSERVATION_KEY, "product_name")


def count_labels(feed: DataFrame, label_col: str) -> DataFrame:
    """Return the ``row_count`` for each value of ``label_col``, including null."""
    return feed.groupBy(label_col).agg(count("*").alias("row_count"))


def rank_by_frequency(counts: DataFrame, label_col: str) -> DataFrame:
    """Add ``frequency_rank`` to label counts, most frequent first."""
    return rank_all(
        counts, [desc("row_count"), asc_nulls_last(label_col)], "frequency_rank"
    )


def category_counts(feed: DataFrame) -> DataFrame:
    """Count rows per non-null category, most frequent first."""
    return rank_by_frequency(
        count_labels(feed.filter(all_not_null("category")), "category"), "category"
    )


def most_frequent(counts: DataFrame, label_col: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent labels."""
    return top_k(counts, [desc("row_count"), asc_nulls_last(label_col)], k, "list_rank")


def least_frequent(counts: DataFrame, label_col: str, k: int = 20) -> DataFrame:
    """Return the ``k`` least frequent labels, which often include misspellings."""
    return top_k(counts, [asc("row_count"), asc_nulls_last(label_col)], k, "list_rank")


def label_extremes(counts: DataFrame, label_col: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most and ``k`` least frequent labels, distinguished by ``list_name``."""
    top = most_frequent(counts, label_col, k).select(lit("top").alias("list_name"), "*")
    bottom = least_frequent(counts, label_col, k).select(
        lit("bottom").alias("list_name"), "*"
    )
    return top.unionByName(bottom)


def null_profile(
    feed: DataFrame, columns: Sequence[str] = IDENTIFYING_COLUMNS
) -> DataFrame:
    """Return the null count and percentage for each of ``columns`` that contains nulls."""
    null_count = col("null_count")
    return (
        feed.agg(
            count("*").alias("_rows"), *[count_if(isnull(c)).alias(c) for c in columns]
        )
        .unpivot("_rows", list(columns), "column_name", "null_count")
        .filter(null_count > 0)
        .select(
            "column_name",
            null_count,
            (100.0 * null_count / col("_rows")).alias("null_percent"),
        )
    )


def duplicate_summary(feed: DataFrame) -> DataFrame:
    """Return a single row with duplicate counts and the smallest SKU that has a duplicate key."""
    total_rows = coalesce(F.sum("count"), lit(0))
    return (
        feed.groupBy(*OBSERVATION_KEY)
        .count()
        .agg(
            total_rows.alias("total_rows"),
            count("*").alias("distinct_keys"),
            (total_rows - count("*")).alias("surplus_rows"),
            F.min(when(col("count") > 1, col("sku"))).alias("first_repeated_sku"),
        )
    )


def lookup_sku(feed: DataFrame, sku: str | Column) -> DataFrame:
    """Return all raw rows for a SKU. The predicate is pushed down to the file scan."""
    return feed.filter(col("sku") == sku)


def duplicate_drilldown(feed: DataFrame, summary: DataFrame) -> DataFrame:
    """Return all raw rows for the SKU from ``duplicate_summary``; empty if keys are unique."""
    return lookup_sku(feed, summary.select("first_repeated_sku").scalar())


def count_implausible_prices(feed: DataFrame) -> DataFrame:
    """Count sale prices above list price, and zero, null or unparsable list prices, in one row."""
    list_price = parse_number(col("price_local"))
    sale_price = parse_number(col("sale_price_local"))
    return feed.agg(
        count_if(sale_price > list_price).alias("sale_above_list"),
        count_if(coalesce(list_price, lit(0.0)) == 0).alias("zero_or_missing_price"),
    )
