"""Profile the feed's numeric columns, treating unparsable values as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pricetide.functions.parsing import parse_number
from pricetide.operators.distributions import compute_box_stats, density, find_outliers
from pricetide.operators.frames import (
    all_not_null,
    create_small_df,
    with_columns_evaluated_once,
)
from pricetide.operators.quantiles import exact_quantiles
from pricetide.schemas import NUMERIC_COLUMNS, OBSERVATION_KEY
from pricetide.sources.scratch import checkpoint

# Percentiles used as price axis limits in charts.
AXIS_PERCENTILES = {"p95": 0.95, "p98": 0.98}


def coerce_numeric(
    feed: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Convert ``columns`` to finite doubles, replacing invalid values with null."""
    parsed_cols = {f"_{name}": parse_number(col(name)) for name in columns}
    replacements = {name: col(f"_{name}") for name in columns}
    return (
        with_columns_evaluated_once(feed, **parsed_cols)
        .withColumns(replacements)
        .drop(*parsed_cols)
    )


def count_raw_values(
    feed: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count rows (``weight``) per ``column_name`` and raw ``text``, and add the parsed ``value``.

    All downstream statistics share one scan, and parsing runs per distinct string, not per row.
    """
    return checkpoint(
        feed.unpivot(list(group_cols), list(columns), "column_name", "text")
        .groupBy(*group_cols, "column_name", "text")
        .agg(F.count("*").alias("weight"))
        .withColumn("value", parse_number(col("text")))
    )


def get_numeric_value_counts(spellings: DataFrame, column: str) -> DataFrame:
    """Return one column's value counts as input for the quantile and distribution operators."""
    return spellings.filter(
        (col("column_name") == column) & all_not_null("value")
    ).drop("text")


def axis_percentiles(spellings: DataFrame) -> DataFrame:
    """Compute the exact 95th and 98th percentiles of each column that has numeric values."""
    return exact_quantiles(
        spellings.filter(all_not_null("value")), ["column_name"], AXIS_PERCENTILES
    )


def numeric_profile(
    spellings: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return each column's numeric, null and unparsable counts, min, max and axis percentiles."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")))

    text, value = col("text"), col("value")
    counts = {
        "number_count": count_rows_where(value.isNotNull()),
        "null_count": count_rows_where(text.isNull()),
        "unparsable_count": count_rows_where(text.isNotNull() & value.isNull()),
    }
    column_stats = spellings.groupBy("column_name").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return (
        create_small_df(spellings.sparkSession, zip(columns), "column_name string")
        .join(column_stats, "column_name", "left")
        .join(axis_percentiles(spellings).drop("value_count"), "column_name", "left")
        .fillna(0, list(counts))
    )


def price_density(prices: DataFrame) -> DataFrame:
    """Compute a kernel density estimate from one price column's value counts."""
    return density(prices).withColumnRenamed("point", "price_point")


def segment_box_stats(feed: DataFrame) -> DataFrame:
    """Compute quartiles and whiskers of the local list price per raw gender label."""
    group_cols = ["gender_segment"]
    value_counts = count_raw_values(
        feed.filter(all_not_null(*group_cols)), ["price_local"], group_cols
    )
    return compute_box_stats(
        get_numeric_value_counts(value_counts, "price_local"), group_cols
    )


def segment_outliers(feed: DataFrame) -> DataFrame:
    """Return raw rows outside the whiskers of ``segment_box_stats``, with their ``side``."""
    projected = feed.select(
        *OBSERVATION_KEY, "gender_segment", "currency", "price_local"
    )
    parsed = coerce_numeric(
        projected.filter(all_not_null("gender_segment")), ["price_local"]
    )
    return find_outliers(parsed, ["gender_segment"], "price_local")
