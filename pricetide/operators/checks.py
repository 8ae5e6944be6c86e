"""Data quality checks. Each returns its violations, so an empty result means the check passed.

Only ``check_not_null`` treats nulls as violations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull


class DuplicateKeyError(ValueError):
    """Raised when a unique key column contains duplicate values."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their ``row_count``."""
    return _count_by_column(df.filter(col(column).isNotNull()), column).filter(
        col("row_count") > 1
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return df.filter(isnull(column))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is negative."""
    return df.filter(col(column) < 0)


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return values not in ``accepted_values``, with their ``row_count``."""
    value = col(column)
    return _count_by_column(
        df.filter(value.isNotNull() & ~value.isin(list(accepted_values))), column
    )


def check_relationship(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose foreign key ``column`` has no matching ``parent_key`` in ``parent_df``."""
    value = col(column)
    keys_df = parent_df.select(col(parent_key).alias("_parent_key"))
    return df.filter(value.isNotNull()).join(
        keys_df, value == col("_parent_key"), "left_anti"
    )


def require_unique(df: DataFrame, column: str) -> None:
    """Raise ``DuplicateKeyError`` if ``column`` contains duplicate values."""
    duplicate = check_unique(df, column).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{column} {duplicate[0]!r} occurs {duplicate.row_count} times"
        )


def _count_by_column(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("row_count"))
