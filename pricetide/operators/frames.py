"""General-purpose DataFrame helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it supports pushdown."""
    return reduce(operator.and_, [col(name).isNotNull() for name in columns])


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced.

    With ``withColumns``, Spark inlines an expression into every filter that references it, so
    expensive parsing runs several times. The output of a single-row generator is not inlined.
    """
    record = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(record)))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` from query plan statistics."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into exactly one row; empty inputs give nulls."""
    union_df = union_all(dfs)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame for metadata or model parameters.

    The data is passed through Arrow, so Spark knows its size and starts no Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
