"""Compare the schemas and contents of raw warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    sort_array,
    when,
)

from pricetide.operators.frames import quoted_col, create_small_df, union_all
from pricetide.sources.warehouse import Warehouse


def table_inventory(warehouse: Warehouse, schema: str, pattern: str = "*") -> DataFrame:
    """List the tables in ``schema`` that match a glob pattern, with their column and row counts."""
    output_schema = "table_name string, column_count int, row_count bigint"
    counts = [
        df.agg(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, df in _read_matching_tables(warehouse, schema, pattern).items()
    ]
    return union_all([create_small_df(warehouse.spark, [], output_schema), *counts])


def schema_matrix(warehouse: Warehouse, schema: str, pattern: str) -> DataFrame:
    """Return the data type and non-null count per table for every column in any matching table.

    Both are null where the table lacks the column. Each table is scanned once.
    """
    tables = _read_matching_tables(warehouse, schema, pattern)
    counts_schema = "column_name string, table_name string, non_null_count bigint"
    non_null_counts = union_all(
        [
            create_small_df(warehouse.spark, [], counts_schema),
            *map(_count_non_nulls, tables, tables.values()),
        ]
    )
    return _build_column_matrix(warehouse, tables).join(
        non_null_counts, ["column_name", "table_name"], "left"
    )


def schema_drift(warehouse: Warehouse, schema: str, pattern: str) -> DataFrame:
    """Find columns present in some matching tables but missing from others. No data is read."""
    missing_table = when(isnull("data_type"), col("table_name"))
    return (
        _build_column_matrix(
            warehouse, _read_matching_tables(warehouse, schema, pattern)
        )
        .groupBy("column_name")
        .agg(
            count("data_type").alias("present_count"),
            count(missing_table).alias("missing_count"),
            array_join(sort_array(collect_list(missing_table)), ",").alias(
                "missing_tables"
            ),
        )
        .filter(col("missing_count") > 0)
    )


def _read_matching_tables(
    warehouse: Warehouse, schema: str, pattern: str
) -> dict[str, DataFrame]:
    names = [name for name in warehouse.tables(schema) if fnmatchcase(name, pattern)]
    return {name: warehouse.read(f"{schema}.{name}") for name in names}


def _build_column_matrix(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    dtypes_by_table = {name: dict(df.dtypes) for name, df in tables.items()}
    columns = sorted(set().union(*dtypes_by_table.values()))
    dtypes_df = create_small_df(
        warehouse.spark,
        dtypes_by_table.items(),
        "name string, types map<string, string>",
    )
    column_name = explode(lit(columns).cast("array<string>")).alias("column_name")
    return dtypes_df.select(column_name, "*").select(
        "column_name",
        col("name").alias("table_name"),
        col("types")[col("column_name")].alias("data_type"),
    )


def _count_non_nulls(table: str, rows: DataFrame) -> DataFrame:
    counts = map_from_arrays(
        lit(rows.columns), array(*[count(quoted_col(name)) for name in rows.columns])
    )
    return rows.agg(counts.alias("counts")).select(
        lit(table).alias("table_name"),
        explode("counts").alias("column_name", "non_null_count"),
    )
