"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.operators.frames import create_small_df
from pricetide.sources.warehouse import Warehouse
from pricetide.sql_forms import expand_sql_references, load_sql_form

TABLES = (
    "raw_prices",
    "price_updates",
    "market_files",
    "market_file_records",
    "fx_rates",
    "fx_payloads",
    "filter_requests",
)

_DEFAULT_FEED_ROW = {
    "snapshot_date": "2024-01-01",
    "country_code": "US",
    "sku": "A",
    "product_name": "Runner",
    "category": "FOOTWEAR",
    "subcategory": "Running Shoes",
    "gender_segment": "MEN",
    "currency": "USD",
    "price_local": "100",
    "sale_price_local": None,
    "discount_pct": "0",
    "size_count": "10",
    "available_size_count": "10",
    "record_source": "shop",
}


def make_feed_row(**changes: str | None) -> tuple:
    """Build a default feed row with the given fields overridden."""
    assert changes.keys() <= _DEFAULT_FEED_ROW.keys()
    return tuple((_DEFAULT_FEED_ROW | changes).values())


def make_update_row(
    update_id: int, delivered_at: str = "2024-02-01 10:00", **changes: str | None
) -> tuple:
    return update_id, parse_utc(delivered_at), *make_feed_row(**changes)


def parse_utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_feed_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, schemas.FEED_SCHEMA)


def make_updates_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, schemas.UPDATE_SCHEMA)


def make_rates_df(spark: SparkSession, **rates: float | None) -> DataFrame:
    return create_small_df(spark, rates.items(), schemas.RATE_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a statement and return its sorted rows, expanding ``${name}`` references to SQL forms."""
    return _sort_rows(_to_tuples(run_sql(expand_sql_references(statement), data_dir)))


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the SQL form of ``name``."""
    expected = run_sql(load_sql_form(name), data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(_to_tuples(result.toArrow()), _to_tuples(expected))


def list_data_files(warehouse: Warehouse, table: str) -> set[Path]:
    """Return the Parquet file paths of a table's current version."""
    return {
        Path(unquote(urlsplit(uri).path)) for uri in warehouse.read(table).inputFiles()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty(120_000)
    initial_count = status_store.executionsCount()
    yield plans
    listener_bus.waitUntilEmpty(120_000)
    executions = status_store.executionsList(initial_count, 2**31 - 1).iterator()
    while executions.hasNext():
        plans.append(executions.next().physicalPlanDescription())


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows, comparing float columns last so rounding error cannot reorder otherwise distinct rows."""
    rows = [tuple(row) for row in rows]
    has_floats = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(has_floats)), key=has_floats.__getitem__)
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in column_order],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
