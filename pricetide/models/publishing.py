"""Publish models to the warehouse: table names, storage layouts and pre-commit quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame

from pricetide.models import marts
from pricetide.models.rates import get_latest_rates
from pricetide.models.staging import (
    PRICE_CAP,
    DetailLevel,
    PartitionStrategy,
    is_partitioned_by_product,
    malformed_rows,
    stage_prices,
)
from pricetide.operators.checks import require_unique
from pricetide.session import run_concurrently
from pricetide.sources.rate_payloads import parse_fx_payloads
from pricetide.sources.scratch import materialized_by_partition
from pricetide.sources.warehouse import TableLayout, TableVersion, Warehouse

RATE_SEED = "seed_files.fx_rates"
RATES = "seed.fx_rates"
MALFORMED_ROWS = "quarantine.feed_rows"
STAGING_VIEW = "stage_prices"
DIM_PRODUCT = "mart.dim_product"
DIM_GEOGRAPHY = "mart.dim_geography"
FACT = "mart.fct_daily_prices"

UNIQUE_KEYS = {DIM_PRODUCT: "product_key", DIM_GEOGRAPHY: "geography_key"}
# Date filters use partition pruning; key filters skip files and row groups using their statistics.
LAYOUTS = {
    FACT: TableLayout(
        partition_by="date_day", cluster_by=("product_key", "geography_key")
    )
}


def publish_rates(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Overwrite the CSV seed with the latest valid rates, then load it into the lookup table."""
    write_fx_seed(warehouse, get_latest_rates(parse_fx_payloads(payloads)))
    return load_fx_seed(warehouse)


def write_fx_seed(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Replace the seed, a CSV file headed ``currency_code,to_usd_rate`` that people can read."""
    seed = rates.select("currency_code", "to_usd_rate").hint("rebalance")
    return warehouse.publish(RATE_SEED, seed, TableLayout(file_format="csv"))


def load_fx_seed(warehouse: Warehouse) -> DataFrame:
    """Overwrite the lookup table with the seed, read using its declared schema."""
    return warehouse.publish(RATES, warehouse.read(RATE_SEED))


def quarantine_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Quarantine malformed rows with their raw values and drop reason, to be fixed upstream."""
    return warehouse.publish(MALFORMED_ROWS, malformed_rows(feed).hint("rebalance"))


def publish_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Fully refresh marts. Nothing is committed if a write or dimension uniqueness check fails."""

    def write_and_audit(name: str) -> TableVersion:
        draft = warehouse.draft(name, tables[name], LAYOUTS.get(name, TableLayout()))
        if name in UNIQUE_KEYS:
            require_unique(warehouse.read_version(draft), UNIQUE_KEYS[name])
        return draft

    for draft in run_concurrently(
        warehouse.spark, [partial(write_and_audit, name) for name in tables]
    ):
        warehouse.commit(draft)


def publish_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one mart and return the published table."""
    publish_tables(warehouse, {name: df})
    return warehouse.read(name)


def staged_for_marts(
    feed: DataFrame,
    rates: DataFrame,
    detail: DetailLevel,
    price_cap: int | None = PRICE_CAP,
) -> AbstractContextManager[DataFrame]:
    """Temporarily materialize the staged feed so the fact table write needs no extra shuffle."""
    staged = stage_prices(
        feed, rates, detail, price_cap, PartitionStrategy.PRODUCT_RANGE
    )
    return materialized_by_partition(staged)


def publish_fact(warehouse: Warehouse, feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Overwrite only the fact table and return it. Staging is not materialized for small feeds."""
    if not is_partitioned_by_product(feed, PartitionStrategy.PRODUCT_RANGE):
        staged = stage_prices(feed, rates, DetailLevel.PRICES)
        return publish_mart(warehouse, FACT, marts.fct_daily_prices(staged))
    with staged_for_marts(feed, rates, DetailLevel.PRICES) as staged:
        return publish_mart(warehouse, FACT, marts.fct_daily_prices(staged))


def publish_star(warehouse: Warehouse, staged: DataFrame) -> None:
    """Overwrite all three marts. ``staged`` is read once per mart; see ``staged_for_marts``."""
    publish_tables(
        warehouse,
        {
            DIM_PRODUCT: marts.dim_product(staged),
            DIM_GEOGRAPHY: marts.dim_geography(staged),
            FACT: marts.fct_daily_prices(staged),
        },
    )


def read_report(warehouse: Warehouse) -> DataFrame:
    """Build the report table from the published marts."""
    return marts.star_join(*map(warehouse.read, (FACT, DIM_PRODUCT, DIM_GEOGRAPHY)))
