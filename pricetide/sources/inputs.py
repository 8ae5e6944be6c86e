"""Readers for the input tables, each stored as a Parquet file or directory under ``data_dir``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.sources.csv_format import STRICT_READ_OPTIONS
from pricetide.sources.landing import land_files
from pricetide.sources.scans import read_in_small_splits
from pricetide.sources.scratch import scratch_folder


def raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the global price feed using its stored schema, so missing columns can be detected."""
    return read_in_small_splits(
        spark, lambda reader: reader.parquet(f"{data_dir}/raw_prices.parquet")
    )


def price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed rows delivered as messages. Rows with the same ``update_id`` are duplicates."""
    return read_in_small_splits(
        spark, lambda reader: reader.parquet(f"{data_dir}/price_updates.parquet")
    )


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the undated exchange-rate lookup (USD per currency unit)."""
    return spark.read.schema(schemas.RATE_SCHEMA).parquet(
        f"{data_dir}/fx_rates.parquet"
    )


def read_fx_seed(spark: SparkSession, path: str) -> DataFrame:
    """A rate lookup kept by hand, as a CSV file headed ``currency_code,to_usd_rate``."""
    return (
        spark.read.schema(schemas.RATE_SCHEMA).options(**STRICT_READ_OPTIONS).csv(path)
    )


def fx_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored responses from the exchange-rate service."""
    return spark.read.schema(schemas.PAYLOAD_SCHEMA).parquet(
        f"{data_dir}/fx_payloads.parquet"
    )


def market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file names and header lines of the per-market extracts."""
    return spark.read.schema(schemas.FILE_SCHEMA).parquet(
        f"{data_dir}/market_files.parquet"
    )


def market_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV records of the per-market extracts."""
    path = f"{data_dir}/market_file_records.parquet"
    return spark.read.schema(schemas.RECORD_SCHEMA).parquet(path)


@contextmanager
def landed_market_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a landing directory containing the per-market extract files, and delete it on exit."""
    with scratch_folder(spark, "landing") as landing_dir:
        land_files(
            market_files(spark, data_dir),
            market_file_records(spark, data_dir),
            landing_dir,
        )
        yield landing_dir


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users' dashboard filter selections."""
    return spark.read.schema(schemas.REQUEST_SCHEMA).parquet(
        f"{data_dir}/filter_requests.parquet"
    )
