"""Exchange-rate lookup and USD conversion. Each currency uses a single rate for all dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from pricetide.functions.labels import normalize_currency
from pricetide.functions.prices import invert_fx_quote
from pricetide.operators.joins import broadcast_table_if_small
from pricetide.session import memoize_per_context

BASE_CURRENCY = "USD"

USD_COLUMNS = {
    "price_local": "price_usd",
    "sale_price_local": "sale_price_usd",
    "effective_price_local": "effective_price_usd",
}


def get_latest_rates(quotes: DataFrame) -> DataFrame:
    """Return USD-per-unit rates from the latest non-empty fetch, with no fallback to older ones."""
    latest_fetch = quotes.agg(max_by("fetch_id", struct("fetched_at", "fetch_id")))
    return quotes.filter(col("fetch_id") == latest_fetch.scalar()).select(
        "currency_code", invert_fx_quote(col("units_per_usd")).alias("to_usd_rate")
    )


def normalize_rates(rates: DataFrame) -> DataFrame:
    """Normalize the lookup table's currency codes. The result may contain duplicate codes."""
    return rates.select(
        normalize_currency("currency_code").alias("currency_code"), "to_usd_rate"
    )


def join_fx_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join ``to_usd_rate`` on normalized ``currency``; unmatched rows get null.

    Codes that collide after normalization produce duplicate rows, which uniqueness checks report.
    """
    join_condition = normalize_currency("currency") == col("currency_code")
    return df.join(
        broadcast_table_if_small(normalize_rates(rates)), join_condition, "left"
    ).drop("currency_code")


@memoize_per_context
def usd_rate() -> Column:
    """Return the rate added by ``join_fx_rates``. A missing rate is 1.0 for USD, otherwise null."""
    return coalesce(
        "to_usd_rate", when(normalize_currency("currency") == BASE_CURRENCY, 1.0)
    )


def convert_to_usd(df: DataFrame) -> DataFrame:
    """Add unrounded list, sale and effective prices in USD, and drop ``to_usd_rate``."""
    return df.withColumns(_usd_amounts()).drop("to_usd_rate")


@memoize_per_context
def _usd_amounts() -> dict[str, Column]:
    # Adding 0.0 normalizes the -0.0 produced by a negative price and a zero rate.
    return {
        usd_col: col(local_col) * usd_rate() + 0.0
        for local_col, usd_col in USD_COLUMNS.items()
    }
