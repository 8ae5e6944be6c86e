"""Hash-based surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    lit,
    md5,
    substring,
    unhex,
    when,
)

from pricetide.session import memoize_per_context

# Separator and null placeholder for surrogate keys. Changing either invalidates stored keys.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


@memoize_per_context
def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the given columns. The result is never null.

    The key depends only on the row, so the fact table can be built without joining its dimensions.
    """
    parts = [coalesce(col(name).cast("string"), lit(NULL_KEY_PART)) for name in columns]
    return md5(concat_ws(KEY_SEPARATOR, *parts))


def product_key() -> Column:
    """Return the surrogate key for a row's SKU."""
    return surrogate_key("sku")


def geography_key() -> Column:
    """Return the surrogate key for a row's country and currency, without normalising either."""
    return surrogate_key("country_code", "currency")


def hash_range_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Map a hex hash to one of ``num_buckets`` equal-width ranges, numbered from 0."""
    prefix = conv(substring(key, 1, 6), 16, 10).cast("long")
    return floor(prefix * num_buckets / 16**6).cast("int")


def compact_key(key: Column) -> Column:
    """Encode a string key as binary, preserving equality and halving the size of MD5 hex keys.

    Other strings are padded to more than the 16 bytes of a digest, so distinct keys never collide.
    """
    padded = concat(key.cast("binary"), lit(bytes(17)))
    return when(key.rlike(r"^[0-9a-f]{32}\z"), unhex(key)).otherwise(padded)
