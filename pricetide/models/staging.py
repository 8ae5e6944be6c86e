"""Validate and deduplicate the raw feed into one typed observation per date, country and SKU."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    isnull,
    lit,
    pmod,
    struct,
    trim,
    try_to_date,
    unix_date,
    when,
)

from pricetide.functions.keys import hash_range_bucket, product_key, surrogate_key
from pricetide.functions.labels import normalize_gender
from pricetide.functions.parsing import NO_PRICE, parse_day, parse_price
from pricetide.functions.prices import effective_price
from pricetide.models.rates import convert_to_usd, join_fx_rates
from pricetide.operators.frames import (
    estimate_input_bytes,
    require_columns,
    with_columns_evaluated_once,
)
from pricetide.operators.ranking import dedup_by_priority, plan_partitions
from pricetide.schemas import OBSERVATION_KEY, REQUIRED_COLUMNS
from pricetide.session import memoize_per_context

# List prices at or above this value are treated as errors, regardless of currency.
PRICE_CAP = 100_000

# Reasons for dropping a raw row. The first three mark it as malformed.
BAD_DATE = "bad_snapshot_date"
BAD_PRICE = "bad_price_local"
BAD_SALE_PRICE = "bad_sale_price_local"
NO_LIST_PRICE = "no_list_price"
OVER_CAP = "over_price_cap"
DUPLICATE = "duplicate"
MALFORMED_REASONS = (BAD_DATE, BAD_PRICE, BAD_SALE_PRICE)

UPDATE_COLUMNS = ("update_id", "delivered_at")

# Up to this input size, counting rows to plan partitions costs more than it saves.
SMALL_FEED_BYTES = 1024**2

# Shuffle data compresses better with low-cardinality columns grouped ahead of free-text columns.
_LOW_CARDINALITY_COLUMNS = (
    "snapshot_date",
    "country_code",
    "currency",
    "record_source",
    "category",
    "gender_segment",
)

_STAGED_COLUMN_ORDER = (
    "observation_id",
    *OBSERVATION_KEY,
    "product_name",
    "category",
    "subcategory",
    "gender",
    "currency",
    "price_local",
    "sale_price_local",
    "effective_price_local",
    "price_usd",
    "sale_price_usd",
    "effective_price_usd",
    "record_source",
)


class DetailLevel(Enum):
    """The observation columns a job needs, which also act as deduplication tie-breakers.

    Each level is a prefix of the next, so all levels give the same values for shared columns.
    Lower levels prune the remaining columns from the scan and shuffle.
    """

    PRICES = ("price_local", "sale_price_local", "currency")
    NAMES = (*PRICES, "product_name")
    PRODUCTS = (*NAMES, "category", "subcategory", "gender_segment")
    FULL = (*PRODUCTS, "observation_id")


class PartitionStrategy(Enum):
    """How staging partitions observations. All strategies produce the same rows.

    ``PRODUCT`` co-locates each SKU's rows, so per-product operations need no extra shuffle or sort.
    ``PRODUCT_RANGE`` range-partitions by product key, matching the fact table's file layout.
    Both count the feed first to size their partitions.
    """

    KEY = auto()
    PRODUCT = auto()
    PRODUCT_RANGE = auto()


def with_iso_dates(feed: DataFrame, pattern: str) -> DataFrame:
    """Convert snapshot dates matching ``pattern``, such as 'dd/MM/yyyy', to ISO before validation.

    Validation never infers the format, because '08/01/2024' is ambiguous across markets.
    """
    iso_date = try_to_date("snapshot_date", pattern).cast("string")
    return feed.withColumn("snapshot_date", coalesce(iso_date, "snapshot_date"))


def validate_feed(feed: DataFrame, price_cap: int | None = PRICE_CAP) -> DataFrame:
    """Add ``typed_date``, typed prices and ``drop_reason`` (null if valid) to every raw row.

    Nulls are valid. A null list price is kept, but the string 'None' marks the row to be dropped.
    """
    require_columns(feed, REQUIRED_COLUMNS)
    typed = with_columns_evaluated_once(feed, **_typed_values())
    return typed.withColumn("drop_reason", _drop_reason(price_cap))


def is_malformed() -> Column:
    """Return whether a validated row has an unparseable date or price; never null."""
    return coalesce(col("drop_reason").isin(*MALFORMED_REASONS), lit(False))


def malformed_rows(feed: DataFrame) -> DataFrame:
    """Return malformed rows with their raw values and ``drop_reason``."""
    malformed = validate_feed(feed).filter(is_malformed())
    return malformed.drop("typed_date", "typed_price", "typed_sale_price")


def project_typed(validated: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Select ``observation_id``, the typed source columns and ``keep`` from validated rows."""
    return validated.select(*_typed_columns(), *keep)


def clean_observations(
    feed: DataFrame,
    price_cap: int | None = PRICE_CAP,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return valid typed rows, including duplicates. The row key hashes the raw date string."""
    return project_typed(
        validate_feed(feed, price_cap).filter(isnull("drop_reason")), keep
    )


def clean_updates(updates: DataFrame, price_cap: int | None = PRICE_CAP) -> DataFrame:
    """Apply ``clean_observations`` to update messages, keeping their id and delivery time."""
    return clean_observations(updates, price_cap, keep=UPDATE_COLUMNS)


def source_priority(tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Return the dedup order: source descending (nulls first), then ``tie_breakers`` ascending."""
    return [desc_nulls_first("record_source"), *map(asc_nulls_last, tie_breakers)]


@memoize_per_context
def update_rank() -> Column:
    """Rank updates by source, then recency; higher takes priority. Updates outrank bulk loads."""
    has_no_source = isnull("record_source").alias("has_no_source")
    return struct(has_no_source, "record_source", "delivered_at", "update_id")


def with_derived_columns(cleaned: DataFrame) -> DataFrame:
    """Add ``effective_price_local`` and replace ``gender_segment``, if present, with ``gender``."""
    derived = {"effective_price_local": effective_price()}
    if "gender_segment" in cleaned.columns:
        derived["gender"] = normalize_gender(col("gender_segment"))
    return _reorder_staged_columns(cleaned.withColumns(derived).drop("gender_segment"))


def deduplicate(cleaned: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Keep the top-priority row per key, with its source, ``tie_breakers`` and derived columns."""
    candidates = cleaned.select(*OBSERVATION_KEY, "record_source", *tie_breakers)
    deduped = dedup_by_priority(
        candidates, OBSERVATION_KEY, source_priority(tie_breakers)
    )
    return with_derived_columns(deduped)


def is_partitioned_by_product(feed: DataFrame, grouping: PartitionStrategy) -> bool:
    """Return whether staging co-locates each SKU's rows. Small feeds shuffle by observation key."""
    return (
        grouping is not PartitionStrategy.KEY
        and estimate_input_bytes(feed) > SMALL_FEED_BYTES
    )


def dedup_observations(
    feed: DataFrame,
    detail: DetailLevel = DetailLevel.FULL,
    price_cap: int | None = PRICE_CAP,
    grouping: PartitionStrategy = PartitionStrategy.KEY,
) -> DataFrame:
    """Return one valid row per date, country and SKU, independent of input order.

    Validation runs first, so an over-cap or malformed row is never selected over a valid one.
    """

    def apply_dedup(cleaned: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
        if not is_partitioned_by_product(feed, grouping):
            return deduplicate(cleaned, tie_breakers)
        return _deduplicate_by_product(
            cleaned, tie_breakers, grouping, *plan_partitions(feed, "sku")
        )

    if detail is not DetailLevel.FULL:
        return apply_dedup(clean_observations(feed, price_cap), detail.value)

    # Hashes don't compress, so only shuffle ids that can't be recomputed from the typed key.
    # Sorting by _is_greater and _odd_id, nulls last, is equivalent to sorting by observation_id.
    noncanonical_id = col("_odd_id")
    canonical_id = surrogate_key(*OBSERVATION_KEY)
    is_greater = when(noncanonical_id.isNull(), False).otherwise(
        noncanonical_id > canonical_id
    )
    cleaned = clean_observations(feed, price_cap, [_odd_id()]).withColumn(
        "_is_greater", is_greater
    )
    deduped = apply_dedup(
        cleaned, (*DetailLevel.PRODUCTS.value, "_is_greater", "_odd_id")
    )
    with_ids = deduped.withColumn(
        "observation_id", coalesce(noncanonical_id, canonical_id)
    )
    return _reorder_staged_columns(with_ids.drop("_is_greater", "_odd_id"))


def stage_prices(
    feed: DataFrame,
    rates: DataFrame,
    detail: DetailLevel = DetailLevel.FULL,
    price_cap: int | None = PRICE_CAP,
    grouping: PartitionStrategy = PartitionStrategy.KEY,
) -> DataFrame:
    """Build the staging model in one shuffle: deduplicated observations with USD prices."""
    observations = dedup_observations(feed, detail, price_cap, grouping)
    return _reorder_staged_columns(convert_to_usd(join_fx_rates(observations, rates)))


def _deduplicate_by_product(
    cleaned: DataFrame,
    tie_breakers: Sequence[str],
    grouping: PartitionStrategy,
    n_partitions: int,
    hot_skus: list,
) -> DataFrame:
    """Deduplicate with each SKU in one partition. Hot SKUs are pre-deduplicated to reduce skew."""
    sort_order = source_priority(tie_breakers)
    required_cols = (*OBSERVATION_KEY, "record_source", *tie_breakers)
    low_cardinality_cols = [
        name for name in _LOW_CARDINALITY_COLUMNS if name in required_cols
    ]
    df = cleaned.select(*dict.fromkeys((*low_cardinality_cols, *required_cols)))
    if hot_skus:
        in_hot_skus = col("sku").isin([sku for sku in hot_skus if sku is not None])
        is_hot = when(isnull("sku"), None in hot_skus).otherwise(in_hot_skus)
        hot_deduped = dedup_by_priority(df.filter(is_hot), OBSERVATION_KEY, sort_order)
        df = df.filter(~is_hot).unionByName(hot_deduped)
    if grouping is PartitionStrategy.PRODUCT:
        # SKU is the partition key and leading sort key, so per-SKU operations can reuse both.
        partitioned = df.withColumnRenamed("sku", "_group").repartition(
            n_partitions, "_group"
        )
        deduped = dedup_by_priority(
            partitioned, ("_group", "country_code", "snapshot_date"), sort_order
        )
        return with_derived_columns(deduped.withColumnRenamed("_group", "sku"))
    df = df.withColumn("_group", hash_range_bucket(product_key(), n_partitions))
    range_partitioned = df.repartitionById(n_partitions, "_group").withColumn(
        "_place", _place()
    )
    deduped = dedup_by_priority(
        range_partitioned, ("_place", "_group", *OBSERVATION_KEY), sort_order
    )
    return with_derived_columns(deduped.drop("_place", "_group"))


@memoize_per_context
def _place() -> Column:
    """Derive a numeric sort prefix from the row key, roughly ordered by product key, country, date.

    Using it as the leading sort key avoids almost all string comparisons.
    """
    sort_prefix = hash_range_bucket(product_key(), 16**6).cast("long")
    epoch_day = coalesce(unix_date("snapshot_date"), lit(0))
    for part in (F.hash("sku"), F.hash("country_code"), epoch_day):
        sort_prefix = sort_prefix * 4096 + pmod(part, 4096)
    return sort_prefix


@memoize_per_context
def _odd_id() -> Column:
    """Return a validated row's id if its raw date is not in yyyy-MM-dd format, otherwise null."""
    is_noncanonical = col("snapshot_date") != col("typed_date").cast("string")
    return when(is_noncanonical, surrogate_key(*OBSERVATION_KEY)).alias("_odd_id")


@memoize_per_context
def _typed_values() -> dict[str, Column]:
    return {
        "typed_date": parse_day(col("snapshot_date")),
        "typed_price": parse_price(col("price_local")),
        "typed_sale_price": parse_price(col("sale_price_local")),
    }


@memoize_per_context
def _drop_reason(price_cap: int | None) -> Column:
    date = col("snapshot_date")
    price = col("price_local")
    sale_price = col("sale_price_local")
    reason = (
        when(date.isNotNull() & isnull("typed_date"), BAD_DATE)
        .when((price != NO_PRICE) & isnull("typed_price"), BAD_PRICE)
        .when((sale_price != NO_PRICE) & isnull("typed_sale_price"), BAD_SALE_PRICE)
        .when(price == NO_PRICE, NO_LIST_PRICE)
    )
    return (
        reason
        if price_cap is None
        else reason.when(col("typed_price") >= price_cap, OVER_CAP)
    )


@memoize_per_context
def _typed_columns() -> list[Column]:
    typed = {
        "snapshot_date": col("typed_date"),
        "gender_segment": trim("gender_segment"),
        "price_local": col("typed_price"),
        "sale_price_local": col("typed_sale_price"),
    }
    return [
        surrogate_key(*OBSERVATION_KEY).alias("observation_id"),
        *[
            typed[name].alias(name) if name in typed else col(name)
            for name in REQUIRED_COLUMNS
        ],
    ]


def _reorder_staged_columns(df: DataFrame) -> DataFrame:
    columns = df.columns
    ordered_cols = [name for name in _STAGED_COLUMN_ORDER if name in columns]
    return df.select(
        *ordered_cols, *[name for name in columns if name not in ordered_cols]
    )
