"""Audit how cleaning, deduplication and currency conversion affect the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
    trim,
    unix_date,
    when,
    zeroifnull,
)

from pricetide.functions.calendar import week_start
from pricetide.functions.keys import geography_key, product_key
from pricetide.functions.labels import GENDERS, normalize_currency, normalize_gender
from pricetide.functions.parsing import parse_day
from pricetide.functions.prices import effective_price
from pricetide.models import staging
from pricetide.models.rates import BASE_CURRENCY, normalize_rates, usd_rate
from pricetide.operators.checks import check_accepted_values, check_relationship
from pricetide.operators.frames import all_not_null, union_all
from pricetide.operators.joins import broadcast_table_if_small, broadcast_if_small
from pricetide.operators.ranking import (
    get_dropped_duplicates,
    with_lower_median,
    with_duplicate_flag,
)
from pricetide.schemas import OBSERVATION_KEY, PRODUCT_ATTRIBUTES, REQUIRED_COLUMNS
from pricetide.sources.scratch import checkpoint

# Maximum allowed difference between stated and implied discounts, in percentage points.
DISCOUNT_TOLERANCE = 1


def dropped_rows(
    feed: DataFrame, price_cap: int | None = staging.PRICE_CAP
) -> DataFrame:
    """Return every row that staging drops, with its raw values and ``drop_reason``."""
    typed_key = [parse_day(col("snapshot_date")), "country_code", "sku"]
    validated = staging.validate_feed(
        with_duplicate_flag(feed, typed_key, "repeats"), price_cap
    )
    transformed_cols = (
        "snapshot_date",
        "gender_segment",
        "price_local",
        "sale_price_local",
    )
    raw_cols = {f"raw_{name}": col(name) for name in transformed_cols}
    reason = col("drop_reason")
    drop_candidates = validated.filter(reason.isNotNull() | col("repeats")).withColumns(
        raw_cols
    )
    typed = checkpoint(
        staging.project_typed(drop_candidates, [*raw_cols, "drop_reason"])
    )

    order = staging.source_priority([*staging.DetailLevel.FULL.value, *raw_cols])
    duplicates = get_dropped_duplicates(
        typed.filter(reason.isNull()), OBSERVATION_KEY, order
    )
    dropped = typed.filter(reason.isNotNull()).unionByName(duplicates)
    return dropped.withColumns(
        {name: col(f"raw_{name}") for name in transformed_cols}
    ).select(
        *REQUIRED_COLUMNS, coalesce(reason, lit(staging.DUPLICATE)).alias("drop_reason")
    )


def cleaning_funnel(feed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count raw rows, dropped rows by reason and retained rows per market."""
    reason = col("drop_reason")
    combined = union_all(
        [feed.select("country_code"), dropped.select("country_code", reason)]
    )
    raw_count = count_if(reason.isNull())
    return combined.groupBy("country_code").agg(
        raw_count.alias("raw_rows"),
        count_if(staging.is_malformed()).alias("malformed_rows"),
        count_if(reason == staging.NO_LIST_PRICE).alias("sentinel_rows"),
        count_if(reason == staging.OVER_CAP).alias("capped_rows"),
        count_if(reason == staging.DUPLICATE).alias("duplicate_rows"),
        (raw_count - F.count(reason)).alias("kept_rows"),
    )


def duplicate_keys(clean_df: DataFrame) -> DataFrame:
    """Return duplicate keys with their row counts and distinct source and price counts.

    Multiple distinct aggregates expand their input, so filter to the few duplicate keys first.
    """
    return (
        with_duplicate_flag(clean_df, ["observation_id"], "repeats")
        .filter("repeats")
        .groupBy("observation_id")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(struct("record_source")).alias("source_count"),
            count_distinct(struct("price_local", "sale_price_local")).alias(
                "price_variants"
            ),
        )
        .filter(col("row_count") > 1)
    )


def unaccepted_gender_labels(feed: DataFrame) -> DataFrame:
    """Return raw gender labels outside the five accepted values, with their normalised gender."""
    invalid_labels = check_accepted_values(feed, "gender_segment", GENDERS)
    return invalid_labels.withColumn("gender", normalize_gender(trim("gender_segment")))


def orphan_updates(
    updates: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return one row per cleaned update and dimension where the foreign key has no match yet."""
    update_keys = updates.select("update_id", "sku", "country_code", "currency")

    def find_orphans(
        dimension: str, foreign_key: Column, parent: DataFrame, parent_key: str
    ) -> DataFrame:
        keyed = update_keys.select("update_id", foreign_key.alias("missing_key"))
        unmatched = check_relationship(keyed, "missing_key", parent, parent_key)
        return unmatched.select(
            "update_id", lit(dimension).alias("missing_from"), "missing_key"
        )

    product_orphans = find_orphans(
        "dim_product", product_key(), products, "product_key"
    )
    geography_orphans = find_orphans(
        "dim_geography", geography_key(), geography, "geography_key"
    )
    return product_orphans.unionByName(geography_orphans).distinct()


def currency_coverage(observations: DataFrame, rates: DataFrame) -> DataFrame:
    """Report exchange rate coverage per normalised currency.

    The status shows whether conversion succeeds or produces null, zero or duplicated prices.
    """
    raw_currency_counts = observations.groupBy("currency", "country_code").count()
    currency_usage = raw_currency_counts.groupBy(
        normalize_currency("currency").alias("currency_code")
    ).agg(
        F.sum("count").alias("observation_count"),
        count_distinct("currency").alias("spelling_count"),
        count_distinct("country_code").alias("country_count"),
    )
    available_rates = normalize_rates(rates).groupBy("currency_code")
    available_rates = available_rates.agg(
        F.count("*").alias("matches"), F.max("to_usd_rate").alias("rate")
    )
    status = (
        when(col("matches") > 1, "ambiguous")
        .when(col("rate") == 0, "zero_rate")
        .when(col("rate").isNotNull(), "rated")
        .when(col("currency_code") == BASE_CURRENCY, "usd_fallback")
        .otherwise("no_rate")
    )
    return currency_usage.join(available_rates, "currency_code", "left").select(
        *currency_usage.columns,
        zeroifnull("matches").alias("matching_rates"),
        status.alias("status"),
    )


def price_cap_in_dollars(
    feed: DataFrame,
    rates: DataFrame,
    dollar_cap: float,
    local_cap: int = staging.PRICE_CAP,
) -> DataFrame:
    """Compare the priced raw rows retained by the local cap and by a dollar cap, per currency.

    Uses the highest valid exchange rate. If there is none, both counts fall back to the local cap.
    """
    rate = col("to_usd_rate")
    price = col("typed_price")
    valid_rates = normalize_rates(rates).filter((rate > 0) & (rate < float("inf")))
    max_rates = valid_rates.groupBy("currency_code").agg(
        F.max(rate).alias("to_usd_rate")
    )
    price_usd = price * rate
    under_local_cap = price < local_cap
    under_dollar_cap = coalesce(price_usd < dollar_cap, under_local_cap)
    return (
        staging.validate_feed(feed)
        .filter(~staging.is_malformed() & price.isNotNull())
        .withColumn("currency_code", normalize_currency("currency"))
        .join(broadcast_table_if_small(max_rates), "currency_code", "left")
        .withColumn("to_usd_rate", usd_rate())
        .groupBy("currency_code", rate)
        .agg(
            (local_cap * rate).alias("local_cap_usd"),
            F.count("*").alias("row_count"),
            count_if(under_local_cap).alias("local_kept_rows"),
            count_if(under_dollar_cap).alias("dollar_kept_rows"),
            avg(when(under_local_cap, price_usd)).alias("local_kept_avg_usd"),
            avg(when(under_dollar_cap, price_usd)).alias("dollar_kept_avg_usd"),
        )
    )


def product_attribute_conflicts(observations: DataFrame) -> DataFrame:
    """Find SKUs with conflicting attributes and flag dimension rows that mix several observations.

    An observation with the maximum of every attribute is also the lexicographic maximum, so one
    aggregation detects whether it exists. A SKU has one observation per date and market, so its
    values fit in ``collect_set``, which avoids the extra shuffle of multiple distinct counts.
    """
    count_names = ("name_count", "category_count", "subcategory_count", "gender_count")
    counts = [size(collect_set(name)).cast("long") for name in PRODUCT_ATTRIBUTES]
    lexicographic_max = F.max(struct(*PRODUCT_ATTRIBUTES))
    columnwise_max = struct(*[F.max(name).alias(name) for name in PRODUCT_ATTRIBUTES])
    return (
        observations.filter(all_not_null("sku"))
        .select("sku", *PRODUCT_ATTRIBUTES)
        .distinct()
        .groupBy("sku")
        .agg(
            *[count.alias(name) for count, name in zip(counts, count_names)],
            # The count also stops Spark from optimising away the cheap distinct() above.
            ((F.count("*") > 1) & (lexicographic_max != columnwise_max)).alias(
                "is_blend"
            ),
        )
        .filter(greatest(*count_names) > 1)
    )


def stated_discount_audit(numeric_feed: DataFrame) -> DataFrame:
    """Count mismatches between stated and price-implied discounts per market and record source."""
    price = col("price_local")
    implied_discount = 100 * (price - effective_price()) / price
    discount_diff = F.round(col("discount_pct") - implied_discount, 6)
    return (
        numeric_feed.filter((price > 0) & all_not_null("discount_pct"))
        .groupBy("country_code", "record_source")
        .agg(
            F.count("*").alias("row_count"),
            count_if(discount_diff > DISCOUNT_TOLERANCE).alias("overstated_rows"),
            count_if(discount_diff < -DISCOUNT_TOLERANCE).alias("understated_rows"),
            count_if(col("sale_price_local") > price).alias("sale_above_list_rows"),
        )
    )


def snapshot_completeness(observations: DataFrame) -> DataFrame:
    """Classify each market and calendar week as missing, thin or complete.

    A week is thin if it has under half the market's median SKU count. Only distinct SKUs are
    counted, so the observations need not be deduplicated.
    """
    weekly_counts = checkpoint(
        observations.filter(all_not_null(*OBSERVATION_KEY))
        .groupBy("country_code", week_start("snapshot_date").alias("week_start"))
        .agg(count_distinct("sku").alias("sku_count"))
    )
    date_spine = weekly_counts.agg(
        sequence(unix_date(F.min("week_start")), unix_date(F.max("week_start")), lit(7))
    )
    expected_weeks = (
        with_lower_median(
            weekly_counts, ["country_code"], "sku_count", "usual_sku_count"
        )
        .select("country_code", "usual_sku_count")
        .distinct()
        .withColumn("weeks", date_spine.scalar())
        .withColumn("week_start", explode("weeks"))
        .withColumn("week_start", date_from_unix_date("week_start"))
    )
    sku_count = zeroifnull("sku_count")
    status = (
        when(sku_count == 0, "missing")
        .when(2 * sku_count < col("usual_sku_count"), "thin")
        .otherwise("complete")
    )
    return expected_weeks.join(
        weekly_counts, ["country_code", "week_start"], "left"
    ).select(
        "country_code",
        "week_start",
        sku_count.alias("sku_count"),
        "usual_sku_count",
        status.alias("status"),
    )


def reconcile_market_files(extracts: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile the extracts' list and sale prices with the feed, per snapshot and market.

    Both inputs are raw rows. The extracts cover few snapshots, so the feed is filtered to those
    before it is shuffled for deduplication.
    """
    snapshot_keys = ["snapshot_date", "country_code"]
    has_key = all_not_null(*OBSERVATION_KEY)
    prices = struct("price_local", "sale_price_local")

    file_df = checkpoint(
        staging.dedup_observations(extracts, staging.DetailLevel.PRICES)
        .filter(has_key)
        .select(*OBSERVATION_KEY, prices.alias("in_file"))
    )
    file_snapshots = broadcast_if_small(file_df.select(snapshot_keys).distinct())
    filtered_feed = (
        staging.clean_observations(feed)
        .filter(has_key)
        .join(file_snapshots, snapshot_keys, "semi")
    )
    feed_df = staging.deduplicate(
        filtered_feed, staging.DetailLevel.PRICES.value
    ).select(*OBSERVATION_KEY, prices.alias("in_feed"))
    file_prices = col("in_file")
    feed_prices = col("in_feed")
    return (
        file_df.join(feed_df, list(OBSERVATION_KEY), "full")
        .groupBy(snapshot_keys)
        .agg(
            count_if(file_prices == feed_prices).alias("equal_skus"),
            count_if(file_prices != feed_prices).alias("differing_skus"),
            count_if(feed_prices.isNull()).alias("file_only_skus"),
            count_if(file_prices.isNull()).alias("feed_only_skus"),
        )
    )
