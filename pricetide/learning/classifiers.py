"""Predict a product's category and a listing's next markdown.

Both classifiers use naive Bayes over tokens. It trains in a single pass at any data size, and the
model is a table of counts, so vocabulary size is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    exp,
    floor,
    least,
    lit,
    struct,
    substring,
    unix_date,
    when,
)

from pricetide.analytics.history import listing_window
from pricetide.functions.labels import normalize_category, words
from pricetide.functions.parsing import parse_number
from pricetide.models import staging
from pricetide.operators.frames import all_not_null, with_columns_evaluated_once
from pricetide.operators.joins import broadcast_if_small, join_null_safe
from pricetide.operators.naive_bayes import compute_label_scores
from pricetide.schemas import OBSERVATION_KEY
from pricetide.sources.scratch import checkpoint

# Products whose key starts with one of these hex digits (about 3/16) are held out for testing.
TEST_KEY_DIGITS = ("0", "1", "2")

HORIZON_DAYS = 7
HOLDOUT_DAYS = 28

# Features are binned: recent in-stock share in 20% steps, age in 3-week steps capped at 18 weeks.
RECENT_SNAPSHOTS = 3
STOCK_STEPS = 5
AGE_STEP_DAYS = 21
LAST_AGE_STEP = 6
_FEATURE_COLUMNS = ("stock", "age", "category", "sale_above_list")


def predict_category(products: DataFrame) -> DataFrame:
    """Return each product's known category and the one predicted from its name and subcategory.

    ``data_role`` identifies the split: train, test or unlabelled (no known category).
    """
    known_category = normalize_category("category")
    data_role = (
        when(known_category.isNull(), "unlabelled")
        .when(substring("product_key", 1, 1).isin(*TEST_KEY_DIGITS), "test")
        .otherwise("train")
    )
    tokens = words(concat_ws(" ", "product_name", "subcategory"))
    examples = checkpoint(
        products.filter(all_not_null("sku")).select(
            "sku",
            known_category.alias("known_category"),
            data_role.alias("data_role"),
            tokens.alias("tokens"),
        )
    )
    train = examples.filter(col("data_role") == "train").select(
        "tokens", col("known_category").alias("label"), lit(1).alias("weight")
    )
    best_label = F.min(struct(-col("score"), "label"))["label"].alias(
        "predicted_category"
    )
    predictions = (
        compute_label_scores(train, examples).groupBy("tokens").agg(best_label)
    )
    return join_null_safe(examples, predictions, ["tokens"], "left").drop("tokens")


def markdown_propensity(feed: DataFrame) -> DataFrame:
    """Estimate the probability that a full-price listing is on sale a week later.

    The last four weeks are scored. To avoid leakage, training uses only outcomes known by the start
    of that holdout period. ``marked_down`` is the actual outcome, or null if the listing was not
    observed a week later.
    """
    listings = checkpoint(_build_listing_features(feed))
    date = col("snapshot_date")
    outcome = col("marked_down")
    (cutoff,) = listings.agg(unix_date(F.max(date)) - HOLDOUT_DAYS).first()
    full_price_listings = listings.filter("is_full_price")
    tokens = array(*[concat_ws("=", lit(name), name) for name in _FEATURE_COLUMNS])

    train = checkpoint(
        full_price_listings.filter(
            outcome.isNotNull() & (unix_date(date) + HORIZON_DAYS <= cutoff)
        )
        .groupBy(*_FEATURE_COLUMNS, outcome.cast("int").alias("label"))
        .agg(count("*").alias("weight"))
        .withColumn("tokens", tokens)
    )
    holdout = full_price_listings.filter(unix_date(date) >= cutoff).withColumn(
        "tokens", tokens
    )
    class_counts = dict(train.groupBy("label").sum("weight").collect())
    if len(class_counts) < 2:
        # The classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit(
            (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
        )
    else:
        log_odds = F.sum((2 * col("label") - 1) * col("score")).alias("log_odds")
        scores = compute_label_scores(train, holdout).groupBy("tokens").agg(log_odds)
        holdout = join_null_safe(holdout, broadcast_if_small(scores), ["tokens"])
        probability = 1 / (1 + exp(-col("log_odds")))
    return holdout.select(
        *OBSERVATION_KEY, outcome, probability.alias("markdown_probability")
    )


def _build_listing_features(feed: DataFrame) -> DataFrame:
    """Build the label and point-in-time features (no look-ahead) for each priced observation.

    Stock and age are used because markdowns tend to occur as sizes sell out and at typical ages.
    """
    stock_columns = ("size_count", "available_size_count")
    cleaned = staging.clean_observations(feed, keep=stock_columns)
    cleaned = with_columns_evaluated_once(
        cleaned,
        sizes=parse_number(col("size_count")),
        in_stock=parse_number(col("available_size_count")),
    ).withColumn("stock_share", _stock_share(col("in_stock"), col("sizes")))
    tiebreakers = [*staging.DetailLevel.PRICES.value, "category", "stock_share"]

    date = col("snapshot_date")
    price = col("price_local")
    date_window = listing_window().orderBy("day_number")
    on_sale = col("effective_price_local") < price
    recent_stock = avg("stock_share").over(
        date_window.rowsBetween(1 - RECENT_SNAPSHOTS, 0)
    )
    age_days = datediff(date, F.min(date).over(date_window))
    horizon_window = date_window.rangeBetween(HORIZON_DAYS, HORIZON_DAYS)
    return (
        staging.deduplicate(cleaned, tiebreakers)
        .filter(all_not_null(*OBSERVATION_KEY) & (price > 0))
        .withColumn("day_number", unix_date(date))
        .select(
            *OBSERVATION_KEY,
            (~on_sale).alias("is_full_price"),
            bool_or(on_sale).over(horizon_window).alias("marked_down"),
            floor(recent_stock * STOCK_STEPS).alias("stock"),
            least(floor(age_days / AGE_STEP_DAYS), lit(LAST_AGE_STEP)).alias("age"),
            normalize_category("category").alias("category"),
            coalesce(col("sale_price_local") > price, lit(False)).alias(
                "sale_above_list"
            ),
        )
    )


def _stock_share(in_stock: Column, size_count: Column) -> Column:
    return when(
        (size_count > 0) & in_stock.between(0, size_count), in_stock / size_count
    )
