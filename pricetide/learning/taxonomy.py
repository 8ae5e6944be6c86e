"""Infer product types from subcategory labels in any language, without a dictionary.

1. Words such as "boots" or "Stiefel" predict a product's category, while "men's" or "running"
   do not. A label's informative words form its *phrase*.
2. Markets label the same SKU in their own languages. Each phrase is linked to the more frequent
   phrase that it shares the most SKUs with; each connected component is a *type*, named after its
   most frequent phrase.
3. Each SKU gets a type by majority vote of its labels, then each label by majority vote of its
   SKUs. This also classifies labels whose informative word is misspelled or missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    log,
    lower,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from pricetide.functions.labels import normalize_category, words
from pricetide.operators.components import with_components
from pricetide.operators.frames import all_not_null
from pricetide.operators.joins import join_null_safe
from pricetide.sources.scratch import checkpoint

# A word is informative if its category distribution diverges from the baseline by this many nats,
# and the difference is significant: a G statistic of 20 means p < 0.001 with five categories.
MIN_DIVERGENCE = 0.3
MIN_G_STATISTIC = 20
# A word must also reach this fraction of the highest divergence within its label.
MIN_SHARE_OF_BEST = 0.6

# Two phrases are synonyms if they co-occur on at least this fraction of the rarer one's SKUs.
MIN_SHARED_SKUS = 0.3

FALLBACK_PRODUCT_TYPE = "other"


def subcategory_taxonomy(feed: DataFrame, min_word_share: float = 1e-4) -> DataFrame:
    """Map each raw subcategory label to a ``product_type``.

    ``sku_count`` and ``row_count`` measure the label's usage. ``agreement`` is the fraction of its
    SKUs that have that type; a low value indicates an ambiguous label. If none of a SKU's labels
    has an informative word, its type falls back to "other" followed by its category.

    With enough data even typos become significant, so an informative word must also make up
    ``min_word_share`` of all words. Labels with rarer words are still classified via their SKUs.
    """
    label_usage = checkpoint(
        feed.filter(all_not_null("subcategory"))
        .groupBy("sku", "category", "subcategory")
        .agg(count("*").alias("rows"))
        .withColumns(
            {"category": normalize_category("category"), "words": words("subcategory")}
        )
    )
    phrases = checkpoint(
        _phrases_per_sku(label_usage.filter(all_not_null("sku")), min_word_share)
    )
    sku_votes = join_null_safe(phrases, _phrase_types(phrases), ["phrase"])
    sku_types = _majority_vote(sku_votes.groupBy("sku", "product_type").count(), "sku")

    fallback = concat_ws(" ", lit(FALLBACK_PRODUCT_TYPE), lower("category"))
    label_votes = (
        join_null_safe(label_usage, sku_types, ["sku"], "left")
        .groupBy(
            "subcategory", coalesce("product_type", fallback).alias("product_type")
        )
        .agg(count_distinct("sku").alias("count"), F.sum("rows").alias("rows"))
    )
    return _majority_vote(
        label_votes,
        "subcategory",
        F.sum("count").alias("sku_count"),
        F.sum("rows").alias("row_count"),
        try_divide(F.max("count"), F.sum("count")).alias("agreement"),
    )


def product_type_prices(
    staged: DataFrame, taxonomy: DataFrame, max_types: int = 50
) -> DataFrame:
    """Return each product type's mean USD price per country and its ratio to the global mean.

    The result has at most ``max_types`` types: the least frequent are grouped as "other". The
    ``subcategories`` array lists all of a row's labels, so its size is unbounded.
    """
    taxonomy = checkpoint(taxonomy)
    type_counts = taxonomy.groupBy("product_type").agg(F.sum("row_count").alias("rows"))
    top_types = (
        type_counts.orderBy(desc("rows"), "product_type").limit(max_types - 1).collect()
    )
    type_col = col("product_type")
    grouped_type = when(
        type_col.isin([row.product_type for row in top_types]), type_col
    ).otherwise(FALLBACK_PRODUCT_TYPE)

    price = "effective_price_usd"
    keys = ("country_code", "subcategory")
    label_totals = (
        staged.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("rows"),
            count(price).alias("priced"),
            F.sum(price).alias("sum"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("rows", "priced", "sum")]
    type_window = Window.partitionBy(type_col)
    country_mean = try_divide("sum", "priced")
    global_mean = try_divide(
        F.sum("sum").over(type_window), F.sum("priced").over(type_window)
    )
    return (
        join_null_safe(label_totals, taxonomy, ["subcategory"], "left")
        .groupBy(grouped_type.alias("product_type"), "country_code")
        .agg(sort_array(collect_list("subcategory")).alias("subcategories"), *sum_exprs)
        .select(
            type_col,
            "country_code",
            "subcategories",
            col("rows").alias("row_count"),
            country_mean.alias("avg_price_usd"),
            try_divide(country_mean, global_mean).alias("price_ratio"),
        )
    )


def _select_informative_words(label_usage: DataFrame, min_share: float) -> DataFrame:
    """Return each informative ``word`` with the KL ``divergence`` of its category distribution."""
    counts = checkpoint(
        label_usage.filter(all_not_null("category"))
        .select("sku", "category", explode("words").alias("word"))
        .groupBy("word", "category")
        .agg(count_distinct("sku").alias("skus"))
    )
    skus, share = col("skus"), col("share")
    shares = counts.withColumn("share", skus / counts.agg(F.sum(skus)).scalar())
    baseline = shares.groupBy("category").agg(F.sum(share).alias("usual"))
    divergence = F.sum(skus * log(skus / col("usual"))) / F.sum(skus) - log(F.sum(skus))
    is_informative = (
        (divergence >= MIN_DIVERGENCE)
        & (2 * F.sum(skus) * divergence >= MIN_G_STATISTIC)
        & (F.sum(share) >= min_share)
    )
    return (
        join_null_safe(shares, baseline, ["category"])
        .groupBy("word")
        .agg(divergence.alias("divergence"), is_informative.alias("is_telling"))
        .filter("is_telling")
        .drop("is_telling")
    )


def _phrases_per_sku(label_usage: DataFrame, min_word_share: float) -> DataFrame:
    """Return the distinct (``sku``, ``phrase``) pairs."""
    ordered_words = sort_array(collect_list(struct("place", "word", "divergence")))
    threshold = MIN_SHARE_OF_BEST * F.max("divergence")
    phrase = array_join(
        F.filter(ordered_words, lambda word: word["divergence"] >= threshold)["word"],
        " ",
    )
    label_words = label_usage.select("words").distinct()
    label_words = label_words.select(
        "words", posexplode("words").alias("place", "word")
    )
    phrases = (
        join_null_safe(
            label_words,
            _select_informative_words(label_usage, min_word_share),
            ["word"],
        )
        .groupBy("words")
        .agg(phrase.alias("phrase"))
    )
    return (
        join_null_safe(label_usage, phrases, ["words"])
        .select("sku", "phrase")
        .distinct()
    )


def _phrase_types(phrases: DataFrame) -> DataFrame:
    """Map each ``phrase`` to a ``product_type``.

    Within a SKU, each phrase is compared only with the most frequent one, rather than pairwise.
    """
    phrase_counts = checkpoint(phrases.groupBy("phrase").agg(count("*").alias("skus")))
    top_phrase = F.max(struct("skus", "phrase"))["phrase"]
    with_counts = join_null_safe(phrases, phrase_counts, ["phrase"])
    top_per_sku = with_counts.groupBy("sku").agg(top_phrase.alias("leader"))
    edges = (
        join_null_safe(with_counts, top_per_sku, ["sku"])
        .filter(col("phrase") != col("leader"))
        .groupBy("phrase", "skus", "leader")
        .count()
        .filter(col("count") >= MIN_SHARED_SKUS * col("skus"))
        .groupBy(col("phrase").alias("right"))
        .agg(F.max(struct("count", "leader"))["leader"].alias("left"))
    )
    components = with_components(phrase_counts, "phrase", edges)
    type_names = components.groupBy("component").agg(top_phrase.alias("product_type"))
    return join_null_safe(components, type_names, ["component"]).select(
        "phrase", "product_type"
    )


def _majority_vote(votes: DataFrame, group_key: str, *aggregates: Column) -> DataFrame:
    top_type = F.max(struct("count", "product_type"))["product_type"]
    return votes.groupBy(group_key).agg(top_type.alias("product_type"), *aggregates)
