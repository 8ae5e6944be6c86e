"""Entity resolution across SKUs and label spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, md5, struct

from pricetide.functions.labels import normalize_text
from pricetide.operators.components import (
    build_one_edit_edges,
    build_shared_key_edges,
    with_components,
)
from pricetide.operators.frames import all_not_null
from pricetide.operators.joins import join_null_safe
from pricetide.operators.ranking import top_k
from pricetide.sources.scratch import checkpoint


def product_families(observations: DataFrame) -> DataFrame:
    """Return each SKU with its family's smallest SKU and size.

    Families are connected components of SKUs that ever shared a name, ignoring case and spacing.
    Renames and localised names therefore link SKUs transitively.
    """
    raw_names = (
        observations.filter(all_not_null("sku"))
        .select("sku", "product_name")
        .distinct()
    )
    names = checkpoint(
        raw_names.select("sku", normalize_text("product_name").alias("name"))
    )
    edges = build_shared_key_edges(names.filter(col("name") != ""), "sku", ["name"])
    members = with_components(names.select("sku").distinct(), "sku", edges)
    families = members.groupBy("component").agg(
        F.min("sku").alias("family_sku"), count("*").alias("family_size")
    )
    return join_null_safe(members, families, ["component"]).drop("component")


def top_families(families: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` families by maximum USD price, each with its highest-priced SKU.

    ``products`` has each SKU's ``product_name`` and ``price_max``. Ties go to the smaller SKU.
    """
    price = col("price_max")
    top_product = F.min(struct(price.isNull(), -price, "sku", "product_name"))
    family_max_prices = (
        families.join(products, "sku")
        .groupBy("family_sku", "family_size")
        .agg(
            top_product["sku"].alias("top_sku"),
            top_product["product_name"].alias("product_name"),
            F.max(price).alias("max_price_usd"),
        )
    )
    return top_k(
        family_max_prices,
        [desc_nulls_last("max_price_usd"), "family_sku"],
        k,
        "price_rank",
    )


def cluster_spellings(feed: DataFrame, column: str) -> DataFrame:
    """Return each spelling in ``column`` with its cluster's most frequent spelling and size.

    Clusters are connected components of spellings within edit distance 1, after normalising case
    and whitespace.
    """
    counts = feed.groupBy(column).agg(count("*").alias("row_count"))
    normalized = checkpoint(counts.withColumn("folded", normalize_text(column))).filter(
        col("folded") != ""
    )
    # Labels can be long, so use their hashes as vertex IDs.
    vertices = normalized.select("folded").distinct().withColumn("form", md5("folded"))
    spellings = normalized.select(column, "row_count", md5("folded").alias("form"))
    members = with_components(
        spellings, "form", build_one_edit_edges(vertices, "form", "folded")
    )
    clusters = members.groupBy("component").agg(
        F.min(struct(-col("row_count"), column))[column].alias("preferred_label"),
        count("*").alias("group_size"),
    )
    return join_null_safe(members, clusters, ["component"]).drop("form", "component")
