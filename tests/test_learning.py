"""Test the fitted models against brute-force implementations and held-out data."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, concat, lit, substring, when

from pricetide.learning import classifiers, matching, pricing, queries, taxonomy
from pricetide.models import marts, staging
from pricetide.operators.frames import create_small_df
from pricetide.operators.naive_bayes import compute_label_scores
from pricetide.sources.inputs import raw_prices
from tests.brute_force import find_connected_components, normalize_text, within_one_edit
from tests.support import (
    assert_same_rows,
    make_feed_df,
    make_feed_row,
    collect_sorted_rows,
    collect_sql_rows,
)

on_both_tables = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward"], indirect=True
)


def one_hot_encode(rows, *column_indices):
    """One-hot encode the given columns, returning the (index, value) levels and indicator matrix."""
    levels = [
        (index, level)
        for index in column_indices
        for level in sorted({row[index] for row in rows})
    ]
    return levels, np.array(
        [[row[i] == level for i, level in levels] for row in rows], float
    )


@on_both_tables
def test_product_families_match_brute_force(spark, data_dir):
    sku_names = collect_sql_rows(
        "SELECT DISTINCT sku, product_name FROM ${dedup_observations}", data_dir
    )
    skus_by_name = defaultdict(list)
    for sku, name in sku_names:
        if sku is not None:
            skus_by_name[normalize_text(name or "")].append(sku)
    sku_groups = [skus for name, skus in skus_by_name.items() if name]
    edges = [edge for skus in sku_groups for edge in itertools.pairwise(skus)]
    families = find_connected_components(itertools.chain(*skus_by_name.values()), edges)
    expected = [
        (sku, min(family), len(family)) for family in families for sku in family
    ]
    assert_same_rows(
        collect_sorted_rows(queries.product_families(spark, data_dir)), expected
    )


@on_both_tables
def test_spelling_groups_match_brute_force(spark, data_dir):
    label_counts = Counter(
        label
        for (label,) in collect_sorted_rows(raw_prices(spark, data_dir), "subcategory")
    )
    normalized = {
        label: normalize_text(label)
        for label in label_counts
        if normalize_text(label or "")
    }
    edges = [
        (left, right)
        for left, right in itertools.combinations(normalized, 2)
        if abs(len(normalized[left]) - len(normalized[right])) <= 1
        and within_one_edit(normalized[left], normalized[right])
    ]
    expected = [
        (
            label,
            label_counts[label],
            min(group, key=lambda variant: (-label_counts[variant], variant)),
            len(group),
        )
        for group in find_connected_components(normalized, edges)
        for label in group
    ]
    assert_same_rows(
        collect_sorted_rows(queries.subcategory_spelling_groups(spark, data_dir)),
        expected,
    )


def test_cluster_spellings_compares_long_labels_without_truncation(spark):
    text = "".join(random.Random(9).choices("abcdef", k=50_000))
    labels = [
        text,
        text,
        text[:-1] + "x",
        text[:40_000] + text[40_001:],
        text[:-3] + "yyy",
    ]
    groups_df = matching.cluster_spellings(
        create_small_df(spark, zip(labels), "label string"), "label"
    )
    assert Counter(collect_sorted_rows(groups_df, "preferred_label", "group_size")) == {
        (text, 3): 3,
        (labels[-1], 1): 1,
    }


def test_price_levels_are_transitive_and_null_for_disconnected_markets(spark):
    prices = [("a", "US", 10.0), ("a", "DE", 20.0), ("b", "DE", 1.0), ("b", "JP", 3.0)]
    prices += [("c", "NZ", 5.0), ("c", "AU", 6.0), ("d", "EG", 1.0), ("e", "US", 999.0)]
    staged_df = create_small_df(
        spark, prices, "sku string, country_code string, price_usd double"
    )

    def get_price_levels(base_country):
        levels_df = pricing.market_price_levels(staged_df, base_country)
        return dict(collect_sorted_rows(levels_df, "country_code", "price_level"))

    null_levels = dict.fromkeys(["US", "DE", "JP", "NZ", "AU", "EG"])
    assert get_price_levels("US") == pytest.approx(
        null_levels | {"US": 1, "DE": 2, "JP": 6}
    )
    assert get_price_levels("EG") == null_levels | {"EG": 1}
    assert get_price_levels("FR") == null_levels


def test_predicts_held_out_categories_without_label_leakage(spark, medium_data):
    products_df = marts.dim_product(
        staging.dedup_observations(raw_prices(spark, medium_data))
    )
    predictions = collect_sorted_rows(queries.predict_category(spark, medium_data))
    is_correct = [
        label == predicted
        for _, label, split, predicted in predictions
        if split == "test"
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.9
    assert {row[3] for row in predictions} <= {
        label for _, label, split, _ in predictions if split == "train"
    }

    is_test = substring("product_key", 1, 1).isin(*classifiers.TEST_KEY_DIGITS)
    masked_df = products_df.withColumn(
        "category", when(is_test, "?").otherwise(col("category"))
    )
    masked_predictions = collect_sorted_rows(
        classifiers.predict_category(masked_df), "sku", "predicted_category"
    )
    assert masked_predictions == [(row[0], row[3]) for row in predictions]


@pytest.mark.parametrize(("category", "predicted"), [(" shoes ", "SHOES"), ("", None)])
def test_products_without_text_fall_back_to_only_training_category(
    spark, category, predicted
):
    rows = [("f", "a", None, None, category), ("0", "b", "", None, "HATS")]
    columns = ("product_key", "sku", "product_name", "subcategory", "category")
    products_df = create_small_df(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    )
    actual = collect_sorted_rows(
        classifiers.predict_category(products_df), "predicted_category"
    )
    assert actual == [(predicted,), (predicted,)]


MARKDOWN_CASES_SQL = """
    WITH listed AS (SELECT * FROM ${keyed_observations} WHERE price_local > 0)
    SELECT snapshot_date, country_code, sku, later.effective_price_local < later.price_local
    FROM listed
    LEFT JOIN (SELECT * REPLACE (snapshot_date - 7 AS snapshot_date) FROM listed) AS later
        USING (snapshot_date, country_code, sku)
    WHERE listed.effective_price_local = listed.price_local
        AND snapshot_date >= (SELECT max(snapshot_date) - 28 FROM listed)
"""


@on_both_tables
def test_markdown_propensity_scores_all_recent_full_price_listings(spark, data_dir):
    predictions = collect_sorted_rows(queries.markdown_propensity(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in predictions], collect_sql_rows(MARKDOWN_CASES_SQL, data_dir)
    )
    assert all(0 <= row[4] <= 1 for row in predictions)


def test_predicts_markdowns_without_future_data_leakage(spark, medium_data):
    feed_df = raw_prices(spark, medium_data)
    predictions = collect_sorted_rows(classifiers.markdown_propensity(feed_df))
    positive_scores, negative_scores = (
        np.array([row[4] for row in predictions if row[3] is label])
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.75

    latest_date = predictions[-1][0]
    is_latest = col("snapshot_date").try_cast("date") == latest_date
    overrides = {"sale_price_local": "0.01", "available_size_count": "0"}
    perturbed_columns = {
        name: when(is_latest, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    actual = collect_sorted_rows(
        classifiers.markdown_propensity(feed_df.withColumns(perturbed_columns)).drop(
            "marked_down"
        )
    )
    expected = [(*row[:3], row[4]) for row in predictions if row[0] < latest_date]
    assert_same_rows([row for row in actual if row[0] < latest_date], expected)


def test_markdown_probability_defaults_to_half_without_history(spark):
    predictions_df = classifiers.markdown_propensity(
        make_feed_df(spark, make_feed_row())
    )
    assert collect_sorted_rows(
        predictions_df, "marked_down", "markdown_probability"
    ) == [(None, 0.5)]


def test_taxonomy_groups_translated_and_misspelled_labels(spark):
    # Synthetic catalogue. The German label for shorts contains the word for trousers.
    product_types = {
        ("FOOTWEAR", "Boots", "Stiefel"),
        ("FOOTWEAR", "Sandals", "Sandalen"),
        ("APPAREL", "Trousers", "Hose"),
        ("APPAREL", "Shorts", "Kurze Hose"),
    }
    sports = [("Running", "Lauf"), ("Hiking", "Wander"), ("Golf", "Golf")]
    rng, rows, expected = random.Random(8), [], {}
    for i, (category, english, german) in enumerate(sorted(product_types) * 60):
        sport = rng.choice(sports)
        labels = [f"{sport[0]} {english}", f"{sport[1]} {german}"][
            : rng.choice([1, 2, 2])
        ]
        labels += [f"{sport[0]} Botos"] * (i == 2)
        rows += [
            make_feed_row(sku=str(i), category=category, subcategory=label)
            for label in labels
        ]
        expected |= dict.fromkeys(labels, english.lower())
    rows += [
        make_feed_row(sku="card", category="GIFT_CARD", subcategory="Gift Card"),
        make_feed_row(sku=None, category=None, subcategory=""),
        make_feed_row(subcategory=None),
    ]
    expected |= {"Gift Card": "other gift_card", "": "other"}
    taxonomy_df = taxonomy.subcategory_taxonomy(make_feed_df(spark, *rows))
    assert (
        dict(collect_sorted_rows(taxonomy_df, "subcategory", "product_type"))
        == expected
    )


def test_learned_product_types_match_held_out_product_names(spark, medium_data):
    taxonomy_df = queries.subcategory_taxonomy(spark, medium_data)
    type_by_label = dict(
        collect_sorted_rows(taxonomy_df, "subcategory", "product_type")
    )
    assert len(set(type_by_label.values())) <= 25
    nouns = {
        "shoes",
        "boots",
        "sandals",
        "shirt",
        "shorts",
        "trousers",
        "jacket",
        "hoodie",
        "bag",
    }
    pairs = collect_sql_rows(
        """SELECT DISTINCT subcategory, lower(string_split(product_name, ' ')[-1]) FROM raw_prices
        WHERE subcategory IS NOT NULL""",
        medium_data,
    )
    assert (
        np.mean(
            [type_by_label[label] == noun for label, noun in pairs if noun in nouns]
        )
        >= 0.9
    )


def test_naive_bayes_retains_rare_tokens_in_large_vocabulary(spark):
    filler_token = concat(lit("w"), (col("id") % 270_000).cast("string"))
    train_df = (
        spark.range(540_000)
        .select(array(filler_token), col("id") % 2)
        .toDF("tokens", "label")
    )
    train_df = train_df.union(
        create_small_df(spark, [(["rare"], 1), (["odd"], 0)], train_df.schema)
    )
    test_df = create_small_df(
        spark, [(["rare", "new"],), (["odd"],)], "tokens array<string>"
    )
    scores = collect_sorted_rows(
        compute_label_scores(train_df.withColumn("weight", lit(1)), test_df)
    )
    (_, _, odd_0), (_, _, odd_1), (_, _, rare_0), (_, _, rare_1) = scores
    assert rare_1 - rare_0 == pytest.approx(math.log(11)) == odd_0 - odd_1


def test_product_type_prices_groups_rare_types_and_compares_to_global_price(spark):
    taxonomy_rows = [
        ("Boots", "boots", 3),
        ("Stiefel", "boots", 1),
        ("Cap", "caps", 1),
        ("", "hats", 1),
    ]
    rows = [("US", "Boots", 10.0), ("US", "Boots", None), ("DE", "Stiefel", 20.0)]
    rows += [
        ("DE", "Boots", 30.0),
        ("US", "Cap", None),
        ("US", "", None),
        (None, "Cap", 5.0),
    ]
    staged_schema = (
        "country_code string, subcategory string, effective_price_usd double"
    )
    type_prices_df = taxonomy.product_type_prices(
        create_small_df(spark, rows, staged_schema),
        create_small_df(
            spark,
            taxonomy_rows,
            "subcategory string, product_type string, row_count long",
        ),
        max_types=2,
    )
    assert collect_sorted_rows(type_prices_df) == [
        ("boots", "DE", ["Boots", "Stiefel"], 2, 25.0, 1.25),
        ("boots", "US", ["Boots"], 2, 10.0, 0.5),
        ("other", "US", ["", "Cap"], 2, None, None),
    ]
