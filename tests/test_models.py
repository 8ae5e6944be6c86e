"""Test staging and the star schema against hand-computed results."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricetide import schemas
from pricetide.models import marts, publishing, staging
from pricetide.models.staging import DetailLevel
from pricetide.operators.checks import DuplicateKeyError
from pricetide.operators.frames import create_small_df
from tests.support import (
    assert_same_rows,
    make_feed_df,
    make_feed_row,
    make_rates_df,
    collect_sorted_rows,
    parse_utc,
)

FIELDS = (
    "sku",
    "gender_segment",
    "currency",
    "price_local",
    "sale_price_local",
    "record_source",
)
# Each case pairs a raw row with its expected (gender, effective price, effective USD price,
# discount amount, discount ratio), or None if the row is dropped.
CASES = [
    (("A1", "MEN", "USD", "100", "80", "a"), ("MEN", 80, 80, 20, 0.2)),
    (("A2", " WOMEN ", " eur ", "100", "120", "a"), ("WOMEN", 100, 125, 0, 0)),
    (("A3", "MEN|WOMEN", "GBP", "50", "None", "a"), ("UNISEX", 50, 100, 0, 0)),
    (("A4", "MEN|BOYS", "ZZZ", "40", None, "a"), ("KIDS", 40, None, 0, 0)),
    (("A5", "men", "XXX", "40", "30", "a"), ("OTHER", 30, 0, 10, 0.25)),
    (("A6", None, "USD", None, "25", "a"), ("OTHER", 25, 25, None, 0)),
    (("A7", "MEN", "USD", "None", "25", "a"), None),
    (("A8", "MEN", "KRW", "100000", None, "a"), None),
    (("A9", "GIRLS", "USD", "0", None, "a"), ("KIDS", 0, 0, 0, 0)),
    (("B1", "MEN", "USD", "10", None, "a"), None),
    (("B1", "MEN", "USD", "20", None, "b"), ("MEN", 20, 20, 0, 0)),
    (("B2", "MEN", "USD", "10", None, "z"), None),
    (("B2", "MEN", "USD", "30", None, None), ("MEN", 30, 30, 0, 0)),
    (("B3", "MEN", "USD", "200000", None, "z"), None),
    (("B3", "MEN", "USD", "60", None, "a"), ("MEN", 60, 60, 0, 0)),
    (("B4", "MEN", "USD", "10", "-5", "a"), ("MEN", -5, -5, 15, 1.5)),
    (("B5", "MEN", "USD", "70", None, "a"), ("MEN", 70, 70, 0, 0)),
    (("B5", "MEN", "USD", "90", None, "a"), None),
]


@pytest.fixture
def rates(spark):
    return make_rates_df(spark, EUR=1.25, GBP=2.0, KRW=1 / 1280, XXX=0.0)


@pytest.fixture
def feed(spark):
    return make_feed_df(
        spark, *[make_feed_row(**dict(zip(FIELDS, raw))) for raw, _ in CASES]
    )


def test_report_matches_hand_computed_amounts(warehouse, feed, rates):
    staged_df = staging.stage_prices(feed, rates)
    publishing.publish_star(warehouse, staged_df)
    measures = ("effective_price_local", "effective_price_usd", "discount_amount")
    expected = [
        (raw[0], *expected_values) for raw, expected_values in CASES if expected_values
    ]
    for report_df in (publishing.read_report(warehouse), marts.price_report(staged_df)):
        actual = collect_sorted_rows(
            report_df, "sku", "gender", *measures, "discount_percentage_local"
        )
        assert_same_rows(actual, expected)


def test_price_cap_can_be_overridden_or_disabled(feed):
    def get_max_price(cap):
        prices = collect_sorted_rows(
            staging.dedup_observations(feed, price_cap=cap), "price_local"
        )
        return max(price for (price,) in prices if price is not None)

    assert [get_max_price(cap) for cap in (100, 100_001, None)] == [
        70,
        100_000,
        200_000,
    ]


def test_malformed_rows_are_quarantined_with_raw_values(spark, warehouse):
    feed_df = make_feed_df(
        spark,
        make_feed_row(sku="date", snapshot_date="2024-02-30"),
        make_feed_row(sku="price", price_local="59,99"),
        make_feed_row(sku="sale", price_local="None", sale_price_local="sold out"),
        make_feed_row(sku="fine", snapshot_date=None, price_local=None),
    )
    quarantined_df = publishing.quarantine_feed(warehouse, feed_df)
    assert collect_sorted_rows(quarantined_df, "sku", "price_local", "drop_reason") == [
        ("date", "100", staging.BAD_DATE),
        ("price", "59,99", staging.BAD_PRICE),
        ("sale", "None", staging.BAD_SALE_PRICE),
    ]
    assert collect_sorted_rows(staging.clean_observations(feed_df), "sku") == [
        ("fine",)
    ]


def test_dates_in_configured_alternate_format_are_parsed(spark):
    date_strings = ["08/01/2024", "2024-01-15", "30/02/2024"]
    feed_df = make_feed_df(
        spark, *[make_feed_row(snapshot_date=text) for text in date_strings]
    )
    clean_df = staging.clean_observations(staging.with_iso_dates(feed_df, "dd/MM/yyyy"))
    assert collect_sorted_rows(clean_df, "snapshot_date") == [
        (date(2024, 1, 8),),
        (date(2024, 1, 15),),
    ]


def test_staging_validates_required_columns_and_ignores_others(feed):
    with pytest.raises(ValueError, match="record_source"):
        staging.clean_observations(feed.drop("record_source"))
    modified_df = feed.drop("size_count").withColumnRenamed("discount_pct", "tax_rate")
    assert collect_sorted_rows(
        staging.clean_observations(modified_df)
    ) == collect_sorted_rows(staging.clean_observations(feed))


conflicting_rows = st.builds(
    make_feed_row,
    snapshot_date=st.sampled_from(["2024-01-08", "2024-1-8", None]),
    record_source=st.sampled_from(["a", "b", None]),
    price_local=st.sampled_from(["5", "10", None]),
    sale_price_local=st.sampled_from(["7", None]),
    product_name=st.sampled_from(["x", "y", None]),
)


@given(st.lists(conflicting_rows, min_size=12, max_size=30))
def test_dedup_is_invariant_to_row_order_duplicates_and_detail_level(spark, rows):
    expected = staging.dedup_observations(make_feed_df(spark, *rows))
    for detail in (DetailLevel.PRICES, DetailLevel.FULL):
        actual = staging.dedup_observations(
            make_feed_df(spark, *rows[::-1], *rows[:5]), detail
        )
        assert collect_sorted_rows(actual) == collect_sorted_rows(
            expected, *actual.columns
        )


def test_dim_product_takes_max_of_each_attribute_independently(spark):
    feed_df = make_feed_df(
        spark,
        make_feed_row(product_name="Alpha", category="SHOES", gender_segment="MEN"),
        make_feed_row(
            product_name="Beta",
            category="APPAREL",
            gender_segment="BOYS",
            country_code="DE",
        ),
    )
    products_df = marts.dim_product(staging.dedup_observations(feed_df))
    assert collect_sorted_rows(products_df, "product_name", "category", "gender") == [
        ("Beta", "SHOES", "MEN")
    ]


def test_colliding_currency_codes_fan_out_rate_join(spark):
    feed_df = make_feed_df(spark, make_feed_row(currency="NZD"))
    staged_df = staging.stage_prices(feed_df, make_rates_df(spark, NZD=0.5, nzd=0.25))
    assert collect_sorted_rows(staged_df, "price_local", "price_usd") == [
        (100, 25),
        (100, 50),
    ]


def test_duplicate_dimension_key_leaves_published_marts_unchanged(
    spark, warehouse, feed, rates
):
    publishing.publish_star(warehouse, staging.stage_prices(feed, rates))
    rows_before = collect_sorted_rows(publishing.read_report(warehouse))
    colliding_df = make_feed_df(
        spark,
        make_feed_row(country_code="A-B", currency="C"),
        make_feed_row(country_code="A", currency="B-C"),
    )
    with pytest.raises(DuplicateKeyError, match="geography_key"):
        publishing.publish_star(warehouse, staging.stage_prices(colliding_df, rates))
    assert collect_sorted_rows(publishing.read_report(warehouse)) == rows_before


def make_payloads_df(spark, *payloads):
    rows = [(i, parse_utc("2024-01-01"), payload) for i, payload in enumerate(payloads)]
    return create_small_df(spark, rows, schemas.PAYLOAD_SCHEMA)


def test_publish_rates_overwrites_previous_seed(spark, warehouse):
    publishing.publish_rates(
        warehouse, make_payloads_df(spark, '{"rates": {"EUR": 0.8, "GBP": 0.5}}')
    )
    lookup_df = publishing.publish_rates(
        warehouse, make_payloads_df(spark, '{"rates": {" jpy": 160}}')
    )
    assert collect_sorted_rows(lookup_df) == [(" jpy", 0.00625)]
    seed_lines = collect_sorted_rows(
        spark.read.text(warehouse.current(publishing.RATE_SEED).path)
    )
    assert seed_lines == [(" jpy,0.00625",), ("currency_code,to_usd_rate",)]
