"""Unit tests for column expressions."""

import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricetide.functions import calendar, keys, labels, parsing, prices
from pricetide.operators.frames import create_small_df
from tests.support import collect_sorted_rows, parse_utc

NUMBER = re.compile(r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *")


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, zip(values), f"value {data_type}")
    return dict(
        collect_sorted_rows(df.select("value", column_fn(col("value")).alias("result")))
    )


def test_parse_day_accepts_only_valid_year_month_day_dates(spark):
    valid = dict.fromkeys(["2024-01-08", "2024-1-8", " 2024-01-08 "], date(2024, 1, 8))
    invalid = dict.fromkeys(
        [
            None,
            "",
            "2024",
            "2024-01",
            "2024-02-30",
            "0000-01-01",
            "08/01/2024",
            "2024-01-08T00",
        ]
        + ["2024-01-08\n", "\t2024-01-08"]
    )
    assert apply(spark, parsing.parse_day, valid | invalid) == valid | invalid


def test_parse_price_rounds_half_up_and_returns_null_on_overflow(spark):
    expected = {
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "1.7e+03": Decimal(1700),
        "99999999999999.99994": Decimal("99999999999999.9999"),
        "99999999999999.99995": None,
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        "1e999999999": None,
        "None": None,
        "NaN": None,
    }
    assert apply(spark, parsing.parse_price, expected) == expected


@given(st.lists(st.text("00159.+-eE d\t", max_size=7), min_size=200, max_size=200))
def test_numeric_parsers_match_python(spark, texts):
    def expected_number(text):
        return (
            float(text)
            if NUMBER.fullmatch(text) and math.isfinite(float(text))
            else None
        )

    def expected_price(text):
        in_range = (
            expected_number(text) is not None and abs(expected_number(text)) < 1e14
        )
        return (
            Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if in_range
            else None
        )

    assert apply(spark, parsing.parse_number, texts) == {
        text: expected_number(text) for text in texts
    }
    assert apply(spark, parsing.parse_price, texts) == {
        text: expected_price(text) for text in texts
    }


def test_surrogate_key_hashes_are_stable(spark):
    schema = "day date, country_code string, sku string, currency string"
    df = create_small_df(spark, [(date(2024, 1, 1), "US", "A1", None)], schema)
    hashed_df = df.select(
        keys.surrogate_key("day", "country_code", "sku"), keys.geography_key()
    )
    assert tuple(hashed_df.first()) == (
        "841ef508f5386a6694c6f6c65d54d2f9",
        "8e632af1e74a9c196c90de49d0cee095",
    )


def test_normalize_gender_maps_labels_to_five_categories(spark):
    expected = {
        "MEN": "MEN",
        "WOMEN": "WOMEN",
        "MEN|WOMEN": "UNISEX",
        "WOMEN|MEN": "UNISEX",
        "MEN|BOYS": "KIDS",
        "GIRLS": "KIDS",
        "UNISEX": "OTHER",
        "men": "OTHER",
        None: "OTHER",
    }
    assert apply(spark, labels.normalize_gender, expected) == expected


def test_normalize_currency_trims_spaces_but_not_tabs(spark):
    expected = {" eur ": "EUR", "usd\t": "USD\t", None: None}
    assert apply(spark, labels.normalize_currency, expected) == expected


def test_normalize_text_preserves_accents(spark):
    expected = {"\xa0ÉLAN \n\N{EM SPACE}2\t": "élan 2", "ΟΔΟΣ": "οδος", " ": ""}
    assert apply(spark, labels.normalize_text, expected) == expected


def test_invert_fx_quote_returns_zero_for_non_positive_quotes(spark):
    expected = {0.8: 1.25, 0.0: 0.0, -1.0: 0.0}
    assert apply(spark, prices.invert_fx_quote, expected, "double") == expected


def test_day_and_hour_truncation_uses_utc(spark):
    end_of_day = parse_utc("2024-03-04 23:59:59.9")
    assert apply(spark, calendar.utc_day, [end_of_day], "timestamp") == {
        end_of_day: date(2024, 3, 4)
    }
    assert apply(spark, calendar.utc_hour, [end_of_day], "timestamp") == {
        end_of_day: parse_utc("2024-03-04 23:00")
    }


def test_weeks_run_from_monday_to_sunday(spark):
    monday = date(2024, 1, 1)
    sunday = date(2024, 1, 7)
    expected = {monday: monday, sunday: monday}
    assert apply(spark, calendar.week_start, expected, "date") == expected
