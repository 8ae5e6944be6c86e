"""Tests for the dashboard served from published marts and for raw feed profiling."""

import pytest

from pricetide.dashboard.filters import facet_filter
from pricetide.dashboard.page import serve_dashboard
from pricetide.dashboard.queries import dashboard_page
from pricetide.models.loading import build_marts
from pricetide.operators.frames import create_small_df
from pricetide.profiling import numbers, studies
from pricetide.profiling.queries import lookup_sku
from pricetide.sources import inputs
from tests.support import (
    assert_matches_sql,
    make_feed_df,
    make_feed_row,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def marts(spark, awkward_data):
    return build_marts(spark, awkward_data)


def test_empty_selection_returns_zero_counts_and_empty_charts(marts):
    page = serve_dashboard(marts, genders=[])
    summary = page.pop("dashboard_summary")
    assert collect_sorted_rows(summary) == [
        (0, None, 0, None, None, 0, None, 0, None, None, None)
    ]
    facet_selections = set(
        collect_sorted_rows(page.pop("filter_options"), "facet", "is_selected")
    )
    assert facet_selections == {("category", True), ("gender", False)}
    assert all(chart.isEmpty() for chart in page.values())


def test_outliers_are_strictly_outside_per_segment_iqr_bounds(spark):
    # For MEN, Q1 is 10 and Q3 is 20, so the IQR outlier bounds are -5 and 35.
    prices = ["-6", "-5", "10", "12", "15", "18", "20", "35", "3.6e1", "n/a"]
    rows = [make_feed_row(price_local=price) for price in prices]
    rows += [
        make_feed_row(gender_segment=segment, price_local="900")
        for segment in ("MEN ", "MEN ", None)
    ]
    outliers = numbers.segment_outliers(make_feed_df(spark, *rows))
    assert collect_sorted_rows(outliers, "side", "price_local") == [
        ("high", 36.0),
        ("low", -6.0),
    ]


@pytest.mark.parametrize(
    ("categories", "admitted"),
    [
        (None, ["A", "a", None]),
        ([], []),
        (["a"], ["a"]),
        ([None], [None]),
        (["?", "A"], ["A"]),
    ],
)
def test_facet_filter_keeps_only_selected_values(spark, categories, admitted):
    df = create_small_df(
        spark, zip(["a", "A", None], ["MEN"] * 3), "category string, gender string"
    )
    assert collect_sorted_rows(
        facet_filter(df, categories, ["MEN"]), "category"
    ) == list(zip(admitted))


@pytest.mark.parametrize("study", [studies.explore_feed, studies.audit_acceptance])
def test_profiling_tables_match_sql(spark, awkward_data, study):
    tables = study(inputs.raw_prices(spark, awkward_data))
    assert len(tables) == 5
    for name, df in tables.items():
        assert_matches_sql(df, name, awkward_data)


@pytest.mark.parametrize(
    ("sku", "is_known"), [("it's 100%", True), ("S%", False), ("' OR '1", False)]
)
def test_sku_lookup_treats_input_as_literal(spark, awkward_data, sku, is_known):
    actual = set(collect_sorted_rows(lookup_sku(spark, awkward_data, sku), "sku"))
    assert actual == ({(sku,)} if is_known else set())
