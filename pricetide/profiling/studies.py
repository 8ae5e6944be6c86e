"""Exploratory profile and acceptance audit of a raw feed. Each returns DataFrames by table name."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pricetide.operators.distributions import compute_histogram
from pricetide.operators.frames import combine_single_row_frames
from pricetide.profiling import feed as profiles
from pricetide.profiling import numbers
from pricetide.session import run_concurrently
from pricetide.sources.scratch import checkpoint

PROFILE_SCHEMA = "profile"


def explore_feed(feed: DataFrame) -> dict[str, DataFrame]:
    """Profile the numeric columns and build the tables for four exploratory charts."""
    value_counts = numbers.count_raw_values(feed)
    list_prices = numbers.get_numeric_value_counts(value_counts, "price_local")
    builders = {
        "exploration_profile": partial(numbers.numeric_profile, value_counts),
        "category_counts": partial(profiles.category_counts, feed),
        "price_histogram": partial(compute_histogram, list_prices),
        "price_density": partial(numbers.price_density, list_prices),
        "segment_box_stats": partial(numbers.segment_box_stats, feed),
    }
    return dict(zip(builders, run_concurrently(feed.sparkSession, builders.values())))


def audit_acceptance(feed: DataFrame) -> dict[str, DataFrame]:
    """Audit feed quality before modelling, returning a one-row summary and four detail tables."""
    shared_aggregates = (
        profiles.duplicate_summary(feed),
        profiles.count_labels(feed, "gender_segment"),
        profiles.count_labels(feed, "subcategory"),
    )
    duplicate_stats, gender_counts, subcategory_counts = run_concurrently(
        feed.sparkSession, [partial(checkpoint, df) for df in shared_aggregates]
    )
    return {
        "acceptance_audit": combine_single_row_frames(
            duplicate_stats.drop("first_repeated_sku"),
            gender_counts.agg(count("gender_segment").alias("gender_labels")),
            subcategory_counts.agg(count("subcategory").alias("subcategories")),
            profiles.count_implausible_prices(feed),
        ),
        "null_profile": profiles.null_profile(feed),
        "duplicate_drilldown": profiles.duplicate_drilldown(feed, duplicate_stats),
        "segment_frequency": profiles.rank_by_frequency(
            gender_counts, "gender_segment"
        ),
        "subcategory_extremes": profiles.label_extremes(
            subcategory_counts, "subcategory"
        ),
    }
