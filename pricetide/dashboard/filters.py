"""Category and gender filters.

A selection of ``None`` matches all rows and an empty selection matches no rows. Include ``None`` in
a selection to match null values.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from pricetide.dashboard.totals import mean_price, row_count
from pricetide.operators.joins import join_null_safe

Selection = Collection[str | None] | None

_WILDCARD = "*"


def facet_values(df: DataFrame) -> DataFrame:
    """Return the distinct categories and genders in the report table or product dimension."""
    return df.unpivot([], ["category", "gender"], "facet", "facet_value").distinct()


def filter_options(
    df: DataFrame, categories: Selection, genders: Selection
) -> DataFrame:
    """Return all ``facet_values`` with an ``is_selected`` flag."""
    category_match, gender_match = (
        _is_selected("facet_value", selection) for selection in (categories, genders)
    )
    is_selected = when(col("facet") == "category", category_match).otherwise(
        gender_match
    )
    return facet_values(df).withColumn("is_selected", coalesce(is_selected, lit(False)))


def facet_filter(
    df: DataFrame, categories: Selection = None, genders: Selection = None
) -> DataFrame:
    """Filter by category and gender. On stored marts, this is pushed down to the dimension scan."""
    return df.filter(
        _is_selected("category", categories) & _is_selected("gender", genders)
    )


def answer_filter_requests(totals: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the KPIs for each filter request from totals at ``PAGE_GRAIN``.

    Requests are never joined to report rows. Selections are deduplicated and joined to one summary
    row per category, gender and country.
    """
    keyed_requests = requests.withColumns(
        {name: _options(name) for name in ("categories", "genders")}
    )
    keyed_requests = keyed_requests.withColumn(
        "selection", to_json(array("categories", "genders"))
    )
    selection_keys = (
        keyed_requests.select("selection", "categories", "genders")
        .distinct()
        .withColumn("category", explode("categories"))
        .select("selection", "category", explode("genders").alias("gender"))
    )
    segments = _market_segments(totals)
    for facet in ("category", "gender"):
        join_keys = array(_facet_join_key(col(facet)), lit(_WILDCARD))
        segments = segments.withColumn(facet, explode(join_keys))
    matched = selection_keys.join(segments, ["category", "gender"])

    latest_date = F.max("latest.date_day").over(Window.partitionBy("selection"))
    latest_totals = when(col("latest.date_day") == latest_date, col("latest"))
    kpis = (
        matched.withColumn("latest", latest_totals)
        .groupBy("selection")
        .agg(
            row_count().alias("total_records"),
            mean_price().alias("avg_price_usd"),
            count_distinct("category_name").alias("category_count"),
            count_distinct("country_code").alias("country_count"),
            F.max("latest.date_day").alias("latest_date"),
            mean_price("latest.").alias("latest_avg_price_usd"),
        )
    )
    return (
        join_null_safe(
            keyed_requests.select("request_id", "selection"),
            kpis,
            ["selection"],
            "left",
        )
        .drop("selection")
        .fillna(0, ["total_records", "category_count", "country_count"])
    )


def _market_segments(totals: DataFrame) -> DataFrame:
    """Aggregate by category, gender and country, keeping each group's ``latest`` daily totals."""
    return totals.groupBy("category", "gender", "country_code").agg(
        col("category").alias("category_name"),
        *[
            F.sum(name).alias(name)
            for name in ("row_count", "price_count", "price_sum")
        ],
        F.max(struct("date_day", "price_count", "price_sum")).alias("latest"),
    )


def _facet_join_key(value: Column) -> Column:
    """Encode a facet value as a join key so that nulls, strings and the wildcard never collide."""
    return coalesce(concat(lit("="), value), lit("null"))


def _options(selection_column: str) -> Column:
    """Return a selection's sorted, deduplicated join keys, or the wildcard if it is null."""
    join_keys = sort_array(array_distinct(transform(selection_column, _facet_join_key)))
    return coalesce(join_keys, array(lit(_WILDCARD)))


def _is_selected(column: str, selection: Selection) -> Column:
    if selection is None:
        return lit(True)
    in_selection = col(column).isin([value for value in selection if value is not None])
    return in_selection | isnull(column) if None in selection else in_selection
