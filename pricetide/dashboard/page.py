"""Serve the full dashboard from the published marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from pricetide.dashboard import charts, figures
from pricetide.dashboard.filters import Selection, facet_filter, filter_options
from pricetide.dashboard.totals import PAGE_GRAIN, PRICE, totals_by
from pricetide.models.marts import REPORT_COLUMNS
from pricetide.models.publishing import DIM_PRODUCT, read_report
from pricetide.operators.frames import union_all
from pricetide.operators.ranking import top_k
from pricetide.operators.sampling import sample_rows
from pricetide.session import run_concurrently
from pricetide.sources.scratch import checkpoint, write_and_reload
from pricetide.sources.warehouse import Warehouse

DASHBOARD_SCHEMA = "dashboard"
SAMPLE_ROWS = 10

# Report columns required by the KPIs and charts.
_METRIC_INPUT_COLUMNS = (*PAGE_GRAIN, "product_name", PRICE, "discount_amount_usd")
# Columns plotted by each chart: label, value and optional colour.
_CHART_COLUMNS = {
    "price_trend": ("date_day", "avg_price_usd"),
    "market_ranking": ("country_code", "avg_price_usd"),
    "top_products": ("product_name", "max_price_usd"),
    "gender_share": ("gender", "row_share"),
    "category_gender_prices": ("category", "avg_price_usd", "gender"),
    "price_box_stats": ("category", "q2", "gender"),
}
_SAMPLE_COLUMN_ALIASES = {
    "date_day": "sample_date",
    "country_code": "sample_country",
    "sku": "sample_sku",
    PRICE: "sample_price_usd",
}


def serve_dashboard(
    warehouse: Warehouse,
    categories: Selection = None,
    genders: Selection = None,
    sample_columns: Sequence[str] = REPORT_COLUMNS,
) -> dict[str, DataFrame]:
    """Build the filter options, summary row, six chart tables and sample for the given filters.

    The marts are joined once and the filtered rows are materialised for reuse across panels. Only
    ``sample_columns`` and the metric input columns are carried through the join and written.
    """
    products = warehouse.read(DIM_PRODUCT)
    filtered = facet_filter(read_report(warehouse), categories, genders)
    report = write_and_reload(
        filtered.select(*dict.fromkeys((*sample_columns, *_METRIC_INPUT_COLUMNS)))
    )

    def build_rollup_panels() -> dict[str, DataFrame]:
        totals = checkpoint(totals_by(report, *PAGE_GRAIN))
        return {
            "dashboard_summary": figures.dashboard_summary(totals),
            "price_trend": charts.price_trend(totals),
            "category_gender_prices": charts.category_gender_prices(totals),
            "gender_share": charts.gender_share(totals),
            "market_ranking": charts.market_ranking(totals),
        }

    rollup_panels, box_stats = run_concurrently(
        warehouse.spark, [build_rollup_panels, lambda: charts.price_box_stats(report)]
    )
    return {
        "filter_options": filter_options(products, categories, genders),
        **rollup_panels,
        "price_box_stats": box_stats,
        "top_products": charts.top_products(totals_by(report, "product_name")),
        "sample": sample_rows(report, SAMPLE_ROWS),
    }


def page_items(page: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``serve_dashboard`` tables into one DataFrame with a row per displayed item."""
    options = page["filter_options"].select(
        concat("facet", lit("_options")).alias("panel"),
        col("facet_value").alias("label"),
        col("is_selected").cast("double").alias("value"),
    )
    summary = page["dashboard_summary"]
    numeric_columns = [
        name for name, dtype in summary.dtypes if dtype in ("bigint", "double")
    ]
    sample = top_k(
        page["sample"].select(*_SAMPLE_COLUMN_ALIASES),
        list(_SAMPLE_COLUMN_ALIASES),
        SAMPLE_ROWS,
        "label",
    )
    panels = {
        "dashboard_summary": summary.unpivot([], numeric_columns, "label", "value"),
        "sample": sample.withColumnsRenamed(_SAMPLE_COLUMN_ALIASES),
    }
    for name, columns in _CHART_COLUMNS.items():
        panels[name] = page[name].select(*columns).toDF("label", "value", *columns[2:])
    labelled_panels = [
        df.withColumns({"panel": lit(name), "label": col("label").cast("string")})
        for name, df in panels.items()
    ]
    items = union_all([options, *labelled_panels])
    return items.select(
        "panel", "label", "gender", "value", *_SAMPLE_COLUMN_ALIASES.values()
    )
