"""Dashboard metrics aggregated over every combination of dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lag,
    rank,
    row_number,
    shiftright,
    when,
)

from pricetide.dashboard.totals import (
    PAGE_GRAIN,
    mean_discount,
    mean_price,
    measures,
    row_count,
)


def dashboard_cube(report: DataFrame) -> DataFrame:
    """Cube row counts, exact distinct SKU counts and means by date, country, category and gender.

    ``rolled_up`` is the grouping ID: a bitmask with 8, 4, 2 and 1 set when the respective dimension
    is rolled up.

    A plain cube with a distinct count would shuffle every row sixteen times. Each SKU has a single
    category and gender, so distinct counts are additive across those dimensions. For date and
    country, flagging each SKU's first row per grouping set makes the counts additive too. The cube
    can then run on pre-aggregated totals.
    """
    date_window = Window.partitionBy("sku").orderBy("date_day", "country_code")
    country_window = Window.partitionBy("sku").orderBy("country_code")

    def is_first_in_peer_group(window: WindowSpec) -> Column:
        return row_number().over(window) == rank().over(window)

    is_first = row_number().over(date_window) == 1
    # Order matters: the flags are indexed by ``rolled_up // 4``.
    flags = {
        "first_on_date_in_country": is_first_in_peer_group(date_window),
        "first_on_date": is_first
        | ~lag("date_day").over(date_window).eqNullSafe(col("date_day")),
        "first_in_country": is_first_in_peer_group(country_window),
        "first_of_all": is_first,
    }
    flag_counts = [count(when(col(flag), col("sku"))).alias(flag) for flag in flags]
    totals = (
        report.withColumns(flags).groupBy(*PAGE_GRAIN).agg(*measures(), *flag_counts)
    )

    grouping_id = F.grouping_id().cast("int")
    sku_count = get(array(*map(F.sum, flags)), shiftright(grouping_id, 2))
    metrics = {
        "row_count": row_count(),
        "sku_count": sku_count,
        "avg_price_usd": mean_price(),
        "avg_discount_usd": mean_discount(),
    }
    return (
        totals.cube(*PAGE_GRAIN)
        .agg(
            grouping_id.alias("rolled_up"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .select("rolled_up", *PAGE_GRAIN, *metrics)
    )
