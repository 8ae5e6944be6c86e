"""Price and exchange-rate arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import least, try_divide, when


def effective_price(
    list_price: Column | str = "price_local",
    sale_price: Column | str = "sale_price_local",
) -> Column:
    """Return the price paid: the lower of the list and sale prices, ignoring nulls."""
    return least(list_price, sale_price)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding. Return null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def discount_ratio(list_price: Column, paid_price: Column) -> Column:
    """Return the discount as a fraction of list price, or 0 if the list price is not positive."""
    return when(list_price > 0, ratio(list_price - paid_price, list_price)).otherwise(
        0.0
    )


def invert_fx_quote(units_per_usd: Column) -> Column:
    """Return USD per unit of a currency, or 0 if the quote is not positive."""
    return when(units_per_usd > 0, 1.0 / units_per_usd).otherwise(0.0)
