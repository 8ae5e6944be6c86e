"""Parse dates and numbers from feed strings.

Spark's casts accept more than the feed allows ('12d', 'NaN', '2024', '2024-01-08 junk'), so every
cast is guarded by a regex. Invalid input returns null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

MONEY = "decimal(18,4)"

# Sentinel written by the collectors when a shop shows no price.
NO_PRICE = "None"

_DIGITS = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
_PLAIN_NUMBER = rf"^ *{_DIGITS} *\z"
_NUMBER = rf"^ *{_DIGITS}(?:[eE][+-]?[0-9]+)? *\z"
_DAY = r"^ *(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *\z"


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-m-d format, allowing surrounding spaces."""
    return when(text.rlike(_DAY), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, allowing surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_price(text: Column) -> Column:
    """Parse a decimal with scale 4, rounding half away from zero. Null if invalid or too large."""
    amount = text.try_cast(MONEY)
    return (
        when(text == NO_PRICE, None)
        .when(text.rlike(_PLAIN_NUMBER), amount)
        .when(~text.rlike(_NUMBER), None)
        # Rescaling '1e-99999999' as a decimal would take minutes.
        .when(F.abs(text.try_cast("double")) < 1e-9, lit(0).cast(MONEY))
        .otherwise(amount)
    )
