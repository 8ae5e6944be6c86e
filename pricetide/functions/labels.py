"""Normalise the feed's free-form labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

# Canonical warehouse genders and the feed labels that map to them.
GENDERS = ("MEN", "WOMEN", "UNISEX", "KIDS", "OTHER")
ADULT_LABELS = ("MEN", "WOMEN")
UNISEX_LABELS = ("MEN|WOMEN", "WOMEN|MEN")
KIDS_PATTERN = "BOYS|GIRLS"


def normalize_gender(label: Column) -> Column:
    """Map a trimmed label to ``GENDERS`` (case-sensitive). Unknown and null labels become OTHER."""
    return (
        when(label.isin(*ADULT_LABELS), label)
        .when(label.isin(*UNISEX_LABELS), "UNISEX")
        .when(label.rlike(KIDS_PATTERN), "KIDS")
        .otherwise("OTHER")
    )


def normalize_currency(code: Column | str) -> Column:
    """Uppercase a currency code and trim surrounding spaces. Tabs are not trimmed."""
    return upper(trim(code))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing each run of Unicode whitespace to a single space."""
    return trim(regexp_replace(lower(text), r"\p{IsWhite_Space}+", " "))


def words(text: Column | str) -> Column:
    """Tokenise text into distinct lowercase words, preserving order. Null gives an empty array."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)
    return coalesce(array_distinct(tokens), array())


def normalize_category(category: Column | str) -> Column:
    """Uppercase a category and trim surrounding spaces. Return null if the result is empty."""
    return nullif(upper(trim(category)), lit(""))
