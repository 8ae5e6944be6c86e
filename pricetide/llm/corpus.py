"""Normalized corpus columns, and the key for joining results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from pricetide.operators.frames import quoted_col

# Composite key that identifies documents even with null or duplicate ids. Spark must infer both
# columns as non-nullable, or joins on them add null filters and stop reusing the text shuffle.
KEY = ("place", "variant")
_MAX_SORT_POSITION = 2**63 - 1


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def key() -> list[Column]:
    """Return the ``KEY`` columns: the id, with nulls sorting last, and a hash of the text.

    Any number of texts may have a null id, so those use a 64-bit hash. Otherwise a 32-bit hash,
    which is cheaper to shuffle, is enough to distinguish the few texts that may share an id.
    """
    short_hash = xxhash64("text").bitwiseAND(2**32 - 1)
    return [
        coalesce(doc_id(), lit(_MAX_SORT_POSITION)).alias("place"),
        when(isnull("doc_id"), xxhash64("text")).otherwise(short_hash).alias("variant"),
    ]


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*columns, struct(*map(quoted_col, docs.columns)).alias("row"))
