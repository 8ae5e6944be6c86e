"""Remove boilerplate: lines that occur on many distinct sites.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches are merged before the
shuffle and are bounded in size, so a line on millions of sites costs no more than any other. Exact
distinct counts are computed only for lines whose estimate is too close to the threshold to trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from pricetide.llm import corpus
from pricetide.llm.corpus import KEY
from pricetide.operators.frames import with_columns_evaluated_once
from pricetide.operators.joins import broadcast_if_small
from pricetide.sources.scratch import checkpoint, materialized

_TRIM_CHARS = " \t\r\x0b\x0c"
# Estimates within this many standard errors of the threshold fall back to an exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove the lines that occur on at least ``min_sites`` distinct sites.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_removed`` and the input ``row`` for
    each row. Lines are split on line feeds and trimmed for comparison; blank lines are preserved,
    and retained lines are unchanged. With ``keep_first``, a line is retained in the document with
    the smallest id that contains it, so one copy of a widely syndicated article is preserved.

    Null text stays null, and null and empty texts have zero lines. A null site is not counted, but
    its documents are still cleaned. Null ids sort last. Duplicate rows do not increase site counts
    and each get the same result.
    """
    with materialized(line_occurrences(docs, site_column)) as occurrences:
        boilerplate = find_boilerplate_lines(occurrences, min_sites, sketch_bits)
        to_remove = occurrences.join(broadcast_if_small(boilerplate), "line")
        if keep_first:
            to_remove = to_remove.filter(col("place") != col("first_place"))
        removals = checkpoint(
            to_remove.groupBy(*KEY).agg(collect_set("number").alias("marked"))
        )

    df = corpus.pack_rows(docs, *corpus.key(), corpus.doc_id()).join(
        removals, list(KEY), "left"
    )
    df = with_columns_evaluated_once(df, lines=_split_lines(col("row.text")))
    lines = col("lines")
    remove_idx = col("marked")
    keep_idx = array_except(sequence(lit(0), size(lines) - 1), remove_idx)
    cleaned = array_join(transform(keep_idx, lambda i: lines[i]), "\n")
    return df.select(
        "doc_id",
        when(remove_idx.isNull(), col("row.text")).otherwise(cleaned).alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size(remove_idx), lit(0)).cast("long").alias("n_removed"),
        "row",
    )


def line_occurrences(docs: DataFrame, site_column: str) -> DataFrame:
    """Return the document key, line ``number``, line hash and site hash of each non-blank line."""
    site_hash = when(col(site_column).isNotNull(), xxhash64(site_column)).alias("site")
    lines = posexplode(_split_lines(col("text"))).alias("number", "line")
    trimmed = btrim("line", lit(_TRIM_CHARS))
    return (
        docs.select(*corpus.key(), site_hash, "text")
        .select(*KEY, "site", lines)
        .filter(trimmed != "")
        .withColumn("line", xxhash64(trimmed))
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites and its first document, ``first_place``."""
    margin = 1 + _MARGIN_STD_ERRORS * min_sites * 1.04 / 2 ** (sketch_bits / 2)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    candidates = checkpoint(
        occurrences.groupBy("line")
        .agg(estimate.alias("n_sites"), F.min("place").alias("first_place"))
        .filter(col("n_sites") >= min_sites - margin)
    )
    is_above_margin = col("n_sites") > min_sites + margin
    verified = (
        occurrences.join(
            broadcast_if_small(candidates.filter(~is_above_margin)), "line"
        )
        .groupBy("line", "first_place")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .unionByName(verified)
        .select("line", "first_place")
    )


def _split_lines(text: Column) -> Column:
    return split(nullif(text.cast("string"), lit("")), "\n")
