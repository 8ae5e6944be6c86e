"""Find the most frequent values in a corpus without a full sort."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from pricetide.sources.scratch import checkpoint

_BINS_PER_DOUBLING = 16


def most_frequent(counts: DataFrame, min_count: int, limit: int) -> pa.Array:
    """Sum the partial counts ``n`` per ``value`` and return up to ``limit`` most frequent values.

    A histogram of the totals (at most about a thousand rows) provides a cutoff for prefiltering,
    so the final sort does not receive ``limit`` rows from every partition.
    """
    n = col("n")
    totals = checkpoint(
        counts.groupBy("value").agg(F.sum(n).alias("n")).filter(n >= min_count)
    )
    bin_id = floor(_BINS_PER_DOUBLING * log2(n))
    histogram = dict(sorted(totals.groupBy(bin_id).count().collect(), reverse=True))
    min_bin = next(
        (
            b
            for b, cum_count in zip(histogram, accumulate(histogram.values()))
            if cum_count >= limit
        ),
        0,
    )
    top_values = (
        totals.filter(bin_id >= min_bin).orderBy(n.desc(), "value").limit(limit)
    )
    return top_values.toArrow()["value"].combine_chunks()
