"""Holdout splitting and stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

from pricetide.llm import corpus
from pricetide.operators.frames import union_all
from pricetide.sources.scratch import checkpoint


def is_held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the deterministic evaluation fold (false for a null id)."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)


def with_sampled_labels(
    df: DataFrame, labels: DataFrame, label_column: str, max_per_class: int
) -> DataFrame:
    """Filter ``df`` to at most ``max_per_class`` ids per class and add ``label`` and ``weight``.

    Ids are sampled by hash, and the weight is the inverse of the class's sampling rate. Null ids
    and labels other than 0 and 1 are ignored. An id with conflicting labels gets the maximum.
    """
    valid_labels = checkpoint(
        labels.select(corpus.doc_id(), col(label_column).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5

    def sample_class(label: int) -> DataFrame:
        size = max(class_counts.get(label, 0), max_per_class)
        # Prefilter to keep the final sort small, oversampling so that enough ids remain.
        is_candidate = sample_key <= (2 * max_per_class + 50) / size
        sampled = (
            valid_labels.filter((col("label") == label) & is_candidate)
            .orderBy(sample_key)
            .limit(max_per_class)
        )
        return sampled.withColumn("weight", lit(size / max_per_class))

    return df.join(broadcast(union_all(map(sample_class, (0, 1)))), "doc_id")
