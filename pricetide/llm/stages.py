"""Pipeline stages that transform raw documents into token ids.

Each stage takes a SparkSession, the previous stage's documents and the directory of auxiliary
tables. All except ``encode_tokens`` preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    length,
    row_number,
    sha2,
    size,
    to_json,
    when,
    xxhash64,
)

from pricetide.llm import corpus
from pricetide.llm.corpus import KEY
from pricetide.llm.decontamination import find_contamination
from pricetide.llm.lines import remove_boilerplate
from pricetide.llm.near_duplicates import near_duplicate_classes
from pricetide.llm.queries import fit_and_score_quality, read_table, tokenize
from pricetide.operators.joins import broadcast_if_small


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Scores equal to the threshold pass. Duplicate rows are either all kept or all dropped.
    """
    rejected = fit_and_score_quality(
        docs, read_table(spark, data_dir, "labels")
    ).filter(~col("keep"))
    return _exclude_documents(docs, rejected)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove each boilerplate line from all but its first document, and update ``n_chars``.

    Documents left blank by the removal are dropped. Null and empty texts and duplicate rows pass
    through.
    """
    is_changed = col("n_removed") > 0
    cleaned = remove_boilerplate(docs, keep_first=True)
    cleaned = cleaned.filter(~is_changed | col("text").rlike(r"\S"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id.

    Null and empty texts form a single cluster.
    """
    duplicates = near_duplicate_classes(docs).filter("is_duplicate")
    dedup_window = Window.partitionBy(*KEY).orderBy(xxhash64(to_json("row")))
    return (
        corpus.pack_rows(_exclude_documents(docs, duplicates), *corpus.key())
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain half of a benchmark item, or 12 consecutive words of one.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return _exclude_documents(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, ``ids`` and a digest of the decoded text.

    Null and empty texts produce no token ids. Duplicate rows are preserved.
    """
    return tokenize(docs).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    keys = broadcast_if_small(excluded.select(*KEY).distinct())
    return (
        corpus.pack_rows(docs, *corpus.key())
        .join(keys, list(KEY), "left_anti")
        .select("row.*")
    )
