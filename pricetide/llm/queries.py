"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer files come
from ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, min_by, sha2, size, struct

from pricetide.llm import bpe, corpus, neighbours
from pricetide.llm.byte_pairs import BytePairModel
from pricetide.llm.corpus import KEY
from pricetide.llm.decontamination import find_contamination
from pricetide.llm.labels import is_held_out
from pricetide.llm.licenses import scan_licenses, summarize_licenses
from pricetide.llm.lines import remove_boilerplate
from pricetide.llm.near_duplicates import near_duplicate_classes
from pricetide.llm.quality import fit_quality, score_quality
from pricetide.llm.substrings import remove_repeated_passages
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.toxicity import fit_toxicity, score_toxicity
from pricetide.sources.scratch import materialized

CONTEXT_TOKENS = 4096
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and apply the quality classifier, using ``source`` as host and ``lang`` as path."""
    model = fit_quality(docs, labels.filter(~is_held_out()))
    return score_quality(docs, model, host=col("source"), path=col("lang"))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token ``ids`` and ``decoded`` text, using a lexicon built from ``docs``."""
    model = BytePairModel.load(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return bpe.encode(docs, model, bpe.build_lexicon(docs, model), with_decoded=True)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over the context limit."""
    model_path = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), model_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding the 20% holdout from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and the positions of its base phrase matches."""
    return summarize_licenses(scan_licenses(read_table(spark, data_dir, "documents")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer_dir).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count and top containment match."""
    docs = read_table(spark, data_dir, "documents")
    matches = (
        find_contamination(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy(*KEY)
        .agg(
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
        )
    )
    return (
        docs.select(corpus.doc_id(), *corpus.key())
        .join(matches, list(KEY), "left")
        .fillna(0, ["n_items", "containment"])
        .withColumn("contaminated", col("n_items") > 0)
        .select("doc_id", "contaminated", "n_items", "containment", "item_id")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return per-document word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).drop("row")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate clusters and flag all but each cluster's representative."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(*KEY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, excluding the 20% holdout from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_and_score_quality(docs, labels).drop(*KEY)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    with materialized(
        neighbours.filter_valid_vectors(embeddings, "vec_id", "embedding")
    ) as vectors:
        index = neighbours.build_index(vectors)
        queries = vectors.filter(col("id") % QUERY_STRIDE == 0)
        probes = neighbours.probes_for_recall(index, queries, NUM_NEIGHBOURS)
        return neighbours.search(index, queries, NUM_NEIGHBOURS, probes)
