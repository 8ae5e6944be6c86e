"""Multinomial naive Bayes with the model stored as a DataFrame, so rare tokens need no pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_distinct,
    explode,
    lit,
    log,
    log1p,
    when,
)

from pricetide.operators.joins import broadcast_if_small, join_null_safe
from pricetide.sources.scratch import checkpoint


def compute_label_scores(
    train_df: DataFrame, samples_df: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Compute a log-probability ``score`` per ``label`` and distinct ``tokens`` in ``samples_df``.

    ``train_df`` has ``tokens``, ``label`` and ``weight``. Scores are unnormalized (defined up to a
    constant per sample), and out-of-vocabulary tokens are ignored. Only observed (token, label)
    pairs are stored; the smoothing term for unobserved pairs is added per label. A null sentinel
    token appended to every array carries the class prior counts and joins each sample to all labels.
    """
    token, count = col("token"), col("count")
    exploded_token = explode(array_append("tokens", lit(None).cast("string"))).alias(
        "token"
    )
    counts_df = checkpoint(
        train_df.select("label", "weight", exploded_token)
        .groupBy("token", "label")
        .agg(F.sum("weight").alias("count"))
        .withColumn("share", 1 / F.count("*").over(Window.partitionBy("token")))
    )
    (vocab_size,) = counts_df.agg(count_distinct(token)).first()
    total = F.sum(when(token.isNotNull(), count).otherwise(0))
    unseen_log_prob = log(smoothing / (total + smoothing * max(vocab_size, 1))).alias(
        "unseen"
    )
    model_df = join_null_safe(
        counts_df, counts_df.groupBy("label").agg(unseen_log_prob), ["label"]
    )

    log_gain = when(token.isNull(), log(count)).otherwise(log1p(count / smoothing))
    in_vocab_share = F.sum(when(token.isNotNull(), col("share")).otherwise(0))
    sample_tokens_df = (
        samples_df.select("tokens").distinct().select("tokens", exploded_token)
    )
    num_in_vocab = F.round(F.sum("known").over(Window.partitionBy("tokens")))
    return (
        join_null_safe(sample_tokens_df, broadcast_if_small(model_df), ["token"])
        .groupBy("tokens", "label", "unseen")
        .agg(F.sum(log_gain).alias("gain"), in_vocab_share.alias("known"))
        .select(
            "tokens",
            "label",
            (col("gain") + num_in_vocab * col("unseen")).alias("score"),
        )
    )
