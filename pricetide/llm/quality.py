"""Document quality classifier that combines text features with a site-level prior.

Logistic regression on text statistics gives each document a likelihood ratio. The prior comes from
a hierarchical beta-binomial model: the fraction of good documents under the path is shrunk towards
the host rate, which is shrunk towards the corpus rate. Shrinkage at each level is estimated from
the between-group variance (empirical Bayes), so sparse sites stay close to their parent rate and
the site only affects the score if quality varies by site. Priors are leave-one-out: each document
is excluded from its own prior.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
)

from pricetide.llm import corpus
from pricetide.llm.arrays import sigmoid
from pricetide.llm.batches import map_texts
from pricetide.llm.labels import with_sampled_labels
from pricetide.llm.text_signals import SIGNALS, text_signals
from pricetide.operators.joins import broadcast_if_small, join_null_safe
from pricetide.sources.scratch import checkpoint

# Piecewise-linear basis functions over each signal's square root, to model nonlinear effects.
_RAMPS_PER_SIGNAL = 10
_NEWTON_STEPS = 25
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)


@dataclass(frozen=True)
class QualityModel:
    """Maps text signals to log-likelihood ratios; ``log_odds`` is the prior over all labels."""

    coefficients: np.ndarray
    log_odds: float

    def evidence(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            (_build_design_matrix(text_signals(texts)) * self.coefficients).sum(axis=1)
        ]


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 20_000, ridge: float = 0.3
) -> QualityModel:
    """Fit the model on at most ``max_per_class`` documents per ``quality`` label (0 and 1).

    Rows with the same id count as one example. If either class is missing, return a neutral model
    with zero coefficients.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    sample = with_sampled_labels(texts, labels, "quality", max_per_class)
    examples = (
        map_texts(
            sample, _signal_columns, ", ".join(f"{name} double" for name in SIGNALS)
        )
        .groupBy("doc_id", "label", "weight")
        .agg(*[F.max(name).alias(name) for name in SIGNALS])
        .toArrow()
        .sort_by("doc_id")
    )
    is_good = examples["label"].to_numpy() == 1
    weight = examples["weight"].to_numpy()
    design = _build_design_matrix(
        np.column_stack([examples[name].to_numpy() for name in SIGNALS])
    )
    coefficients = np.zeros(design.shape[1])
    if is_good.all() or not is_good.any():
        return QualityModel(coefficients, 0.0)

    # With balanced class weights, the fitted log-odds are a log-likelihood ratio.
    class_weights = 0.5 / np.where(is_good, is_good.mean(), 1 - is_good.mean())
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (class_weights * (probs - is_good)) + ridge * coefficients
        hessian = (design.T * (class_weights * probs * (1 - probs))) @ design
        coefficients -= np.linalg.solve(
            hessian + ridge * np.eye(len(gradient)), gradient
        )
        if np.abs(gradient).max() < 1e-6:
            break
    return QualityModel(
        coefficients, float(np.log(weight[is_good].sum() / weight[~is_good].sum()))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's quality probability ``score`` and a ``keep`` flag (score >= threshold).

    The output also has ``doc_id``, the ``corpus.KEY`` columns and the score components:
    ``text_score`` (text only), ``host_prior`` and ``path_prior``. Every row contributes its text
    score to the site priors. A null host or path forms its own group. Null, empty and blank texts
    score 0. Null ids are preserved, and duplicate rows are each counted and returned.
    """
    site_texts = docs.select(
        *corpus.key(),
        corpus.doc_id(),
        host.alias("host"),
        path.alias("path"),
        corpus.text().rlike(r"\S").alias("has_text"),
        corpus.text(),
    )

    def posterior(log_odds: Column) -> Column:
        probability = 1 / (1 + exp(-col("evidence") - log_odds))
        return when(col("has_text"), probability).otherwise(0.0)

    scored = map_texts(site_texts, model.evidence, "evidence double")
    scored = checkpoint(scored.withColumn("text_score", posterior(lit(model.log_odds))))
    prior = col("path_prior")
    score = posterior(log(prior / (1 - prior)))
    return with_site_priors(scored).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("keep"),
        "text_score",
        "host_prior",
        "path_prior",
        *corpus.KEY,
    )


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add leave-one-out ``host_prior`` and ``path_prior`` columns estimated from ``text_score``."""
    # Sum as decimals so the result doesn't depend on row order.
    text_score = col("text_score").cast("decimal(10,9)")
    path_stats = checkpoint(
        df.groupBy("host", "path").agg(
            count("*").alias("n"), F.sum(text_score).alias("good")
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    total_count, total_good = path_stats.agg(F.sum("n"), F.sum("good")).first()
    host_strength = prior_strength(host_stats, [])
    path_strength = prior_strength(path_stats, ["host"])

    def shrink_rate(
        n: Column, good: Column, parent_rate: Column, strength: float
    ) -> Column:
        others_good = good.cast("double") - text_score.cast("double")
        rate = (others_good + strength * parent_rate) / (n - 1 + strength)
        return greatest(least(rate, lit(1 - 1e-9)), lit(1e-9))

    site_stats = join_null_safe(
        path_stats, host_stats.toDF("host", "host_n", "host_good"), ["host"]
    )
    corpus_prior = shrink_rate(
        lit(total_count or 0), lit(float(total_good or 0)), lit(0.5), 2.0
    )
    host_prior = shrink_rate(
        col("host_n"), col("host_good"), corpus_prior, host_strength
    )
    path_prior = shrink_rate(col("n"), col("good"), host_prior, path_strength)
    return join_null_safe(df, broadcast_if_small(site_stats), ["host", "path"]).select(
        *df.columns, host_prior.alias("host_prior"), path_prior.alias("path_prior")
    )


def prior_strength(group_stats: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the parent rate's pseudo-count from per-group ``n`` and ``good`` totals.

    This is the method-of-moments estimate for the beta-binomial model: the variance of group rates
    around their parent rate, in excess of sampling variance, gives the intraclass correlation.
    """
    n = col("n").cast("double")
    good = col("good").cast("double")
    size, rate = F.sum(n), F.sum(good) / F.sum(n)
    variance = rate * (1 - rate)
    dof = count("*") - 1
    excess, max_excess = (
        group_stats.groupBy(*parent_cols)
        .agg(
            (F.sum(good * good / n) - size * rate * rate - variance * dof).alias(
                "excess"
            ),
            (variance * (size - F.sum(n * n) / size - dof)).alias("possible"),
        )
        .agg(F.sum("excess"), F.sum("possible"))
        .first()
    )
    if not max_excess or excess <= 0:
        return max(_PRIOR_STRENGTH_BOUNDS)
    return float(np.clip(max_excess / excess - 1, *_PRIOR_STRENGTH_BOUNDS))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and top-level directory; null if it is malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _signal_columns(texts: pa.Array) -> list[np.ndarray]:
    return list(text_signals(texts).T.copy())


def _build_design_matrix(signals: np.ndarray) -> np.ndarray:
    ramps = np.clip(
        _RAMPS_PER_SIGNAL * np.sqrt(signals)[:, :, None] - np.arange(_RAMPS_PER_SIGNAL),
        0,
        1,
    )
    return np.column_stack(
        [np.ones(len(signals)), ramps.reshape(-1, len(SIGNALS) * _RAMPS_PER_SIGNAL)]
    )
