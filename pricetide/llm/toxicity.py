"""Toxicity classifier: logistic regression on hashed word features, trained with FTRL-proximal.

Features are words, word stems, and skip-bigrams with up to two skipped words. They are binarized,
so an insult has the same weight regardless of text length. A separate feature marks a repeated
term, which distinguishes a passing mention from abuse. Each feature is scaled by its naive Bayes
log-count ratio (Wang and Manning, 2012), so discriminative features are learnt from few labels.

FTRL-proximal (McMahan et al., 2013) uses per-coordinate learning rates, and its L1 regularization
keeps the weights sparse, so the model that is sent to the executors is small.

Training is data-parallel. In each epoch, every shard runs the online algorithm over its examples
starting from the shared state, and the resulting states are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    pmod,
    xxhash64,
)

from pricetide.llm import corpus
from pricetide.llm.arrays import (
    SortedKeys,
    flat,
    list_array,
    mix64,
    parent_indices,
    run_starts,
    sigmoid,
)
from pricetide.llm.batches import map_texts, slice_batches
from pricetide.llm.frequencies import most_frequent
from pricetide.llm.labels import with_sampled_labels
from pricetide.llm.words import split_normalized_words
from pricetide.sources.scratch import checkpoint, materialized

_PAIR_DISTANCES = (1, 2, 3)
_STEM_BYTES = (4, 6)
_HASH_BITS = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    ``max_per_class`` caps the labelled sample. A feature is selected if it occurs in at least
    ``min_toxic_docs`` toxic examples and raises the odds by a factor of at least ``min_ratio``,
    after smoothing its counts with ``prior_docs`` average examples. This keeps benign words from
    outweighing an insult. ``max_coordinates`` caps the size of the broadcast state; if more
    features meet the frequency threshold, the most frequent are kept.
    """

    max_per_class: int = 20_000
    max_coordinates: int = 2_000_000
    min_toxic_docs: int = 3
    min_ratio: float = 2.0
    prior_docs: float = 3.0
    shards: int = 6
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: features with non-zero weights and a log-odds intercept."""

    features: SortedKeys
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        row_idx, feature_idx = _feature_indices(self.features, texts)
        return [
            sigmoid(
                self.intercept
                + np.bincount(row_idx, self.weights[feature_idx], len(texts))
            )
        ]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of the documents that ``labels`` marks as ``toxic`` 0 or 1.

    Duplicate rows count as one example. With no labels, the model scores every text 0.5.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    sampled = with_sampled_labels(texts, labels, "toxic", training.max_per_class)
    with materialized(sampled.distinct()) as sample:
        class_stats = sample.groupBy("label").agg(count("*"), F.max("weight")).collect()
        sample_log_odds = sum(
            (2 * label - 1) * np.log(2 * n + 1) for label, n, _ in class_stats
        )
        features, values = _select_features(sample, float(sample_log_odds), training)
        examples = checkpoint(
            map_texts(
                sample.select(
                    "label", xxhash64("doc_id", "text").alias("luck"), "text"
                ),
                partial(_feature_index_lists, features),
                "coordinates array<int>",
            )
            .repartitionById(
                training.shards, pmod("luck", lit(training.shards)).cast("int")
            )
            .sortWithinPartitions("luck")
        )
    sampling_bias = sum(
        (2 * label - 1) * np.log(weight) for label, _, weight in class_stats
    )

    # The state rows are the FTRL accumulators z and n; the last coordinate is the bias term.
    values = np.append(values, 1).astype(np.float32)
    state = np.zeros((2, len(values)), np.float32)
    for _ in range(training.epochs if class_stats else 0):
        train_epoch = partial(_train_shard, training, sample_log_odds, values, state)
        shard_states = (
            examples.mapInArrow(train_epoch, "state binary")
            .toArrow()["state"]
            .to_pylist()
        )
        state = sum(np.frombuffer(buffer, np.float32) for buffer in shard_states) / len(
            shard_states
        )
        state = state.reshape(2, -1)

    weights = values * training.weights(*state.astype(np.float64))
    nonzero_idx = np.flatnonzero(weights[:-1])
    intercept = float(weights[-1] + sample_log_odds + sampling_bias)
    return ToxicityModel(
        SortedKeys(features.keys[nonzero_idx]), weights[nonzero_idx], intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability ``score`` for each row, using only its text.

    Null or empty text scores the same as text with no model features. Rows are scored
    independently: null ids pass through, and duplicate rows produce duplicate results.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    return map_texts(texts, model.scores, "score double")


def _select_features(
    sample: DataFrame, log_odds: float, training: TrainingConfig
) -> tuple[SortedKeys, np.ndarray]:
    """Return the selected features and their log ratios relative to the sample's ``log_odds``."""
    is_toxic = col("label") == 1
    counts = (
        sample.filter(is_toxic)
        .select("text")
        .mapInArrow(_count_features, "value long, n long")
    )
    frequent = most_frequent(counts, training.min_toxic_docs, training.max_coordinates)
    candidates = SortedKeys(np.sort(frequent.to_numpy()))

    n_toxic = count_if(is_toxic) + training.prior_docs * float(sigmoid(log_odds))
    n_nontoxic = count_if(~is_toxic) + training.prior_docs * float(sigmoid(-log_odds))
    featurize = partial(_feature_index_lists, candidates)
    selected = (
        map_texts(sample.select("label", "text"), featurize, "numbers array<int>")
        .select("label", explode("numbers").alias("number"))
        .groupBy("number")
        .agg((log(n_toxic / n_nontoxic) - log_odds).cast("float").alias("value"))
        .filter(exp("value") >= training.min_ratio)
        .toArrow()
        .sort_by("number")
    )
    return (
        SortedKeys(candidates.keys[selected["number"].to_numpy()]),
        selected["value"].to_numpy(),
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, counts = np.unique(
            _extract_features(batch["text"])[1], return_counts=True
        )
        yield pa.record_batch({"value": features, "n": counts})


def _train_shard(
    training: TrainingConfig,
    offset: float,
    values: np.ndarray,
    state: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one FTRL pass over a shard and yield the updated state. Empty shards yield nothing."""
    (z, n), has_examples = state.astype(np.float64), False
    for batch in batches:
        coordinates, offsets = flat(batch["coordinates"])
        for label, feature_idx in zip(
            batch["label"].to_pylist(), np.split(coordinates, offsets[1:-1])
        ):
            active = np.append(feature_idx, len(z) - 1)
            has_examples = True
            grad_sq_sums, inputs = n[active], values[active]
            weights = training.weights(z[active], grad_sq_sums)
            gradient = (sigmoid(offset + (weights * inputs).sum()) - label) * inputs
            sigma = (
                np.sqrt(grad_sq_sums + gradient**2) - np.sqrt(grad_sq_sums)
            ) / training.alpha
            z[active] += gradient - sigma * weights
            n[active] = grad_sq_sums + gradient**2
    if has_examples:
        yield pa.record_batch({"state": [np.array([z, n], np.float32).tobytes()]})


def _extract_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hashes) for all occurrences of words, then stems, then skip-bigrams."""
    words = split_normalized_words(texts)
    row_idx = parent_indices(words.offsets)
    hashes = words.hashes
    yield row_idx, hashes
    for stem_bytes in _STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts > stem_bytes)
        yield row_idx[word_idx], mix64(words.stem_hashes(word_idx, stem_bytes))
    for distance in _PAIR_DISTANCES:
        left_idx = np.flatnonzero(row_idx[:-distance] == row_idx[distance:])
        yield row_idx[left_idx], mix64(
            mix64(hashes[left_idx] + distance) + hashes[left_idx + distance]
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature hash) pairs. The low bit flags repeated terms."""
    hash_mask = (1 << _HASH_BITS) - 2
    pairs = np.concatenate(
        [
            row_idx << _HASH_BITS | hashes.view(np.int64) & hash_mask
            for row_idx, hashes in _extract_terms(texts)
        ]
    )
    pairs.sort()
    pairs |= ~run_starts(pairs)
    pairs = pairs[run_starts(pairs)]
    return pairs >> _HASH_BITS, pairs & (hash_mask | 1)


def _feature_indices(
    features: SortedKeys, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, feature indices) for the given features found in ``texts``."""
    row_idx, hashes = _extract_features(texts)
    match_idx, feature_idx = features.find(hashes)
    return row_idx[match_idx], feature_idx


def _feature_index_lists(features: SortedKeys, texts: pa.Array) -> list[pa.Array]:
    row_idx, feature_idx = _feature_indices(features, texts)
    offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    return [list_array(feature_idx.astype(np.int32), offsets)]
