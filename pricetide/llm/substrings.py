"""Substring deduplication: remove passages seen earlier, using difference-cover anchors.

Every remainder modulo the period is a difference of two members of the cover, so for any two
positions there is a shift smaller than the period that maps both into the cover. An *anchor* is a
word n-gram that starts at a cover position and is short enough to fit in a window after any such
shift. Two identical windows therefore contain the same anchor at the same offset, even though
fewer than a third of all positions are hashed and shuffled.

Duplicate anchors are then extended to their surrounding windows, and only these candidates are
compared, using 96-bit fingerprints. No pairwise comparison is needed. Among exact duplicate texts
only the earliest is searched, since every window in the others is already a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, md5, struct

from pricetide.llm import corpus
from pricetide.llm.arrays import (
    random_uint64,
    flat,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)
from pricetide.llm.batches import SLICE_BYTES, slice_batches
from pricetide.llm.corpus import KEY
from pricetide.llm.words import Words, binary_array, split_raw_words
from pricetide.operators.joins import join_null_safe
from pricetide.sources.scratch import checkpoint

# Minimal difference covers, keyed by period.
_DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
}
# Shorter n-grams repeat by chance too often to be worth extending.
_MIN_ANCHOR_WORDS = 8

_SLICE_BYTES = 4 * SLICE_BYTES
# Keep the high-entropy bytes adjacent so the rest of the row compresses well in the shuffle.
_OCCURRENCE_SCHEMA = "high long, start int, is_repeat boolean, place long, variant long"


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor start positions and anchor length for windows of ``window`` words."""

    window: int
    period: int
    remainders: tuple[int, ...]

    @classmethod
    def for_window(cls, window: int) -> DifferenceCover:
        if window < 1:
            raise ValueError("a window has at least one word")
        valid_periods = [
            period
            for period in _DIFFERENCE_COVERS
            if window - period + 1 >= _MIN_ANCHOR_WORDS
        ]
        period = max(valid_periods, default=1)
        return cls(window, period, _DIFFERENCE_COVERS[period])

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts earlier.

    Words are split on ASCII whitespace and compared without normalization. Earlier means in a
    document with a smaller id, or at a lower position in the same document. Each row produces
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans (zero-based ``start``,
    exclusive ``end``) and ``text``, the remaining words joined by single spaces.

    Null texts have no words, and nothing is removed from texts shorter than the window. Null ids
    sort last. Rows with the same id and text are treated as one document and each get its result;
    different texts with the same id are ordered by hash.
    """
    cover = DifferenceCover.for_window(window)
    texts = docs.select(*corpus.key(), corpus.doc_id(), corpus.text())
    exact_duplicates = _find_exact_duplicates(texts)

    originals = texts.join(exact_duplicates, list(KEY), "left_anti")
    anchors = _map_sorted_partitions(
        originals, partial(_hash_anchors, cover), _OCCURRENCE_SCHEMA
    )
    has_duplicates = count("*").over(Window.partitionBy("high")) > 1
    candidates = texts.join(_starts_by_document(anchors, has_duplicates), list(KEY))

    windows = _map_sorted_partitions(
        candidates, partial(_extend_anchors, cover), f"low long, {_OCCURRENCE_SCHEMA}"
    )
    is_duplicate = (
        F.rank().over(Window.partitionBy("high", "low").orderBy(*KEY, "start")) > 1
    )
    texts_with_starts = texts.join(
        _starts_by_document(windows, is_duplicate), list(KEY), "left"
    )
    return texts_with_starts.join(exact_duplicates, list(KEY), "left").mapInArrow(
        partial(_remove_repeated_words, window),
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, "
        "text string",
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return the keys of documents whose full text matches an earlier one, flagged ``is_copy``."""
    digests = checkpoint(
        texts.select(struct(*KEY).alias("key"), md5("text").alias("digest"))
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("key").alias("first"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    duplicates = join_null_safe(digests, duplicate_groups, ["digest"]).filter(
        col("key") != col("first")
    )
    return checkpoint(duplicates.select("key.*", lit(True).alias("is_copy")).distinct())


def _map_sorted_partitions(texts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Sort and map each partition. Salting depends on slicing, so retries need identical slices."""
    return texts.sortWithinPartitions(*KEY).mapInArrow(func, schema)


def _starts_by_document(occurrences: DataFrame, is_repeat: Column) -> DataFrame:
    """Collect each document's repeat positions into ``starts``, with at most one per word."""
    return (
        occurrences.withColumn("is_repeat", col("is_repeat") | is_repeat)
        .filter("is_repeat")
        .groupBy(*KEY)
        .agg(collect_set("start").alias("starts"))
    )


def _hash_anchors(
    cover: DifferenceCover, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_covered = np.isin(np.arange(cover.period), cover.remainders)
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = split_raw_words(batch["text"])
        starts, offsets = words.window_starts(cover.anchor_words)
        starts = starts[
            is_covered[(starts - words.offsets[parent_indices(offsets)]) % cover.period]
        ]
        # A hash collision only costs an unnecessary extension, so 48 bits are enough.
        hashes = {"high": words.sequence_hashes(starts, cover.anchor_words) << 16}
        yield _build_occurrence_batch(
            batch, words, starts, hashes, earliest_repeats=True
        )


def _extend_anchors(
    cover: DifferenceCover, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = split_raw_words(batch["text"])
        anchor_starts, offsets = flat(batch["starts"])
        row_idx = parent_indices(offsets)
        lower = np.maximum(anchor_starts - cover.period + 1, 0)
        upper = np.maximum(
            np.minimum(anchor_starts, words.counts[row_idx] - cover.window) + 1, lower
        )
        doc_offsets = words.offsets[row_idx]
        window_starts = np.flatnonzero(
            _range_mask(doc_offsets + lower, doc_offsets + upper, len(words.hashes))
        )
        low, high = (
            words.sequence_hashes(window_starts, cover.window, seed) for seed in (0, 1)
        )
        hashes = {"low": low << 32, "high": high}
        yield _build_occurrence_batch(
            batch, words, window_starts, hashes, earliest_repeats=False
        )


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    words: Words,
    ngram_starts: np.ndarray,
    hashes: dict[str, np.ndarray],
    earliest_repeats: bool,
) -> pa.RecordBatch:
    """Build the occurrence rows to shuffle, emitting each hash only once per slice.

    Later occurrences are already known to be repeats and get a salted key, so a passage found in a
    third of all documents doesn't create a hot key. ``earliest_repeats`` also flags the first
    occurrence of a repeated hash.
    """
    row_idx = np.searchsorted(words.offsets, ngram_starts, "right") - 1
    place, variant = (batch[name].to_numpy() for name in KEY)
    key_order = np.lexsort((variant, place))
    # Rank and emit only one row per document key.
    rank = np.full(len(place), -1)
    rank[key_order] = np.where(
        run_starts(place[key_order], variant[key_order]), np.arange(len(place)), -1
    )
    selected = np.flatnonzero(rank[row_idx] >= 0)
    selected = selected[np.argsort(rank[row_idx[selected]], kind="stable")]
    row_idx, hashes = row_idx[selected], {
        name: values[selected] for name, values in hashes.items()
    }

    hash_order = np.argsort(hashes["high"], kind="stable")
    is_duplicate = ~run_starts(*[values[hash_order] for values in hashes.values()])
    duplicate_idx = hash_order[is_duplicate]
    is_repeat = np.zeros(len(row_idx), bool)
    is_repeat[duplicate_idx] = True
    if earliest_repeats:
        is_repeat[hash_order[:-1][is_duplicate[1:]]] = True
    start = (ngram_starts[selected] - words.offsets[row_idx]).astype(np.int32)
    for values in hashes.values():
        values[duplicate_idx] = random_uint64(
            mix64(place[row_idx[duplicate_idx]].view(np.uint64)),
            start[duplicate_idx] >> 6,
        )

    hash_columns = {name: values.view(np.int64) for name, values in hashes.items()}
    key_columns = {"place": place[row_idx], "variant": variant[row_idx]}
    return pa.record_batch(
        {**hash_columns, "start": start, "is_repeat": is_repeat, **key_columns}
    )


def _remove_repeated_words(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_raw_words(batch["text"])
        starts, offsets = flat(batch["starts"])
        window_starts = words.offsets[parent_indices(offsets)] + starts
        is_removed = _range_mask(
            window_starts, window_starts + window, len(words.hashes)
        )
        is_copy = batch["is_copy"].is_valid().to_numpy(zero_copy_only=False)
        is_removed |= np.repeat(is_copy & (words.counts >= window), words.counts)
        retained_offsets = lengths_to_offsets(~is_removed)[words.offsets]
        # Segments alternate between separators (even indices) and words (odd indices).
        segments = binary_array(
            words.data, np.append(0, np.column_stack([words.starts, words.ends]))
        )
        retained_words = segments.take(2 * np.flatnonzero(~is_removed) + 1).cast(
            pa.string()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "removed": _mask_to_spans(is_removed, words.offsets),
                "text": pc.binary_join(
                    list_array(retained_words, retained_offsets), " "
                ),
            }
        )


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is True inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a word mask to per-text lists of contiguous ``(start, end)`` spans."""
    word_idx = np.flatnonzero(mask)
    row_idx = np.searchsorted(offsets, word_idx, "right") - 1
    run_offsets = np.flatnonzero(
        run_starts(row_idx, word_idx - np.arange(len(word_idx)))
    )
    start = word_idx[run_offsets] - offsets[row_idx[run_offsets]]
    end = start + np.diff(run_offsets, append=len(word_idx))
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return list_array(
        spans, np.searchsorted(row_idx[run_offsets], np.arange(len(offsets)))
    )
