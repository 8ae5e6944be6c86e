"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
that contains it. Items are therefore partitioned by shingle count, in powers of two, and for a
partition with upper bound ``u`` each document is sketched in windows of ``2u`` shingles with stride
``u``. Within a partition the sizes of both sides are bounded tightly enough to convert the
containment threshold into a Jaccard threshold, and that into a minimum number of matching hashes
(as in LSH Ensemble, Zhu et al., 2016). Candidates are then verified against the whole document.

Each item's overlapping passages are also indexed, so it is detected even if only part of it was
quoted or remains after cleaning. The index is broadcast, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, pmod, xxhash64

from pricetide.llm import corpus
from pricetide.llm.arrays import (
    GOLDEN_GAMMA,
    SortedKeys,
    value_counts_per_list,
    random_uint64,
    flat,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from pricetide.llm.batches import map_texts
from pricetide.llm.corpus import KEY
from pricetide.llm.words import split_normalized_words
from pricetide.operators.frames import union_all
from pricetide.sources.scratch import checkpoint

_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"
# Index overhead of each item's own signature, in shingle equivalents.
_SIGNATURE_SHINGLES = 6


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    An item matches a document that contains at least a ``threshold`` fraction of the distinct
    shingles of the item or of one of its passages.

    Passages have ``passage_shingles`` distinct shingles and overlap by half; None disables them.
    By default, any twelve consecutive words of an item are enough to match. If the shared shingles
    fall within a span the size of the item or passage, the false negative probability is below
    ``miss_chance``, and it drops sharply as containment increases.

    ``block_shingles`` limits the size of each broadcast index, at about 150 bytes per shingle. A
    larger benchmark requires one corpus scan per block.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    passage_shingles: int | None = 16
    miss_chance: float = 1e-5
    block_shingles: int = 1_000_000

    def least_jaccard(self, size: float, bound: int) -> float:
        """Return the minimum Jaccard similarity between an item and a window that matches it.

        The item has ``size`` shingles and the window has ``2 * bound``.
        """
        intersection = self.threshold * size
        return intersection / (2 * bound + size - intersection)

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per hash function, enough for any partition's smallest item."""
        n_hashes = math.ceil(
            math.log(self.miss_chance) / math.log1p(-self.least_jaccard(0.5, 1))
        )
        return random_uint64(GOLDEN_GAMMA, np.arange(n_hashes)).astype(np.uint32) | 1

    def agreements_needed(self, size: int, bound: int) -> int:
        n = len(self.multipliers())
        p = self.least_jaccard(size, bound)
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching document and benchmark item, with the exact ``containment``.

    ``benchmark`` has ``item_id`` and ``text``; the result has ``doc_id``, ``item_id`` and the
    ``corpus.KEY`` columns. Case and punctuation are ignored. On either side, texts that are null or
    shorter than a shingle never match. Null ids are preserved. Duplicate rows are reported once,
    and items that share an id are reported with their highest containment.
    """
    items = checkpoint(
        map_texts(
            benchmark.select(col("item_id").cast("long"), corpus.text()).distinct(),
            partial(_shingle_lists, config.shingle_words),
            "shingles array<long>",
        ).filter(F.size("shingles") > 0)
    )
    (total_shingles,) = items.agg(
        F.sum(F.size("shingles") + _SIGNATURE_SHINGLES)
    ).first()
    n_blocks = math.ceil((total_shingles or 1) / config.block_shingles)

    texts = docs.select(*corpus.key(), corpus.doc_id(), corpus.text())
    block_matches = []
    for block in range(n_blocks):
        index = _ContainmentIndex(
            items.filter(pmod(xxhash64("shingles"), n_blocks) == block), config
        )
        with_matches = map_texts(texts, index.matches, f"matches {_MATCHES_TYPE}")
        block_matches.append(
            checkpoint(with_matches.select("doc_id", *KEY, inline("matches")))
        )
    max_containment = F.max("containment").alias("containment")
    return (
        union_all(block_matches).groupBy("doc_id", "item_id", *KEY).agg(max_containment)
    )


@dataclass(frozen=True)
class _SizePartition:
    """Inverted index from MinHash values to the shingle sets in one size partition."""

    values: SortedKeys
    sets: np.ndarray
    agreements_needed: int


class _ContainmentIndex:
    """Size-partitioned MinHash index of shingle sets: whole items first, then their passages."""

    def __init__(self, items: DataFrame, config: ContaminationConfig):
        table = items.toArrow()
        self._search = config
        self._multipliers = config.multipliers()
        self._item_ids = table["item_id"].combine_chunks()
        flattened = flat(table["shingles"].combine_chunks())
        item_shingles, _, offsets = value_counts_per_list(*flattened)
        passage_items, passages = _passages(*flattened, config.passage_shingles)
        sizes = np.append(np.diff(offsets), np.full(*passages.shape))
        self._shingles = np.append(item_shingles, passages)
        self._offsets = lengths_to_offsets(sizes)
        self._item_of = np.append(np.arange(table.num_rows), passage_items)

        hashes32 = self._shingles.astype(np.uint32)
        signatures = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, self._offsets[:-1])
                for multiplier in self._multipliers
            ]
        )
        bounds = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
        self._partitions = {}
        for bound in np.unique(bounds).tolist():
            set_ids = np.flatnonzero(bounds == bound).astype(np.int32)
            values = signatures[set_ids].ravel()
            order = np.argsort(values)
            self._partitions[bound] = _SizePartition(
                SortedKeys(values[order]),
                set_ids[order // len(self._multipliers)],
                config.agreements_needed(sizes[set_ids].min(), bound),
            )

    def matches(self, texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = split_normalized_words(texts).shingles(
            self._search.shingle_words
        )
        rows, set_ids = self._candidates(shingles.astype(np.uint32), offsets)
        results = [[] for _ in range(len(texts))]
        for row, start, count in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            doc_shingles = shingles[offsets[row] : offsets[row + 1]]
            candidates = set_ids[start : start + count]
            verified = candidates[
                self._contained(candidates, doc_shingles) >= self._search.threshold
            ]
            items = np.unique(self._item_of[verified])
            item_ids = self._item_ids.take(items).to_pylist()
            results[row] = list(zip(item_ids, self._contained(items, doc_shingles)))
        match_type = pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
        return [pa.array(results, pa.list_(match_type))]

    def _contained(self, set_ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        sizes = self._offsets[set_ids + 1] - self._offsets[set_ids]
        set_shingles = self._shingles[
            concat_ranges(self._offsets[set_ids], sizes)
        ].view(np.uint64)
        return (
            np.add.reduceat(
                np.isin(set_shingles, shingles), lengths_to_offsets(sizes)[:-1]
            )
            / sizes
        )

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sorted (text, set) index pairs with enough MinHash collisions in some window."""
        n_sets = len(self._item_of)
        collisions = {bound: [] for bound in self._partitions}
        for bound, minima in self._window_minima(shingles, offsets) if n_sets else ():
            windows, entries = self._partitions[bound].values.find(minima)
            collisions[bound].append(
                windows * n_sets + self._partitions[bound].sets[entries]
            )

        pairs = [np.zeros(0, np.int64)]
        for bound, partition in self._partitions.items():
            pair_keys, counts = np.unique(
                np.concatenate(collisions[bound]), return_counts=True
            )
            windows, set_ids = np.divmod(
                pair_keys[counts >= partition.agreements_needed], n_sets
            )
            pairs.append(_blocks(offsets, bound)[0][windows] * n_sets + set_ids)
        return np.divmod(np.unique(np.concatenate(pairs)), n_sets)

    def _window_minima(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the minimum hash of every window, for each hash function and partition bound.

        A window spans two adjacent blocks, and every second window is a block of twice the size.
        Each shingle is therefore hashed once per function, regardless of the number of partitions.
        """
        min_bound = min(self._partitions)
        max_bound = max(self._partitions)
        row, block_idx = _blocks(offsets, min_bound)
        positions = offsets[row] + block_idx * min_bound + np.arange(min_bound)[:, None]
        blocks = shingles[np.minimum(positions, offsets[row + 1] - 1)]

        levels = []
        for bound in (
            min_bound << shift for shift in range((max_bound // min_bound).bit_length())
        ):
            row, block_idx = _blocks(offsets, bound)
            next_block = np.arange(len(row)) + (np.roll(block_idx, -1) > 0)
            levels.append((bound, next_block, np.flatnonzero(block_idx % 2 == 0)))

        for multiplier in self._multipliers:
            block_minima = (blocks * multiplier).min(axis=0)
            for bound, next_block, even_blocks in levels:
                window_minima = np.minimum(block_minima, block_minima[next_block])
                if bound in self._partitions:
                    yield bound, window_minima
                block_minima = window_minima[even_blocks]


def _blocks(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the index within that text for each block of ``size`` shingles."""
    counts = -(-np.diff(offsets) // size)
    return parent_indices(lengths_to_offsets(counts)), concat_ranges(0, counts)


def _passages(
    shingles: np.ndarray, offsets: np.ndarray, size: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's item index and shingles. An item's last passage aligns with its end."""
    if size is None:
        return np.zeros(0, np.int64), np.zeros((0, 0), np.int64)
    max_start = np.diff(offsets) - size
    stride = math.ceil(size / 2)
    counts = np.where(max_start > 0, 1 - (-max_start // stride), 0)
    item_idx = parent_indices(lengths_to_offsets(counts))
    starts = offsets[item_idx] + np.minimum(
        stride * concat_ranges(0, counts), max_start[item_idx]
    )
    passages = np.sort(shingles[starts[:, None] + np.arange(size)], axis=1)
    all_distinct = (passages[:, 1:] != passages[:, :-1]).all(axis=1)
    return item_idx[all_distinct], passages[all_distinct]


def _shingle_lists(width: int, texts: pa.Array) -> list[pa.Array]:
    shingles, offsets = split_normalized_words(texts).shingles(width)
    return [list_array(shingles.view(np.int64), offsets)]
