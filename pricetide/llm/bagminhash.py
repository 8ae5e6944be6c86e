"""BagMinHash signatures (Ertl, 2018) and exact similarities for bags (multisets) of word shingles.

Weights are discretized into integer levels. Each shingle has a Poisson process whose points are
each assigned a level and a signature slot. A point is visible to a bag if its level is below the
bag's count of that shingle, and each slot keeps its earliest visible point. Two bags match in a
slot if and only if the earliest point of their union is visible to both, which happens with
probability equal to their weighted Jaccard similarity.

Each shingle's process is split, by repeatedly halving the weight range towards zero, into
independent processes for levels 0, 1, 2-3, 4-7 and so on. Those above the count are skipped, and
the rest stop once they pass the maximum time in any slot, so most shingles generate only one point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from pricetide.llm.arrays import (
    value_counts_per_list,
    random_uint64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from pricetide.llm.words import split_normalized_words

# A slot packs a point's time (float32 bits, which sort like integers) above its 32-bit tag.
_EMPTY_SLOT = np.uint64(np.float32(np.inf).view(np.uint32)) << 32
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class Bags:
    """Shingle multisets: distinct ``shingles``, their ``counts``, and per-text ``offsets``."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Bags:
        """Build a non-empty bag for each text.

        A text with fewer than ``width`` words gets a single shingle: a hash of all its words, or
        of its raw bytes if it has no words.
        """
        words = split_normalized_words(texts)
        shingles, offsets = words.shingles(width)
        is_short = words.counts < width
        short_rows = np.flatnonzero(is_short)
        contents = (
            words.hashes[words.offsets[row] : words.offsets[row + 1]].tobytes()
            or texts[row].as_py().encode()
            for row in short_rows
        )
        fallback_shingles = np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents), np.uint64
        )
        shingles = np.insert(shingles, offsets[short_rows], fallback_shingles)
        return cls(
            *value_counts_per_list(shingles, offsets + lengths_to_offsets(is_short))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.counts)[self.offsets])

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bag index and a hash for each (shingle, occurrence number) pair.

        This converts the multisets into sets with the same intersection sizes.
        """
        hashes = random_uint64(
            np.repeat(self.shingles, self.counts), concat_ranges(0, self.counts)
        )
        return np.repeat(parent_indices(self.offsets), self.counts), hashes

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute a signature of ``n_slots`` 32-bit tags for each bag."""
        slots = np.full((len(self.offsets) - 1, n_slots), _EMPTY_SLOT)
        n_processes = np.frexp(self.counts - 1)[1] + 1
        shingle = parent_indices(lengths_to_offsets(n_processes))
        process = concat_ranges(0, n_processes)
        bag = parent_indices(self.offsets)[shingle]
        seed = random_uint64(self.shingles[shingle], process)
        min_level = (1 << process) >> 1
        rate = np.maximum(min_level, 1)
        visible_prob = (self.counts[shingle] - min_level) / rate
        elapsed, n_drawn = np.zeros(len(bag)), 0

        while bag.size:
            # All processes use the same batch sizes, so a point's time is identical in every bag.
            counters = np.arange(n_drawn, n_drawn + min(max(n_drawn, 1), 64))
            random_bits = random_uint64(seed, counters[:, None])
            intervals = (
                -np.log(((random_bits >> 11).view(np.int64) + 1) / 2.0**53) / rate
            )
            times = elapsed + np.cumsum(intervals, axis=0)
            tag = mix64(random_bits)
            slot = bag * n_slots + ((tag >> 32) * n_slots >> 32).view(np.int64)
            tag &= 0xFFFFFFFF
            is_visible = tag < visible_prob * 2.0**32
            points = (
                times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32 | tag
            )
            np.minimum.at(slots.reshape(-1), slot[is_visible], points[is_visible])

            max_times = (slots.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
            active = np.flatnonzero(times[-1].astype(np.float32) <= max_times[bag])
            bag = bag[active]
            seed = seed[active]
            rate = rate[active]
            visible_prob = visible_prob[active]
            elapsed = times[-1, active]
            n_drawn = n_drawn + len(counters)
        return slots.astype(np.uint32)

    def similarities(self) -> np.ndarray:
        """Compute exact pairwise weighted Jaccard similarities by matrix multiplication."""
        sizes, (bag, hashes) = self.sizes, self.units()
        order = np.argsort(hashes)
        is_first = run_starts(hashes[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        bag = bag[order[is_shared]]
        column = np.cumsum(is_first[is_shared]) - 1

        intersections = np.zeros((len(sizes), len(sizes)))
        n_columns = column.max(initial=-1) + 1
        for start in range(0, n_columns, _MATRIX_COLUMNS):
            chunk = slice(*np.searchsorted(column, [start, start + _MATRIX_COLUMNS]))
            incidence = np.zeros(
                (len(sizes), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
            )
            incidence[bag[chunk], column[chunk] - start] = 1
            intersections += incidence @ incidence.T
        np.fill_diagonal(intersections, sizes)
        return intersections / (sizes[:, None] + sizes - intersections)
