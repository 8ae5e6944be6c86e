"""NumPy helpers for executor-side code.

Ragged arrays are stored as one flat array plus *offsets*: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``, as in Arrow.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_uint64(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return a deterministic pseudorandom uint64 for each seed and counter."""
    return mix64(seeds + counters.astype(np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def value_counts_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values, their counts, and the new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    starts = np.flatnonzero(run_starts(values, parent_indices(offsets)))
    return (
        values[starts],
        np.diff(starts, append=len(values)),
        np.searchsorted(starts, offsets),
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Take the next value from ``first`` where ``mask`` is true, otherwise from ``second``."""
    from_first = np.cumsum(mask)
    from_second = len(first) + np.cumsum(~mask)
    indices = np.where(mask, from_first, from_second) - 1
    return pa.concat_arrays([first, second]).take(indices)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class SortedKeys:
    """Binary search over sorted hashes, with a low-bit prefilter that rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = (1 << min(26, len(keys).bit_length() + 6)) - 1
        self._is_used = np.zeros(self._mask + 1, bool)
        self._is_used[keys & self._mask] = True

    def __reduce__(self) -> tuple:
        return SortedKeys, (self.keys,)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and key indices of all matching pairs."""
        candidates = np.flatnonzero(
            self._is_used[(queries & self._mask).astype(np.intp)]
        )
        starts = np.searchsorted(self.keys, queries[candidates])
        counts = np.searchsorted(self.keys, queries[candidates], "right") - starts
        return np.repeat(candidates, counts), concat_ranges(starts, counts)
