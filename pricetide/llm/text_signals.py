"""Document-level text quality features for any language with space-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import parent_indices, run_starts
from pricetide.llm.words import split_normalized_words, to_utf8_buffer

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "spaces": " \t",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
SIGNALS = (
    *_CHARACTER_CLASSES,
    "word_length",
    "stutter",
    "repeated_words",
    "repeated_phrases",
)

_PHRASE_WORDS = 4
# Added to every denominator so a few unusual characters don't skew a very short text's ratios.
_SMOOTHING_WORDS = 5
_SMOOTHING_BYTES = 30
_LONG_WORD_BYTES = 30


def text_signals(texts: pa.Array) -> np.ndarray:
    """Return a matrix of ratios in [0, 1], with a row per text and a column per ``SIGNALS`` entry."""
    data, offsets = to_utf8_buffer(texts)
    class_lookup = bytearray([len(_CHARACTER_CLASSES)] * 256)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values()):
        for byte in chars.encode():
            class_lookup[byte] = class_id
    byte_classes = np.frombuffer(data.translate(class_lookup), np.uint8)
    char_counts = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets))
        for class_id in range(len(_CHARACTER_CLASSES))
    ]

    words = split_normalized_words(texts)
    row_idx = parent_indices(words.offsets)
    word_stats = [
        np.bincount(row_idx, words.ends - words.starts, len(texts)) / _LONG_WORD_BYTES,
        np.bincount(row_idx[~run_starts(row_idx, words.hashes)], minlength=len(texts)),
        _count_repeats(words.hashes, words.offsets),
        _count_repeats(*words.shingles(_PHRASE_WORDS)),
    ]
    ratios = [count / (np.diff(offsets) + _SMOOTHING_BYTES) for count in char_counts]
    ratios += [count / (words.counts + _SMOOTHING_WORDS) for count in word_stats]
    return np.minimum(np.column_stack(ratios), 1.0)


def _count_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    row_bits = len(offsets).bit_length()
    packed_keys = np.sort(hashes << row_bits | parent_indices(offsets).view(np.uint64))
    row_idx = packed_keys[~run_starts(packed_keys)] & ((1 << row_bits) - 1)
    return np.bincount(row_idx.view(np.int64), minlength=len(offsets) - 1)
