"""Vectorized pre-tokenization for byte-level BPE, which only merges within a word.

A word is an English contraction suffix, a run of letters, digits or other symbols with an optional
leading space, or a run of whitespace. These rules depend only on adjacent characters, so they are
applied to a whole batch of texts as array operations.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from pricetide.llm.arrays import concat_ranges, run_starts
from pricetide.llm.words import binary_array, to_utf8_buffer

# Suffixes that form a contraction after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One example character per class: letter, digit, symbol. The last class, whitespace, has none.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as a binary array, plus per-text offsets. Each special token is one word."""
    data, text_offsets = to_utf8_buffer(texts)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    char_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 2), len(data)
    )
    special_starts, special_ends = np.searchsorted(
        char_offsets, _special_spans(data, text_offsets, special_tokens)
    ).T

    # Splitting rules never apply across a text or special token boundary.
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[
        np.concatenate(
            [np.searchsorted(char_offsets, text_offsets), special_starts, special_ends]
        )
    ] = True
    is_start = _run_boundaries(code_points, is_boundary)
    _split_contractions(code_points, is_boundary, is_start)
    is_start[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )

    word_offsets = char_offsets[is_start]
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


def _special_spans(
    data: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_ranges = pairwise(offsets.tolist()) if present_tokens else ()
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _run_boundaries(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    classes = _classify_characters(code_points)
    is_start = np.append(run_starts(classes), True) | is_boundary
    is_whitespace = classes == _WHITESPACE_CLASS
    # Split off the last whitespace character before a word; a plain space becomes its prefix.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False
    return is_start


def _split_contractions(
    code_points: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify characters using ``tokenizers``, whose Unicode version differs from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    counts = np.bincount(code_points)
    class_lookup = np.full(len(counts), _WHITESPACE_CLASS, np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        for class_id, example in enumerate(_CLASS_EXAMPLES):
            if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
                class_lookup[code_point] = class_id
                break
    return class_lookup[code_points]
