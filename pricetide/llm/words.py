"""Vectorized word tokenization into byte ranges and hashes, with no per-word Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.arrays import (
    GOLDEN_GAMMA,
    random_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups words by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def sequence_hashes(
        self, start_idx: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each index in ``start_idx``."""
        state = np.full(len(start_idx), seed, np.uint64)
        for step in range(width):
            state += self.hashes[step:][start_idx]
            state *= GOLDEN_GAMMA
            state ^= state >> 32
        return mix64(state)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and per-text offsets."""
        start_idx, offsets = self.window_starts(width)
        return self.sequence_hashes(start_idx, width), offsets

    def stem_hashes(self, word_idx: np.ndarray, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each selected word. Words must be at least that long."""
        return _hash_ranges(
            self.data, self.starts[word_idx], np.full(len(word_idx), n_bytes)
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and per-text offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_raw_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = _pad_texts(texts)
    return _extract_words(
        data, offsets, np.frombuffer(data.translate(_IS_NOT_SPACE), bool)
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase texts and split on ASCII, Latin-1, general and CJK punctuation and whitespace."""
    data, offsets = _pad_texts(pc.utf8_lower(texts))
    in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool).copy()
    byte_values = np.frombuffer(data, np.uint8)
    lead_idx = np.flatnonzero(byte_values >= 0xC2)
    # In UTF-8, U+0080 to U+00BF start with C2, U+2000 to U+203F with E2 80, U+3000 on with E3 80.
    two_byte = lead_idx[byte_values[lead_idx] == 0xC2]
    three_byte = lead_idx[
        np.isin(byte_values[lead_idx], (0xE2, 0xE3))
        & (byte_values[lead_idx + 1] == 0x80)
    ]
    in_word[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return _extract_words(data, offsets, in_word)


def _pad_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Prefix each text with a space separator and pad the buffer so 8-byte reads stay in bounds."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = to_utf8_buffer(pc.binary_join_element_wise(empty, texts, space))
    return data + b" " * 8, offsets


def _extract_words(data: bytes, text_offsets: np.ndarray, in_word: np.ndarray) -> Words:
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    hashes = _hash_ranges(data, starts, ends - starts)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_offsets))


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = random_uint64(
        uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    multi_block_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[multi_block_idx] - 1) // 8
    word_idx = np.repeat(multi_block_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        uint64_view[starts[word_idx] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, random_uint64(mix64(blocks), offsets))
    return hashes
