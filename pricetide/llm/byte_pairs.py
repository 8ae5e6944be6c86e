"""Byte-level BPE model: merge rules and vocabulary."""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.arrays import (
    flat,
    interleave,
    list_array,
    lengths_to_offsets,
    parent_indices,
    run_starts,
)
from pricetide.llm.words import binary_array, to_utf8_buffer

# Longer words would stall a vectorized batch, since each iteration merges one pair per word.
_BATCH_WORD_BYTES = 64
_NO_PAIR = np.iinfo(np.int64).max
_TOMBSTONE = -1


@dataclass(frozen=True)
class BytePairModel:
    """A byte-level BPE model.

    ``merges`` maps a pair of token ids to its rank and merged id, and ``spellings`` maps token ids
    to bytes. ``rules`` stores the merges as three parallel arrays, sorted by the first: the pair
    packed into one integer, its rank and its merged id.
    """

    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    rules: np.ndarray
    specials: dict[bytes, int]
    spellings: pa.Array

    @classmethod
    def load(cls, path: str) -> BytePairModel:
        """Load a plain byte-level BPE model from a Hugging Face tokenizers JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        alphabet = _bytes_to_unicode()
        pairs = [
            p.split() if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        rules = sorted(
            (left << 32 | right, *rule) for (left, right), rule in merges.items()
        )
        specials = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {token_id: special for special, token_id in specials.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        return cls(
            [vocab[char] for char in alphabet],
            merges,
            np.array([*rules, (_NO_PAIR, 0, 0)]).T.copy(),
            specials,
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
        )

    def merge_all(self, words: pa.Array) -> pa.Array:
        """Encode a batch of words, with the same result as calling ``merge`` on each."""
        is_special = pc.is_in(words, pa.array(list(self.specials), words.type))
        is_long = pc.greater(pc.binary_length(words), _BATCH_WORD_BYTES)
        use_scalar = np.asarray(pc.or_(is_special, is_long))
        batch_ids = self._merge_in_step(*to_utf8_buffer(words.filter(~use_scalar)))
        scalar_ids = pa.array(
            map(self.merge, words.filter(use_scalar).to_pylist()), batch_ids.type
        )
        return interleave(use_scalar, scalar_ids, batch_ids)

    def merge(self, word: bytes) -> list[int]:
        """Encode one word in O(n log n), merging pairs by rank and then from left to right."""
        if word in self.specials:
            return [self.specials[word]]
        # The sentinel terminates the linked list on the right and, as index -1, on the left.
        ids = [*map(self.byte_ids.__getitem__, word), _TOMBSTONE]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        get_rule = self.merges.get
        heap = [
            (rule, pos)
            for pos, pair in enumerate(pairwise(ids))
            if (rule := get_rule(pair))
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rule((ids[pos], ids[right])) != rule:
                continue
            ids[pos], ids[right] = rule[1], _TOMBSTONE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and (rule := get_rule((ids[left], ids[next_pos[left]]))):
                    heapq.heappush(heap, (rule, left))
        return [token_id for token_id in ids if token_id != _TOMBSTONE]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flat(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self.spellings))
        data, token_offsets = to_utf8_buffer(
            self.spellings.take(ids[in_vocab].astype(np.int32))
        )
        raw_texts = binary_array(
            data, token_offsets[lengths_to_offsets(in_vocab)[offsets]]
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in raw_texts.to_pylist()], pa.string()
        )

    def _merge_in_step(self, data: bytes, offsets: np.ndarray) -> pa.Array:
        pairs, ranks, merged_ids = self.rules
        word_idx = parent_indices(offsets)
        ids = np.array(self.byte_ids)[np.frombuffer(data, np.uint8)]
        finished = [(word_idx[:0], ids[:0])]
        while word_idx.size:
            starts = np.flatnonzero(run_starts(word_idx))
            pair_keys = ids << 32 | np.roll(ids, -1)
            rule_idx = np.searchsorted(pairs, pair_keys)
            priority = ranks[rule_idx] << 32 | np.arange(len(ids))
            priority[pairs[rule_idx] != pair_keys] = priority[starts - 1] = _NO_PAIR
            best = np.minimum.reduceat(priority, starts)
            is_active = np.repeat(best != _NO_PAIR, np.diff(starts, append=len(ids)))
            finished.append((word_idx[~is_active], ids[~is_active]))
            pos = best[best != _NO_PAIR] & 0xFFFFFFFF
            ids[pos], is_active[pos + 1] = merged_ids[rule_idx[pos]], False
            word_idx = word_idx[is_active]
            ids = ids[is_active]
        word_idx, ids = map(np.concatenate, zip(*finished))
        counts = np.bincount(word_idx, minlength=len(offsets) - 1)
        return list_array(
            ids[np.argsort(word_idx, kind="stable")].astype(np.int32),
            lengths_to_offsets(counts),
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    latin1 = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            added[option]
            for added in config["added_tokens"]
            for option in token_options
        )
    )
