"""Minimal acyclic finite-state transducer (FST) mapping byte strings to id sequences.

Ids are emitted as soon as a word's prefix determines them. Different prefixes then often have the
same remaining output, and these equivalent states are deduplicated, so words share suffixes as
well as prefixes (Mihov and Maurel, 2001). The result is compact and can be memory-mapped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from pricetide.llm.arrays import lengths_to_offsets, concat_ranges

_NOT_FINAL = -1
_Entry = tuple[bytes, tuple[int, ...]]


@dataclass(frozen=True)
class Transducer:
    """Array-backed FST with arcs sorted by ``256 * state + byte``. The start state is stored last.

    An *output* is the index of a sequence in ``output_ids``; index 0 is the empty sequence.
    """

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Transducer:
        states: dict[tuple, int] = {}
        outputs: dict[tuple[int, ...], int] = {(): 0}

        def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
            """Build the state for sorted entries sharing ``depth`` bytes and ``n_emitted`` ids."""
            final_output, arcs = _NOT_FINAL, []
            for byte, group_iter in groupby(
                entries, lambda entry: entry[0][depth : depth + 1]
            ):
                group = list(group_iter)
                id_prefix = (
                    commonprefix([ids for _, ids in group])
                    if group[1:]
                    else group[0][1]
                )
                output = outputs.setdefault(id_prefix[n_emitted:], len(outputs))
                if byte:
                    arcs.append(
                        (byte[0], build_state(group, depth + 1, len(id_prefix)), output)
                    )
                else:
                    final_output = output
            return states.setdefault((final_output, *arcs), len(states))

        build_state(sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0)
        arcs = [
            (256 * state + byte, target, output)
            for (_, *outgoing_arcs), state in states.items()
            for byte, target, output in outgoing_arcs
        ]
        # Append a sentinel key so binary searches always return an in-bounds index.
        arcs.append((256 * len(states), 0, 0))
        return cls(
            *np.array(arcs, np.int64).T.copy(),
            np.array([final_output for final_output, *_ in states], np.int64),
            lengths_to_offsets([len(ids) for ids in outputs]),
            np.fromiter(chain.from_iterable(outputs), np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize the array lengths followed by the arrays, as little-endian 64-bit integers."""
        arrays = [getattr(self, field.name) for field in fields(self)]
        return (
            np.concatenate([[len(array) for array in arrays], *arrays])
            .astype("<i8")
            .tobytes()
        )

    @classmethod
    def map_file(cls, path: str) -> Transducer:
        """Memory-map a serialized transducer. All processes on a host share its pages."""
        lengths, body = np.split(
            np.asarray(np.memmap(path, "<i8", "r")), [len(fields(cls))]
        )
        return cls(*np.split(body, np.cumsum(lengths)[:-1]))

    def look_up(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a batch of words. Return a known-word mask, their ids and per-word offsets."""
        byte_values = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        is_known = np.zeros(len(lengths), bool)
        word_idx = np.arange(len(lengths))
        state = np.full(len(word_idx), len(self.final_outputs) - 1)
        word_chunks = [word_idx[:0]]
        output_chunks = [word_idx[:0]]
        depth = 0
        while word_idx.size:
            has_ended = lengths[word_idx] == depth
            word_chunks.append(word_idx[has_ended])
            output_chunks.append(self.final_outputs[state[has_ended]])
            is_known[word_chunks[-1]] = output_chunks[-1] != _NOT_FINAL

            word_idx = word_idx[~has_ended]
            search_keys = (
                256 * state[~has_ended] + byte_values[offsets[word_idx] + depth]
            )
            arc_idx = np.searchsorted(self.arc_keys, search_keys)
            has_arc = self.arc_keys[arc_idx] == search_keys
            word_idx = word_idx[has_arc]
            arc_idx = arc_idx[has_arc]
            word_chunks.append(word_idx)
            output_chunks.append(self.arc_outputs[arc_idx])
            state = self.arc_targets[arc_idx]
            depth = depth + 1

        word_idx = np.concatenate(word_chunks)
        output = np.concatenate(output_chunks)
        valid_idx = np.flatnonzero(is_known[word_idx] & (output > 0))
        valid_idx = valid_idx[np.argsort(word_idx[valid_idx], kind="stable")]
        word_idx = word_idx[valid_idx]
        output = output[valid_idx]
        sizes = self.output_offsets[output + 1] - self.output_offsets[output]
        ids = self.output_ids[concat_ranges(self.output_offsets[output], sizes)]
        return (
            is_known,
            ids,
            lengths_to_offsets(sizes)[
                np.searchsorted(word_idx, np.arange(len(offsets)))
            ],
        )
