import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.arrays import SortedKeys, value_counts_per_list
from pricetide.llm.batches import slice_batches
from pricetide.llm.words import split_normalized_words, split_raw_words


def decode_words(words):
    all_words = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [
        all_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(max_examples=200)
@given(st.lists(st.text("ab\x00é \t\n\x1c\xa0", max_size=40), min_size=1))
def test_raw_words_are_equal_iff_hashes_are_equal(texts):
    words = split_raw_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert decode_words(words) == expected
    all_words = sum(expected, [])
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert len(set(split_raw_words(pa.array([" ".join(variants)])).hashes)) == 40


def test_normalized_words_ignore_case_and_punctuation():
    words = split_normalized_words(pa.array(["“ÉTÉ”—so,\xa0¿Qué?_x2。日本", "", "!"]))
    assert decode_words(words) == [["été", "so", "qué", "x2", "日本"], [], []]


def test_shingles_do_not_cross_document_boundaries():
    hashes, offsets = split_raw_words(pa.array(["a b c", "a", "b c b"])).shingles(2)
    assert offsets.tolist() == [0, 2, 2, 4]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 3


def test_values_are_counted_per_list():
    values, counts, offsets = value_counts_per_list(
        np.array([3, 1, 3, 3, 5]), np.array([0, 3, 3, 5])
    )
    assert (values.tolist(), counts.tolist()) == ([1, 3, 3, 5], [1, 2, 1, 1])
    assert offsets.tolist() == [0, 2, 2, 4]


def test_sorted_keys_lookup_returns_all_matches():
    query_indices, key_indices = SortedKeys(np.uint64([2, 2, 7])).find(
        np.uint64([7, 258, 2])
    )
    assert list(zip(query_indices, key_indices)) == [(0, 2), (2, 0), (2, 1)]


def test_batch_slices_are_size_bounded_and_preserve_all_rows():
    texts = ["x" * 1_000 * size for size in (4, 0, 4, 50, 0, 1, 9)]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], 10_000)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(batch_slice[:-1])) <= 10_000 for batch_slice in slices)
