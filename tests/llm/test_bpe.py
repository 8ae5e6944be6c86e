from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetide.llm import bpe, queries
from pricetide.llm.arrays import list_array
from pricetide.llm.byte_pairs import BytePairModel
from pricetide.llm.pretokenizer import split_words
from pricetide.llm.transducer import Transducer
from pricetide.llm.words import to_utf8_buffer
from pricetide.operators.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    read_column_by_key,
)
from tests.support import collect_sorted_rows

PATH = queries.tokenizer_path("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
MODEL = BytePairModel.load(PATH)

FRAGMENTS = st.sampled_from(
    [*"  \n\t''sdtlrevm1!é", "'ll", "<|endoftext|>", "<|endof", "text|>"]
)
TEXTS = st.lists(FRAGMENTS | FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map(
    "".join
)


def reference_token_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_round_trip_matches_reference_tokenizer(spark, medium_data):
    texts = read_column_by_key(medium_data, "documents", "text")
    encoded = [
        (doc_id, reference_token_ids(text), text)
        for doc_id, text in sorted(texts.items())
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, medium_data)) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]


@pytest.mark.parametrize("max_words", [0, 5, 10_000])
def test_token_ids_are_independent_of_lexicon_size(spark, max_words):
    texts = 2 * [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        "a" * 20_001,
        " " * 999,
        "é" * 30,
    ]
    docs = make_corpus_df(spark, texts)
    encoded = bpe.encode(docs, MODEL, bpe.build_lexicon(docs, MODEL, max_words))
    assert collect_sorted_rows(encoded) == [
        (i, reference_token_ids(text)) for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(bpe.decode(encoded, MODEL)) == list(
        enumerate(text or "" for text in texts)
    )


@settings(max_examples=500)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_pretokenization_and_merges_match_reference_tokenizer(texts):
    words, offsets = split_words(pa.array(texts), MODEL.specials)
    merged = MODEL.merge_all(words)
    assert merged.to_pylist() == list(map(MODEL.merge, words.to_pylist()))
    ids_by_text = list_array(merged, offsets).to_pylist()
    assert [sum(ids_by_word, []) for ids_by_word in ids_by_text] == list(
        map(reference_token_ids, texts)
    )


def test_decoding_invalid_token_sequences_matches_reference_tokenizer(spark):
    invalid = [
        reference_token_ids("😀")[:1],
        [*reference_token_ids("日本")[1:], 50256, 64],
        [64, 99_999, 65],
        [],
    ]
    df = create_small_df(
        spark, enumerate([*invalid, None, [None, 64]]), "doc_id int, ids array<int>"
    )
    expected = [LIBRARY.decode(ids, skip_special_tokens=False) for ids in invalid]
    assert collect_sorted_rows(bpe.decode(df, MODEL)) == list(
        enumerate([*expected, "", "a"])
    )


@settings(max_examples=200)
@given(
    st.dictionaries(
        st.text("abÿ", max_size=5).map(str.encode), st.lists(st.integers(0, 2))
    ),
    st.lists(st.text("abcÿ", max_size=6).map(str.encode), min_size=1),
)
def test_transducer_lookup_matches_source_lexicon(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    is_known, ids, offsets = Transducer.compile(lexicon).look_up(
        *to_utf8_buffer(pa.array(words))
    )
    assert is_known.tolist() == [word in lexicon for word in words]
    assert list_array(ids, offsets).to_pylist() == [
        lexicon.get(word, []) for word in words
    ]


def test_transducer_shares_suffix_states_and_round_trips_through_file(tmp_path):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": [7], b"ed": [8], b"": []}
    lexicon = {
        stem + suffix: [n, *ids]
        for stem, n in stems.items()
        for suffix, ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.map_file(str(tmp_path / "lexicon"))
    # Expected states: initial, after a stem, after "i", after "in", after "e", and final.
    assert len(transducer.final_outputs) == 6
    assert transducer.look_up(*to_utf8_buffer(pa.array([b"cing", b"bed"])))[
        1
    ].tolist() == [3, 7, 2, 8]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel.load(queries.tokenizer_path("word_bpe_49k.json"))
