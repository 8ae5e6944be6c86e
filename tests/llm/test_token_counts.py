import random

import pytest
from sentencepiece import SentencePieceProcessor

from pricetide.llm import queries
from pricetide.llm.token_counts import SentencePieceModel, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_documents_df,
    generate_text,
    read_column_by_key,
)
from tests.support import collect_sorted_rows

MODEL = queries.tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL)


def count_bytes_and_tokens(text):
    return len((text or "").encode()), len(REFERENCE_TOKENIZER.encode(text or ""))


def test_token_counts_query_matches_sentencepiece(spark, medium_data):
    texts = read_column_by_key(medium_data, "documents", "text")
    expected = [
        (doc_id, *count_bytes_and_tokens(text))
        for doc_id, text in sorted(texts.items())
    ]
    result = queries.token_counts(spark, medium_data)
    assert collect_sorted_rows(result) == [(*row, row[2] > 4096) for row in expected]


@pytest.mark.parametrize("chunk_chars", [64, 301])
def test_chunked_token_count_matches_full_text_count(spark, chunk_chars):
    rng = random.Random(chunk_chars)
    parts = [
        *EDGE_CASE_TEXTS[1:],
        "international",
        " " * 37,
        "=" * 21,
        "ab" * 9,
        "12345",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(80)]
    texts += [
        generate_text(1, 300)[: 4 * chunk_chars + offset] for offset in (-1, 0, 1, 17)
    ]
    result = count_tokens(
        make_corpus_df(spark, texts), MODEL, chunk_chars, overlap_chars=0
    )
    assert collect_sorted_rows(result) == [
        (doc_id, *count_bytes_and_tokens(text)) for doc_id, text in enumerate(texts)
    ]


def test_chunk_overlap_expands_past_runs_without_stable_boundaries(spark):
    texts = [
        f"{generate_text(1, 900)} x{'a' * 701} {generate_text(2, 900)}",
        "-" * 5_003,
        f"a{' ' * 2_001}b",
    ]
    assert not any(
        SentencePieceModel(MODEL).is_stable("a" * 100, position)
        for position in range(20, 80)
    )
    result = count_tokens(make_corpus_df(spark, texts), MODEL, chunk_chars=128)
    assert collect_sorted_rows(result) == [
        (doc_id, *count_bytes_and_tokens(text)) for doc_id, text in enumerate(texts)
    ]


def test_long_documents_with_duplicate_or_null_ids_are_counted_separately(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 300)
    rows = [(7, text_a), (7, text_a), (7, text_b), (None, text_a), (None, text_b)]
    docs = make_documents_df(spark, [(*row, None) for row in rows])
    assert collect_sorted_rows(count_tokens(docs, MODEL, 200)) == [
        (doc_id, *count_bytes_and_tokens(text)) for doc_id, text in rows
    ]
