import re

import pytest

from pricetide.llm import queries
from pricetide.llm.decontamination import ContaminationConfig, find_contamination
from pricetide.operators.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    generate_text,
    count_shingles,
    read_column_by_key,
)
from tests.support import assert_same_rows, collect_sorted_rows


def build_shingle_sets(text, passage_size):
    """Return the shingle set of a benchmark item, followed by one set per passage."""
    words = re.findall(r"[^\W_]+", text)
    last_start = len(words) - 4 - (passage_size or len(words))
    starts = (
        [*range(0, last_start, passage_size // 2), last_start] if last_start > 0 else []
    )
    passages = [
        set(count_shingles(" ".join(words[start:][: passage_size + 4])))
        for start in starts
    ]
    return [
        set(count_shingles(text)),
        *(passage for passage in passages if len(passage) == passage_size),
    ]


def brute_force_contamination(texts, items, config):
    item_shingle_sets = {
        item_id: build_shingle_sets(text, config.passage_shingles)
        for item_id, text in items.items()
    }
    for doc_id, text in texts.items():
        doc_shingles = set(count_shingles(text))
        for item_id, shingle_sets in item_shingle_sets.items():
            containments = [
                len(shingles & doc_shingles) / len(shingles)
                for shingles in shingle_sets
            ]
            if max(containments) >= config.threshold:
                yield doc_id, item_id, containments[0]


def run_contamination_search(spark, texts, items, config=ContaminationConfig()):
    benchmark = create_small_df(spark, items, "item_id long, text string")
    result = find_contamination(make_corpus_df(spark, texts), benchmark, config)
    return collect_sorted_rows(result, "doc_id", "item_id", "containment")


def test_contamination_query_matches_brute_force(spark, medium_data):
    texts, items = (
        read_column_by_key(medium_data, name, "text")
        for name in ("documents", "benchmark")
    )
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force_contamination(
            texts, items, ContaminationConfig()
        )
    }
    result = queries.benchmark_contamination(spark, medium_data)
    assert contaminated_ids and collect_sorted_rows(
        result, "doc_id", "contaminated"
    ) == sorted((doc_id, doc_id in contaminated_ids) for doc_id in texts)


@pytest.mark.parametrize(
    "search",
    [
        ContaminationConfig(),
        ContaminationConfig(threshold=0.8, passage_shingles=None, block_shingles=400),
    ],
)
def test_detects_full_truncated_and_edited_items_of_varying_length(spark, search):
    items = {
        size: generate_text(size, size)
        for size in (5, 6, 7, 12, 13, 20, 21, 37, 68, 69, 200, 700)
    }
    texts = []
    for size, item in items.items():
        truncated = " ".join(item.split()[: size // 2 + 2])
        for variant in (
            item,
            item.upper().replace(" ", ",\n"),
            truncated,
            apply_random_edits(item, 1, 1 + size // 15),
        ):
            prefix = generate_text(1_000 + len(texts), 13 * len(texts))
            suffix = generate_text(2_000 + size, 2_000)
            texts += [f"{prefix} {variant} {suffix}", f"{prefix} {variant}", variant]
    expected = list(brute_force_contamination(dict(enumerate(texts)), items, search))
    assert len(texts) / 2 <= len(expected) < len(texts)
    assert_same_rows(
        run_contamination_search(spark, texts, items.items(), search), expected
    )


def test_detects_twelve_word_excerpts_of_long_item_but_not_eleven(spark):
    words = generate_text(1, 104).split()
    excerpts = [
        " ".join(words[start:][:size]) for size in (12, 11) for start in range(93)
    ]
    texts = [
        f"{generate_text(2, 30)} {excerpt} {generate_text(3, 30)}"
        for excerpt in excerpts
    ]
    assert run_contamination_search(spark, texts, [(5, " ".join(words))]) == [
        (doc_id, 5, 0.08) for doc_id in range(93)
    ]


def test_shared_prefix_is_not_flagged_as_contamination(spark):
    prefix = "which of the following statements is true about"
    items = [
        (item_id, f"{prefix} {generate_text(item_id, 12)}") for item_id in range(30)
    ]
    assert run_contamination_search(
        spark, [f"{prefix} {generate_text(99, 12)}", items[7][1]], items
    ) == [(1, 7, 1.0)]


def test_handles_short_null_and_duplicate_items(spark):
    item = generate_text(1, 9)
    items = [(1, "one"), (2, None), (3, item), (3, item), (None, item)]
    assert run_contamination_search(spark, [item, *EDGE_CASE_TEXTS], items) == [
        (0, 3, 1.0),
        (0, None, 1.0),
    ]
    assert run_contamination_search(spark, [item], []) == []
