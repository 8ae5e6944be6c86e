import random
import re

import pytest

from pricetide.llm import queries
from pricetide.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_corpus_df,
    make_documents_df,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_substring_dedup(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        words, removed_positions = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), cleaned_text


def assert_matches_brute_force(spark, texts, window):
    cleaned_df = remove_repeated_passages(make_corpus_df(spark, texts), window)
    assert collect_sorted_rows(cleaned_df.drop("removed")) == list(
        brute_force_substring_dedup(texts, window)
    )


def test_substring_dedup_query_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.substring_dedup(spark, medium_data), "substring_dedup", medium_data
    )


@pytest.mark.parametrize("window", [1, 9, 10, 14, 20, 50])
def test_difference_cover_has_common_shift_within_window_for_all_position_pairs(window):
    cover = DifferenceCover.for_window(window)
    shifts = range(window - cover.anchor_words + 1)
    for i in range(cover.period):
        for j in range(cover.period):
            shifted_pairs = (
                {(i + shift) % cover.period, (j + shift) % cover.period}
                for shift in shifts
            )
            assert any(
                remainders <= set(cover.remainders) for remainders in shifted_pairs
            )


def test_all_steps_reuse_one_document_shuffle(spark, small_data, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result = queries.substring_dedup(spark, small_data)
    result.collect()
    assert (
        get_physical_plan(result).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_detects_window_length_duplicates_at_every_alignment_but_not_shorter_ones(
    spark,
):
    texts = []
    for case in range(2 * 13 * 13):
        passage = generate_text(case, 20 - case // 169)
        texts += [f"{generate_text(1_000 + case, case % 13)} {passage}"]
        texts += [f"{generate_text(2_000 + case, case // 13 % 13)}\n{passage}"]
    assert_matches_brute_force(spark, texts, 20)


@pytest.mark.parametrize("window", [3, 14, 20, 50])
def test_overlapping_and_periodic_passages_are_removed_exactly(spark, window):
    rng = random.Random(window)
    word_pool = generate_text(0, 300).split() + ["la"] * 60 + ["tick", "tock"] * 40
    texts = [
        " ".join(
            word
            for start in rng.sample(range(len(word_pool)), 3)
            for word in word_pool[start:][:size]
        )
        for size in rng.choices(range(90), k=40)
    ]
    texts += [" ".join(rng.choices("ab", k=3_000)), *EDGE_CASE_TEXTS]
    assert_matches_brute_force(spark, texts + texts[::3], window)


def test_detects_duplicate_passage_when_anchors_first_occur_in_other_contexts(spark):
    words = generate_text(1, 20).split()
    partial_matches = [
        " ".join(["pad"] * n + part)
        for part in (words[:19], words[1:])
        for n in range(13)
    ]
    assert_matches_brute_force(
        spark, [*partial_matches, " ".join(words), " ".join(words)], 20
    )


def test_identical_rows_do_not_deduplicate_each_other_and_null_ids_sort_last(spark):
    text = generate_text(1, 25)
    rows = [
        (None, f"new {text}", None),
        *2 * [(-4, text, None)],
        (9, f"{text} x {text}", None),
    ]
    cleaned_df = remove_repeated_passages(make_documents_df(spark, rows).coalesce(1))
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "removed.start", "removed.end")
    ) == [
        (-4, text, [], []),
        (-4, text, [], []),
        (9, "x", [0, 26], [25, 51]),
        (None, "new", [1], [26]),
    ]
