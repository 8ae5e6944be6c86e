from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import queries
from pricetide.llm.bagminhash import Bags
from pricetide.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from tests.llm.corpora import (
    make_corpus_df,
    make_documents_df,
    apply_random_edits,
    generate_text,
    count_shingles,
    read_column_by_key,
    weighted_jaccard,
)
from tests.support import collect_sorted_rows


def brute_force_duplicate_classes(texts):
    bags = {
        doc_id: count_shingles(text) or Counter([text.lower()])
        for doc_id, text in texts.items()
    }
    classes = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if not bags[left_id].keys().isdisjoint(bags[right_id]):
            if weighted_jaccard(bags[left_id], bags[right_id]) >= 0.8:
                merged = classes[left_id] | classes[right_id]
                classes |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(members), len(members), doc_id != min(members))
        for doc_id, members in classes.items()
    )


def collect_duplicate_classes(docs, config=SimilarityConfig()):
    classes = near_duplicate_classes(docs, config)
    return collect_sorted_rows(
        classes, "doc_id", "class_id", "class_size", "is_duplicate"
    )


def test_near_dedup_query_matches_brute_force(spark, small_data):
    expected = brute_force_duplicate_classes(
        read_column_by_key(small_data, "documents", "text")
    )
    assert collect_sorted_rows(queries.near_dedup(spark, small_data)) == expected


@pytest.mark.parametrize(
    "left, right",
    [
        ("a " * 7, "a " * 10),
        ("a " * 100 + "b " * 3, "a " * 37 + "b " * 9 + "c"),
        ("a b", "b c"),
    ],
)
def test_signature_agreement_approximates_weighted_jaccard(left, right):
    jaccard = weighted_jaccard(count_shingles(left, 1), count_shingles(right, 1))
    n_hashes = 8_192
    bags = Bags.of(pa.array([left, right]), 1)
    assert bags.similarities()[0, 1] == jaccard
    agreement = np.equal(*bags.signatures(n_hashes)).mean()
    assert agreement == pytest.approx(
        jaccard, abs=4 * (jaccard * (1 - jaccard) / n_hashes) ** 0.5
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 3_000), "tiny", "again and " * 40, ""]
    batch_signatures = Bags.of(pa.array(texts), 5).signatures(160)
    individual_signatures = [
        Bags.of(pa.array([text]), 5).signatures(160)[0] for text in texts
    ]
    assert np.array_equal(batch_signatures, individual_signatures)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(block_nodes=7)]
)
def test_finds_all_duplicates_in_skewed_buckets(spark, similarity):
    base = generate_text(1, 200)
    passage = generate_text(2, 120)
    texts = [
        base,
        base.upper(),
        *(apply_random_edits(base, seed, 1 + seed % 9) for seed in range(60)),
    ]
    # Add pairs similar to the large class but outside it, a transitive chain, and texts sharing a passage.
    texts += [
        apply_random_edits(apply_random_edits(base, 100 + seed // 2, 6), seed, 1)
        for seed in range(200, 220)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 150])
        for start in range(0, 150, 12)
    ]
    texts += [
        f"{passage} {generate_text(seed, 10 + seed % 30)}" for seed in range(300, 340)
    ]
    texts += ["ring the bell once more " * n_repeats for n_repeats in (10, 12, 30)]
    expected = brute_force_duplicate_classes(dict(enumerate(texts)))
    assert len({size for _, _, size, _ in expected}) >= 4
    assert (
        collect_duplicate_classes(make_corpus_df(spark, texts), similarity) == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 104).split()
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert [
        row[1] for row in collect_duplicate_classes(make_corpus_df(spark, texts))
    ] == [0, 0, 2]


def test_handles_short_empty_duplicate_and_null_id_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "Hi there"),
        (5, "hi, there!"),
        (6, "there hi"),
    ]
    rows += [(6, "there hi"), (None, "hi there"), (None, "alone")]
    assert collect_duplicate_classes(
        make_documents_df(spark, [(*row, None) for row in rows])
    ) == [
        (1, 1, 2, False),
        (2, 1, 2, True),
        (3, 3, 1, False),
        (4, 4, 3, False),
        (5, 4, 3, True),
        (6, 6, 2, False),
        (6, 6, 2, False),
        (None, 4, 3, True),
        (None, None, 1, False),
    ]
