import random

import pytest

from pricetide.llm import queries
from pricetide.llm.license_templates import TEMPLATES, Template, extract_words
from pricetide.llm.licenses import rare_word_postings, scan_licenses, summarize_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_matches_sql, make_corpus_df
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_license_matches(text):
    words = extract_words(text or "")
    for start in range(len(words)):
        for template in TEMPLATES:
            length = len(template.words)
            window = words[start : start + length]
            mismatches = {
                offset
                for offset, word in enumerate(window)
                if word != template.words[offset]
            }
            if len(window) == length and len(mismatches) <= template.max_changes:
                if mismatches.isdisjoint(template.key_offsets):
                    score = (length - len(mismatches)) / length
                    yield template.label, template.is_base, start, length, score


def test_license_query_finds_base_phrases_without_python_udfs_or_shuffle(
    spark, medium_data
):
    result = queries.license_scan(spark, medium_data)
    assert_matches_sql(result, "base_license_phrases", medium_data)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(0)

    def perturb_template(template):
        words = [
            rng.choice(["x", "by"]) if rng.random() < 0.12 else w
            for w in template.words
        ]
        return rng.choice([" ", "-", ",\n"]).join(words[rng.choice([0, 0, 0, 1]) :])

    texts = [
        " ".join(map(perturb_template, rng.choices(TEMPLATES, k=4))).title()
        for _ in range(120)
    ]
    texts += EDGE_CASE_TEXTS
    actual = {
        row.doc_id: row.matches
        for row in scan_licenses(make_corpus_df(spark, texts)).collect()
    }
    assert actual == {
        doc_id: list(brute_force_license_matches(text))
        for doc_id, text in enumerate(texts)
    }
    assert any(match.score < 1 for matches in actual.values() for match in matches)


def test_summary_reports_match_positions_and_labels(spark):
    texts = [
        "cc CC_by-NC; ALL rights\nreserved. cc by",
        "Released under the MIT Licence",
        "Released under the XYZ License; cc byé, all rİghts reserved, general public",
        None,
    ]
    assert collect_sorted_rows(
        summarize_licenses(scan_licenses(make_corpus_df(spark, texts)))
    ) == [
        (0, 9, 3, 1, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (1, 5, 0, None, None, "", "mit", 0.75),
        (2, 12, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_single_word_template_matches_on_one_index_hit(spark):
    scanned_df = scan_licenses(
        make_corpus_df(spark, ["a WTFPL b wtfpl"]), [Template("own", "wtfpl")]
    )
    assert [match.start for match in scanned_df.first().matches] == [1, 3]


def test_templates_are_indexed_by_rarest_words():
    frequencies = {"under": 50, "the": 900, "mit": 3, "license": 20}
    postings = rare_word_postings(
        [Template("mit", "under the MIT License")], frequencies
    )
    assert postings == {"mit": [(0, 2)], "license": [(0, 3)]}


def test_rejects_templates_that_always_or_never_match():
    with pytest.raises(ValueError, match="unchanged"):
        Template("vague", "two words", max_changes=2)
    with pytest.raises(ValueError, match="key phrase"):
        assert Template("wrong", "two words", ("others",)).key_offsets
