import pytest
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from pricetide.llm import queries
from pricetide.llm.lines import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpora import assert_matches_sql, make_documents_df
from tests.support import collect_sorted_rows

ROWS = [
    (1, "Accept cookies\nfirst\n\nlocal footer", "a"),
    (2, "second\r\n  Accept cookies\r\n\nlocal footer\nAccept cookies", "b"),
    (3, "Accept cookies", "c"),
    (4, "local footer\n\naccept cookies", "a"),
    (4, "local footer\n\naccept cookies", "a"),
    (5, "local footer\nAccept cookies\n", None),
    (6, None, "d"),
    (7, "", "e"),
    (None, "Accept cookies\n\nnameless", "f"),
]


def test_line_dedup_query_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.line_dedup(spark, medium_data), "line_dedup", medium_data
    )


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    assert collect_sorted_rows(
        remove_boilerplate(make_documents_df(spark, ROWS), min_sites=3).drop("row")
    ) == [
        (1, "first\n\nlocal footer", 4, 1),
        (2, "second\r\n\nlocal footer", 5, 2),
        (3, "", 1, 1),
        (4, "local footer\n\naccept cookies", 3, 0),
        (4, "local footer\n\naccept cookies", 3, 0),
        (5, "local footer\n", 3, 1),
        (6, None, 0, 0),
        (7, "", 0, 0),
        (None, "\nnameless", 3, 1),
    ]


def test_keep_first_preserves_boilerplate_in_first_document(spark):
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, ROWS), min_sites=3, keep_first=True
    )
    assert collect_sorted_rows(
        cleaned_df.filter(col("text").contains("Accept")), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize("sketch_bits", [7, 12])
def test_estimates_near_threshold_fall_back_to_exact_counts(spark, sketch_bits):
    site_counts = [1, 100, *range(980, 1_020), 5_000]
    occurrences = (
        spark.range(1)
        .select(explode(lit(site_counts)).alias("line"))
        .select("line", explode(sequence(lit(1), "line")).alias("place"))
        .withColumn("site", xxhash64("line", "place"))
    )
    boilerplate_df = find_boilerplate_lines(
        occurrences.union(occurrences), 1_000, sketch_bits
    )
    assert collect_sorted_rows(boilerplate_df) == [
        (count, 1) for count in site_counts if count >= 1_000
    ]
