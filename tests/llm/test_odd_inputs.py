"""Test every query and stage on empty tables and on nulls, duplicates and conflicting column names."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit, unhex

import corpus_pipeline
from pricetide.llm import queries
from pricetide.operators.frames import create_small_df
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted_rows

PER_DOCUMENT_QUERIES = [
    queries.token_counts,
    queries.toxicity_scores,
    queries.license_scan,
    queries.bpe_round_trip,
    queries.benchmark_contamination,
    queries.substring_dedup,
    queries.line_dedup,
    queries.near_dedup,
    queries.quality_scores,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]
CONFLICTING_COLUMN_NAMES = """place variant row node label weight score host path site line lines marked words id
    vector n_tokens n_removed copy ids size component odd.name""".split()

TABLES = {
    "documents": (
        DOCUMENT_SCHEMA,
        [
            *(
                (doc_id, text, None, None, None)
                for doc_id, text in enumerate(EDGE_CASE_TEXTS)
            ),
            *2
            * [
                (20, generate_text(1, 40), "en", "a", 1),
                (None, None, None, None, None),
            ],
            (20, generate_text(2, 40), "en", "a", 1),
            (None, generate_text(3, 40), "en", None, 1),
            (21, generate_text(4, 250_000), "en", "b", 1),
            (22, "x" * 100_000, "en", "b", 1),
            (-(2**63), "line\n" * 50_000, None, "c", 1),
        ],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [
            (0, 0, 1),
            (5, None, None),
            (20, 1, 0),
            (20, 1, 0),
            (22, 0, 1),
            (None, 1, 1),
            (99, 7, 0),
        ],
    ),
    "benchmark": (
        "item_id long, text string",
        [(None, None), (1, ""), *2 * [(2, generate_text(3, 20))]],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [
            (0, [1.0]),
            (1, [2.0]),
            (1, [2.0]),
            (None, [1.0]),
            (20, None),
            (40, [math.nan]),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Submit all runs concurrently, since running them sequentially leaves most cores idle."""
    data_dirs = {
        dataset: str(tmp_path_factory.mktemp(dataset)) for dataset in ("odd", "empty")
    }
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    for name, (schema, rows) in TABLES.items():
        df = create_small_df(spark, rows, schema).select("*", *extra_columns)
        df.write.parquet(f"{data_dirs['odd']}/{name}.parquet")
        df.limit(0).write.parquet(f"{data_dirs['empty']}/{name}.parquet")

    def run_step(step, data_dir):
        input_dfs = (
            [queries.read_table(spark, data_dir, "documents")] if step in STAGES else []
        )
        return step(spark, *input_dfs, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            (step, dataset): pool.submit(run_step, step, data_dir)
            for step in [*PER_DOCUMENT_QUERIES, *STAGES, queries.nearest_neighbours]
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_edge_case_row(results, query):
    result = results[query, "odd"].result()
    expected = [row[0] for row in TABLES["documents"][1]]
    assert sorted(result["doc_id"].to_pylist(), key=str) == sorted(expected, key=str)
    if "score" in result.column_names:
        assert all(0 <= score <= 1 for score in result["score"].to_pylist())


@pytest.mark.parametrize("stage", STAGES[:-1])
def test_filtering_stages_preserve_all_columns(results, stage):
    result = results[stage, "odd"].result()
    assert result.column_names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
    ]
    assert {
        value for name in CONFLICTING_COLUMN_NAMES for value in result[name].to_pylist()
    } == {"extra"}


def test_final_stage_encodes_every_row(results):
    assert results[STAGES[-1], "odd"].result().num_rows == len(TABLES["documents"][1])


def test_neighbour_search_handles_edge_case_embeddings(results):
    actual = results[queries.nearest_neighbours, "odd"].result().to_pylist()
    assert actual == [{"query_id": 0, "rank": 1, "vec_id": 1, "score": 2.0}]


@pytest.mark.parametrize(
    "step", [*PER_DOCUMENT_QUERIES, *STAGES, queries.nearest_neighbours]
)
def test_empty_tables_produce_empty_results(results, step):
    assert results[step, "empty"].result().num_rows == 0


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF")).alias("text")
    )
    assert collect_sorted_rows(queries.tokenize(docs), "decoded") == [("a\ufffd",)]
