from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from pricetide.llm import queries, stages
from pricetide.operators.frames import create_small_df
from pricetide.sources.scratch import get_scratch_root
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text
from tests.support import collect_sorted_rows

FOOTER = "kindle nurse tales unite arts"


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(40)}
    texts = {doc_id: f"{text}\n{FOOTER}" for doc_id, text in clean_texts.items()}
    texts |= {
        100 + n: generate_text(100 + n, 60).upper().replace(" ", "!! ")
        for n in range(20)
    }
    texts |= {200: texts[3], 201: apply_random_edits(clean_texts[4], 0, 1), 202: None}
    texts |= {
        300: f"{generate_text(300, 80)} {generate_text(999, 20)} {generate_text(301, 80)}"
    }
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(30), *range(100, 115)]]
    tables = {
        "documents": make_documents_df(
            spark, [(n, text, f"site{n % 20}") for n, text in texts.items()]
        ),
        "labels": create_small_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_df(
            spark, [(0, generate_text(999, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    existing_scratch_paths = set(
        Path(get_scratch_root(spark)).glob("pricetide-table-*")
    )
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(token_ids) for doc_id, token_ids in encoded
    } == clean_texts | {0: texts[0]}
    assert (
        len(
            set(Path(get_scratch_root(spark)).glob("pricetide-table-*"))
            - existing_scratch_paths
        )
        == 1
    )


def test_boilerplate_removal_keeps_one_copy_of_widely_duplicated_document(spark):
    rows = [(doc_id, "one\ntwo", f"site{doc_id}") for doc_id in range(10)]
    docs = make_documents_df(
        spark, [*rows, (10, "one\nthree", "a"), (11, None, "a"), (12, "", "a")]
    )
    cleaned_df = stages.strip_boilerplate(spark, docs, "")
    assert cleaned_df.schema.simpleString() == docs.schema.simpleString()
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (0, "one\ntwo", 7),
        (10, "three", 5),
        (11, None, None),
        (12, "", 0),
    ]


def test_near_dedup_keeps_one_row_per_class_with_identical_rows(spark):
    rows = [
        (2, "same", "a"),
        (1, "same", "a"),
        (1, "same", "a"),
        *2 * [(None, "other", None)],
    ]
    deduplicated_df = stages.drop_near_duplicates(
        spark, make_documents_df(spark, rows), ""
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "same"),
        (None, "other"),
    ]
