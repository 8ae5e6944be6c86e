"""Small synthetic test corpora and pure-Python reference similarity measures."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.frames import create_small_df
from pricetide.sql_forms import load_sql_form
from tests.support import assert_same_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "one",
    "It's  we'll I'M 'tis ''s don't\t'd\n're",
    "naïve Straße İstanbul K 日本語のテキスト 😀 𝔘𝔫𝔦 ٣٤ ²",
    "nul\x00 separators\x1c\x1f\x85\xa0\u2003\u2028\u3000 \ufeff\ufffd\U0010ffff",
    "<|endoftext|> <s> a<|endoftext|><|endoftext|>'s ▁mark </s> <|endoftext",
    "  leading, trailing and\r\nmixed \t white   space  ",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("aeioulnrstké", k=rng.randint(3, 9)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_chars))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0 and a unique source per text."""
    return make_documents_df(
        spark, [(i, text, f"site{i}") for i, text in enumerate(texts)]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in rows
    ]
    return create_small_df(spark, records, DOCUMENT_SCHEMA).repartition(3)


def read_column_by_key(data_dir: str, table_name: str, column: str) -> dict:
    """Read a Parquet column into a dict keyed by the table's first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def count_shingles(text: str | None, shingle_size: int = 5) -> Counter:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(zip(*[words[offset:] for offset in range(shingle_size)]))


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the named SQL query on the columns that query returns."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(load_sql_form(query_name))
        assert_same_rows(
            collect_sorted_rows(result, *expected.columns), expected.fetchall()
        )
