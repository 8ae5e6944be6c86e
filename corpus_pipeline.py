"""Clean, deduplicate, decontaminate and tokenize a corpus of raw documents.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm import stages
from pricetide.llm.queries import read_table
from pricetide.session import build_session
from pricetide.sources.scratch import materialized, write_and_reload

STAGES = [
    ("quality_classifier", stages.filter_by_quality),
    ("line_dedup", stages.strip_boilerplate),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output.

    Intermediate tables are deleted on return; the final table is kept until the application ends.
    """
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            docs = stack.enter_context(materialized(stage(spark, docs, data_dir)))
        return write_and_reload(last_stage(spark, docs, data_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
