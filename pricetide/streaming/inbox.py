"""Streaming file source for the inbox directory, where collectors write messages as Parquet."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pricetide.schemas import UPDATE_SCHEMA
from pricetide.sources.files import FileSystemClient, escape_glob
from pricetide.sources.scratch import scratch_folder


def read_updates(
    spark: SparkSession, inbox_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read update messages as a stream with an explicit schema."""
    reader = spark.readStream.schema(UPDATE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(escape_glob(inbox_dir))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    updates_df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay stored messages through a streaming job in about ``num_batches`` micro-batches.

    The job is stopped before the last batch is delivered, then restarted from its checkpoint.
    """
    spark = updates_df.sparkSession
    fs = FileSystemClient(spark)
    with scratch_folder(spark, "replay") as replay_dir:
        outbox_dir = f"{replay_dir}/outbox"
        inbox_dir = f"{replay_dir}/inbox"
        rows_per_file = max(1, math.ceil(updates_df.count() / num_batches))
        updates_df.write.option("maxRecordsPerFile", rows_per_file).parquet(outbox_dir)

        files = [
            entry
            for entry in fs.list_folder(outbox_dir)
            if entry.name.endswith(".parquet")
        ]
        files_per_batch = math.ceil(len(files) / num_batches)
        last_batch_start = (len(files) - 1) // files_per_batch * files_per_batch
        for file_group in filter(
            None, (files[:last_batch_start], files[last_batch_start:])
        ):
            for file in file_group:
                fs.move(file.path, f"{inbox_dir}/{file.name}")
            run_available_now(
                build_writer(read_updates(spark, inbox_dir, files_per_batch))
            )
