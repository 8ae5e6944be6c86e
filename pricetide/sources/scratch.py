"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricetide.sources.files import FileSystemClient, escape_glob
from pricetide.sources.scans import read_partition_per_file

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Hexadecimal keys dominate table size. Snappy doesn't compress them, while zstd halves them.
PARQUET_OPTIONS = {"compression": "zstd"}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured scratch directory shared by all executors.

    It may only be unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pricetide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/pricetide-{purpose}-{uuid.uuid4().hex}"


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    folder = new_scratch_path(spark, purpose)
    FileSystemClient(spark).make_passing_folder(folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    fs = FileSystemClient(spark)
    folder = new_scratch_path(spark, purpose)
    fs.claim(folder)
    fs.make_folder(folder)
    try:
        yield folder
    finally:
        fs.remove_if_claimed(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to scratch storage, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a scratch Parquet table that is deleted when the context exits.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning.
    """
    with scratch_folder(rows.sparkSession, "table") as folder:
        yield write_and_reload(rows, f"{folder}/rows")


@contextmanager
def materialized_by_partition(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialized``, but each task reads back exactly what one task wrote."""
    with scratch_folder(rows.sparkSession, "table") as folder:
        yield write_and_reload_by_partition(rows, f"{folder}/rows")


def write_and_reload_by_partition(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and reload it, preserving the partitioning."""
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    escaped_path = escape_glob(path)
    return read_partition_per_file(
        rows.sparkSession,
        lambda reader: reader.schema(rows.schema).parquet(escaped_path),
    )


def write_and_reload(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and reload them. The default path uses ``create_session_folder``."""
    spark = rows.sparkSession
    path = path or f"{create_session_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
