"""File scans with input splits small enough to sort in memory.

Spark sizes splits by compressed bytes. Price data expands more than 20x when decompressed, so a
task with the default split size spills as soon as it sorts, aggregates or shuffles.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from pricetide.operators.frames import estimate_input_bytes

SPLIT_BYTES = 12 * 1024**2

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_BYTES_KEY = "spark.sql.files.openCostInBytes"

Loader = Callable[[DataFrameReader], DataFrame]


def read_in_small_splits(spark: SparkSession, load: Loader) -> DataFrame:
    """Read with ``load``, limiting each task to ``SPLIT_BYTES`` or a single row group."""
    df = load(spark.read)
    if estimate_input_bytes(df) <= SPLIT_BYTES:
        return df
    return _read_with_settings(
        spark,
        load,
        {
            _MAX_PARTITION_BYTES_KEY: SPLIT_BYTES,
            _OPEN_COST_BYTES_KEY: SPLIT_BYTES // 48,
        },
    )


def read_partition_per_file(spark: SparkSession, load: Loader) -> DataFrame:
    """Read with ``load``, using one partition per file to preserve the write-time partitioning."""
    return _read_with_settings(
        spark,
        load,
        {_MAX_PARTITION_BYTES_KEY: 256 * 1024**2, _OPEN_COST_BYTES_KEY: 256 * 1024**2},
    )


def _read_with_settings(
    spark: SparkSession, load: Loader, settings: dict[str, int]
) -> DataFrame:
    """Create the scan in a new session whose config sizes its splits, leaving the caller's as is."""
    scan_session = spark.newSession()
    view_name = f"scan_{uuid.uuid4().hex}"
    for key, value in (
        spark.conf.getAll | settings
    ).items() - scan_session.conf.getAll.items():
        # Application-wide configs can't be set here, but they already apply to every session.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    load(scan_session.read).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
