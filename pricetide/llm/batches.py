"""Helpers for processing Arrow batches of text in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# Overhead added to each row's text size, since tasks also allocate per-row arrays.
_ROW_BYTES = 512


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices that exceed ``max_size`` by at most one row."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_size, return_index=True)
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size to limit a task's working memory."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, max_bytes
        )


def map_texts(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each slice of ``text``, replacing it with the ``output_ddl`` columns."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    return df.mapInArrow(
        partial(_map_slices, compute, schema.names, slice_bytes), schema
    )


def _map_slices(
    compute: Callable,
    names: list[str],
    slice_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, slice_bytes):
        passthrough_columns = batch.drop_columns("text").columns
        yield pa.record_batch(
            [*passthrough_columns, *compute(batch["text"])], names=names
        )
