"""Exact SentencePiece token counts, with long documents encoded in overlapping chunks.

Near its ends, a chunk tokenizes differently from the full text. However, if no vocabulary piece
spans a position, no merge can cross it and the two sides are encoded independently. Such a boundary
is *stable*: between two of them, a chunk's tokens match the full text's exactly. Adjacent chunks
are spliced at a stable boundary that both report in their overlap. If there is none, as in a long
run of one letter, the document is retried with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_repeat,
    col,
    explode,
    lead,
    length,
    map_from_entries,
    map_keys,
    octet_length,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from pricetide.llm import corpus
from pricetide.llm.batches import map_texts, slice_batches
from pricetide.operators.frames import union_all
from pricetide.operators.joins import broadcast_if_small
from pricetide.sources.scratch import checkpoint

_WIDENING_FACTOR = 16
_SPACE_MARK = "▁"
_DOCUMENT_KEY = ("doc_id", "digest", "n_bytes")
_BOUNDARIES_TYPE = pa.list_(
    pa.struct([("at", pa.int64()), ("tokens_before", pa.int64())])
)


class SentencePieceModel:
    """Wrapper for a SentencePiece model that applies no normalization other than marking spaces."""

    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)
        probe = " Aﬁ  é\t\n "
        if not self._processor.normalize(probe).endswith(
            probe.replace(" ", _SPACE_MARK)
        ):
            raise ValueError(
                f"{path} rewrites text, so its boundaries cannot be proven stable"
            )
        self._pieces = frozenset(
            self._processor.id_to_piece(list(range(len(self._processor))))
        )
        self.reach = max(map(len, self._pieces))

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        encoded = self._processor.encode(
            texts.to_pylist(), return_type="numpy", num_threads=1
        )
        return [np.array([len(ids) for ids in encoded], np.int64)]

    def token_starts(self, text: str) -> np.ndarray:
        offsets = self._processor.encode(text, return_type="offset_mapping")["offsets"]
        return np.array([start for start, _ in offsets], np.int64)

    def is_stable(self, text: str, position: int) -> bool:
        """Check that no vocabulary piece spans ``position``, which must be at least ``reach``."""
        context = text[position - self.reach : position + self.reach].replace(
            " ", _SPACE_MARK
        )
        return self._pieces.isdisjoint(
            context[start:end]
            for start in range(self.reach - 1, 0, -1)
            for end in range(self.reach + 1, start + self.reach + 1)
        )


def count_tokens(
    docs: DataFrame, model_path: str, chunk_chars: int = 32_768, overlap_chars: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    Texts of up to ``chunk_chars`` characters are counted without a shuffle. Longer texts are
    chunked and distributed across the cluster, so encoder memory scales with the longest span
    without a stable boundary, not the longest text. Null and empty texts have no tokens. Rows are
    independent: null ids are preserved, and duplicate rows produce duplicate results.
    """
    model = SentencePieceModel(model_path)
    texts = docs.select(corpus.doc_id(), corpus.text())
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = length("text") > chunk_chars
    results = [map_texts(texts.filter(~is_long), model.count, "n_tokens long")]

    pending = texts.filter(is_long).withColumn("digest", xxhash64("text"))
    overlap = max(overlap_chars, 2 * model.reach)
    while True:
        chunks = _split_and_encode(
            pending, model, max(chunk_chars, 2 * overlap), overlap
        )
        doc_counts = checkpoint(_merge_chunk_counts(chunks))
        is_aligned = col("n_tokens").isNotNull()
        count_per_row = explode(array_repeat("n_tokens", col("copies").cast("int")))
        results.append(
            doc_counts.filter(is_aligned).select(
                "doc_id", "n_bytes", count_per_row.alias("n_tokens")
            )
        )
        failed = doc_counts.filter(~is_aligned).select("digest")
        if failed.isEmpty():
            return union_all(results)
        pending = checkpoint(
            pending.join(broadcast_if_small(failed), "digest", "left_semi")
        )
        overlap *= _WIDENING_FACTOR


def _split_and_encode(
    texts: DataFrame, model: SentencePieceModel, size: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the stable boundaries in its head and tail overlaps."""
    chunk_schema = "doc_id long, digest long, n_bytes long, seam long"
    boundaries_type = "array<struct<at: long, tokens_before: long>>"
    return (
        texts.select(*_DOCUMENT_KEY, "text")
        .mapInArrow(
            partial(_split_into_chunks, size, overlap), f"{chunk_schema}, text string"
        )
        .hint("rebalance", "digest", "seam")
        .mapInArrow(
            partial(_encode_chunks, model, size, overlap),
            f"{chunk_schema}, n_tokens long, head {boundaries_type}, tail {boundaries_type}",
        )
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each document's token count, or null if adjacent chunks share no stable boundary."""
    distinct_chunks = chunks.groupBy(*chunks.columns).agg(F.count("*").alias("copies"))
    tail = map_from_entries("tail")
    head = map_from_entries("next_head")
    splice_pos = array_min(array_intersect(map_keys(tail), map_keys(head)))
    # Count tokens up to the splice point, minus those the next chunk counts before that point.
    contribution = when(head.isNull(), col("n_tokens")).otherwise(
        tail[splice_pos] - head[splice_pos]
    )
    chunk_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("seam")
    return (
        distinct_chunks.withColumn("next_head", lead("head").over(chunk_window))
        .withColumn("share", contribution)
        .groupBy(*_DOCUMENT_KEY, "copies")
        .agg(when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"))
    )


def _split_into_chunks(
    size: int, overlap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = [
            (row_idx, seam, text[max(seam - overlap, 0) : seam + size + overlap])
            for row_idx, text in enumerate(batch["text"].to_pylist())
            for seam in range(0, len(text), size)
        ]
        row_indices, seams, texts = map(pa.array, zip(*chunks))
        documents = batch.drop_columns("text").take(row_indices)
        yield documents.append_column("seam", seams).append_column("text", texts)


def _encode_chunks(
    model: SentencePieceModel,
    size: int,
    overlap: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts, heads, tails = [], [], []
        for seam, text in zip(batch["seam"].to_pylist(), batch["text"].to_pylist()):
            chunk_offset = max(seam - overlap, 0)
            starts = model.token_starts(text)
            find_boundaries = partial(
                _stable_boundaries,
                model,
                text,
                chunk_offset,
                starts,
                overlap - model.reach,
            )
            counts.append(len(starts))
            heads.append(find_boundaries(seam) if seam else [])
            tails.append(find_boundaries(seam + size))
        yield (
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(counts))
            .append_column("head", pa.array(heads, _BOUNDARIES_TYPE))
            .append_column("tail", pa.array(tails, _BOUNDARIES_TYPE))
        )


def _stable_boundaries(
    model: SentencePieceModel,
    chunk: str,
    origin: int,
    starts: np.ndarray,
    radius: int,
    seam: int,
) -> list[tuple[int, int]]:
    """Return stable token starts near ``seam`` as (document offset, token index in chunk) pairs."""
    low, high = np.searchsorted(
        starts, [seam - radius - origin, seam + radius - origin]
    )
    positions, first_indices = np.unique(starts[low:high], return_index=True)
    return [
        (origin + position, token_idx)
        for position, token_idx in zip(
            positions.tolist(), (low + first_indices).tolist()
        )
        if model.is_stable(chunk, position)
    ]
