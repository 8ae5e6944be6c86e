"""Byte-level BPE encoding, accelerated by a precompiled lexicon of frequent words, and decoding.

Spark counts the words in the corpus. The most frequent are encoded once and compiled into a
transducer, which each executor memory-maps. Other words are encoded on the fly with the same merge
rules, so the lexicon's size affects speed but never the token ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from pricetide.llm import corpus
from pricetide.llm.arrays import flat, interleave, list_array
from pricetide.llm.batches import SLICE_BYTES, split_batch, slice_batches
from pricetide.llm.byte_pairs import BytePairModel
from pricetide.llm.frequencies import most_frequent
from pricetide.llm.pretokenizer import split_words
from pricetide.llm.transducer import Transducer
from pricetide.llm.words import to_utf8_buffer
from pricetide.sources.files import FileSystemClient
from pricetide.sources.scratch import create_session_folder


def build_lexicon(
    docs: DataFrame,
    model: BytePairModel,
    max_words: int = 100_000,
    max_word_bytes: int = 48,
) -> str:
    """Compile a lexicon of the most frequent words seen at least twice, and return its path.

    The file remains in the shared folder for the lifetime of the application.
    """
    spark = docs.sparkSession
    counts = docs.select(corpus.text()).mapInArrow(
        partial(_count_words, list(model.specials)), "value binary, n long"
    )
    words = most_frequent(
        counts.filter(octet_length("value") <= max_word_bytes), 2, max_words
    )
    lexicon = Transducer.compile(
        dict(zip(words.to_pylist(), model.merge_all(words).to_pylist()))
    )
    # Executors look up distributed files by name only, so the name must be unique.
    path = f"{create_session_folder(spark, 'lexicon')}/{uuid.uuid4().hex}.lexicon"
    FileSystemClient(spark).write_bytes(path, lexicon.to_bytes())
    return path


def encode(
    docs: DataFrame, model: BytePairModel, lexicon_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and optionally the ``decoded`` text.

    No special tokens are added, but any that appear in the text are encoded as their ids. Null and
    empty texts produce no tokens, and nothing is truncated. Rows are processed independently, so
    null ids and duplicates are preserved. The lexicon may come from any corpus, but must have been
    built with the same model.
    """
    docs.sparkSession.sparkContext.addFile(lexicon_path)
    return docs.select(corpus.doc_id(), corpus.text()).mapInArrow(
        partial(_encode, model, lexicon_path.rpartition("/")[2], with_decoded),
        "doc_id long, ids array<int>" + (", decoded string" if with_decoded else ""),
    )


def decode(encoded: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    df = encoded.select(corpus.doc_id(), "ids")
    return df.mapInArrow(partial(_decode, model), "doc_id long, text string")


def _count_words(
    specials: list[bytes], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 4 * SLICE_BYTES):
        words, counts = split_words(batch["text"], specials)[0].value_counts().flatten()
        yield pa.record_batch({"value": words.cast(pa.binary()), "n": counts})


def _encode(
    model: BytePairModel,
    lexicon_name: str,
    with_decoded: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lexicon = Transducer.map_file(SparkFiles.get(lexicon_name))
    for batch in slice_batches(batches, 2 * SLICE_BYTES):
        words, word_offsets = split_words(batch["text"], model.specials)
        dict_array = words.dictionary_encode()
        ids, id_offsets = flat(
            _encode_words(dict_array.dictionary, lexicon, model).take(
                dict_array.indices
            )
        )
        columns = {
            "doc_id": batch["doc_id"],
            "ids": list_array(ids, id_offsets[word_offsets]),
        }
        if with_decoded:
            columns["decoded"] = model.decode(columns["ids"])
        yield pa.record_batch(columns)


def _encode_words(
    words: pa.Array, lexicon: Transducer, model: BytePairModel
) -> pa.Array:
    in_lexicon, ids, offsets = lexicon.look_up(*to_utf8_buffer(words))
    lexicon_ids = list_array(ids.astype(np.int32), offsets).filter(in_lexicon)
    return interleave(
        in_lexicon, lexicon_ids, model.merge_all(words.filter(~in_lexicon))
    )


def _decode(
    model: BytePairModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(
            batch, batch["ids"].value_lengths().fill_null(0).to_numpy()
        ):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
            )
