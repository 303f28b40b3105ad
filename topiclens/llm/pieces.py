"""Encoding texts into SentencePiece ids, and decoding them.

No piece of the model reaches over the start of a run of spaces, so a text can be
cut there and its chunks encoded one by one.  Chunks repeat a lot: those of a
few megabytes of text are collected in a table of distinct chunks, each of which is
encoded once, and the ids return to the places where their chunk stood.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.llm.arrow import map_batches

#: What SentencePiece writes for a space, also for the one it puts before every text.
MARKER = "▁"
#: Bytes of text, or of ids, that a task works on at once.
PART_BYTES = 4 << 20


@lru_cache(maxsize=2)
def load_model(model_path: str) -> sentencepiece.SentencePieceProcessor:
    """A SentencePiece model whose texts can be cut before runs of spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    if any(crossing.search(model.id_to_piece(k)) for k in range(model.get_piece_size())):
        raise ValueError(f"{model_path} has pieces that reach from one word into the next")
    if model.normalize(" a  b ") != f"{MARKER * 2}a{MARKER * 2}b{MARKER}":
        raise ValueError(f"{model_path} changes the white space of texts")
    return model


def cut_chunks(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The chunks of all texts, and where those of each text begin and end.

    A chunk is a run of spaces with the other characters up to the next one.
    Nothing is copied: the chunks are new offsets into the same bytes.
    """
    if not len(texts):
        return texts, np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    space = np.frombuffer(data or b"", np.uint8, ends[-1] - ends[0], ends[0] if data else 0) == ord(" ")
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[ends[:-1][np.diff(ends) > 0] - ends[0]] = True
    starts = np.append(np.flatnonzero(first) + ends[0], ends[-1]).astype(np.int32)
    chunks = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return chunks, np.searchsorted(starts[:-1], ends)


def encode_texts(texts: pa.BinaryArray, model: sentencepiece.SentencePieceProcessor) -> pa.ListArray:
    """The ids of each text; every text but an empty one begins with a space of its own."""
    chunks, bounds = cut_chunks(texts)
    table = chunks.dictionary_encode()
    distinct = [chunk.decode() for chunk in table.dictionary.to_pylist()]
    # The model puts a space before what it encodes, in place of the chunk's first one.
    ids = model.encode([chunk[1:] for chunk in distinct], num_threads=1)
    if " " in distinct:  # It puts none before an empty text.
        ids[distinct.index(" ")] = [model.piece_to_id(MARKER)]
    placed = pa.array(ids, pa.list_(pa.int32())).take(table.indices)
    return pa.ListArray.from_arrays(placed.offsets.take(pa.array(bounds)), placed.values)


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids`` of every row, as the SentencePiece library encodes its whole text.

    There are no ids for the beginning and the end of a text, and none at all for
    a null or empty one.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), encode_texts(batch.column(1), load_model(model_path))],
                                          [id_col, "ids"])

    text = F.col(f"`{text_col}`")
    spaced = F.when(text != "", F.concat(F.lit(" "), F.replace(text, F.lit(MARKER), F.lit(" ")))).otherwise("")
    return map_batches(docs.select(F.col(f"`{id_col}`"), spaced.cast("binary")), each,
                       f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>", PART_BYTES)


def decode(encoded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids in ``text_col``; null ids have an empty text."""
    columns = [name for name in encoded.columns if name != text_col]
    kinds = ", ".join(f"`{name}` {encoded.schema[name].dataType.simpleString()}" for name in columns)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = load_model(model_path)
        lists = batch.column(columns.index(ids_col)).fill_null([])
        # A part of a batch has its own offsets, into the values of the whole batch.
        bounds, ids = lists.offsets.to_pylist(), lists.values.to_numpy(zero_copy_only=False)
        texts = [model.decode(ids[start:end].tolist()) for start, end in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, text_col])

    return map_batches(encoded.select(*(F.col(f"`{name}`") for name in columns)), each,
                       f"{kinds}, `{text_col}` string", PART_BYTES)
