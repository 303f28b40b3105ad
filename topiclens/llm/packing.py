"""Packing documents into training sequences along a space-filling curve.

Each document's token counts are hashed into a vector of a few dimensions, whose
position on a Hilbert curve is the document's place: neighbours on the curve use
similar words.  Whole blocks of a long document are sequences of their own.
The rest of every document is range-partitioned and sorted by place, and laid
end to end into sequences in that order, so that only the last sequence of a
partition is padded and a sequence holds related documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 1024
#: Token that ends every document.
END_TOKEN = 0
#: Dimensions of a document's vector, and bits of each on the curve.
DIMENSIONS, CURVE_BITS = 4, 10
#: Low bits of a place, taken from a hash of the document, which tell equal vectors apart.
SPREAD_BITS = 20
#: Documents sampled for each partition to find where partitions begin on the curve.
SAMPLE_PER_PARTITION = 20

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


#: A run of white space that is too long for tiktoken.
LONG_SPACE, LONG_SPACE_CHARS = re.compile(r"\s{200000}"), 200_000


class ByteTokenizer:
    """A byte-level BPE tokenizer from a file of the tokenizers library.

    tiktoken encodes several times as fast with the same result, but gives up on
    very long runs of white space, which are left to the tokenizers library.
    Special tokens that stand in a text are recognised.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        special = {token.content: number for number, token in self.exact.get_added_tokens_decoder().items()}
        # The file writes each byte as a character: itself if that is visible, else one from 256 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [byte for byte in range(256) if byte not in visible]
        byte_of = {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
        ranks = {bytes(map(byte_of.__getitem__, token)): number
                 for token, number in self.exact.get_vocab().items() if token not in special}
        self.quick = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.id_type = np.uint16 if self.quick.n_vocab <= 1 << 16 else np.uint32

    def ids(self, text: str) -> list[int]:
        if len(text) >= LONG_SPACE_CHARS and LONG_SPACE.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.quick.encode(text, allowed_special="all")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of cell coordinates below ``2**bits``."""
    x = [column.astype(np.uint64) for column in cells.T]
    zero = np.uint64(0)
    for level in range(bits - 1, 0, -1):
        q, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, zero, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(high, low, swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), zero)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            place = (place << np.uint64(1)) | (((column ^ turn) >> np.uint64(level)) & np.uint64(1))
    return place


def token_ids(ids: np.ndarray) -> list[int]:
    """A piece as the list of its tokens."""
    return ids.tolist()


def token_checksum(ids: np.ndarray) -> int:
    """CRC-32 of a piece's tokens as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         content: Callable[[np.ndarray], Any] = token_ids, content_type: str = "array<int>",
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's tokens, cut into pieces that lie in sequences.

    Returns one row per piece: ``id_col``, ``start`` (the document's tokens
    before it), ``length``, ``content``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in the sequence).  ``content`` is what the function of
    that name makes of the piece's tokens, the tokens themselves by default; a
    function that returns less keeps the tokens of whole blocks out of the
    shuffle.  A null text counts as empty, and an empty one has its end token only.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{id_col}`")).alias("salt"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))

    share = min(1.0, partitions * SAMPLE_PER_PARTITION / max(1, docs.count()))
    sampled = texts.sample(share, seed=1).mapInArrow(
        lambda batches: (_places_only(batch, tokenizer_path) for batch in batches), "place long, tokens long")
    places = np.array(sorted(map(tuple, sampled.collect())), np.int64).reshape(-1, 2)
    # Every partition gets about as many tokens; long documents lie close together on the curve.
    before = np.cumsum(places[:, 1]) * partitions
    shares = np.arange(1, partitions) * (before[-1] // partitions) if len(places) else []
    cuts = places[np.searchsorted(before, shares).astype(int), 0]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _encode(batch, tokenizer_path)
            place = _place(tokens, batch.column(1))
            whole = [len(ids) // sequence_tokens * sequence_tokens for ids in tokens]
            blocks = [[content(ids[at:at + sequence_tokens]) for at in range(0, end, sequence_tokens)]
                      for ids, end in zip(tokens, whole)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.searchsorted(cuts, place, "right").astype(np.int32)),
                 pa.array(place), pa.array(blocks, block_type),
                 pa.array([ids[end:].tobytes() for ids, end in zip(tokens, whole)], pa.binary())],
                ["id", "part", "place", "blocks", "rest"])

    def lay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sequence, filled = None, 0, 0
        for batch in batches:
            pieces = []
            columns = [batch.column(k).to_pylist() for k in (1, 3, 4)]
            for row, (own_part, blocks, rest) in enumerate(zip(*columns)):
                if own_part != part:
                    part, filled = own_part, 0
                    # Sequence numbers of a partition never reach those of the next.
                    sequence, last = part << 40, part << 40
                ids = np.frombuffer(rest, load_tokenizer(tokenizer_path).id_type)
                total = len(blocks) * sequence_tokens + len(ids)
                for k, block in enumerate(blocks):
                    last += 1
                    pieces.append((row, k * sequence_tokens, sequence_tokens, block, total, last, 0))
                at = 0
                while at < len(ids):
                    if filled == 0:
                        last += 1
                        sequence = last
                    take = min(sequence_tokens - filled, len(ids) - at)
                    pieces.append((row, len(blocks) * sequence_tokens + at, take,
                                   content(ids[at:at + take]), total, sequence, filled))
                    at += take
                    filled = (filled + take) % sequence_tokens
            row, start, length, made, total, sequences, offset = zip(*pieces)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length)),
                 pa.array(made, block_type.value_type),
                 *(pa.array(x, pa.int64()) for x in (total, sequences, offset))],
                [id_col, "start", "length", "content", "doc_tokens", "sequence_id", "offset"])

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import DataType
    block_type = to_arrow_type(DataType.fromDDL(f"array<{content_type}>"))
    placed = texts.mapInArrow(
        encode, f"id {id_type}, part int, place long, blocks array<{content_type}>, rest binary")
    return (placed.repartitionById(partitions, "part").sortWithinPartitions("part", "place", "id")
            .mapInArrow(lay, f"`{id_col}` {id_type}, start long, length long, content {content_type}, "
                             "doc_tokens long, sequence_id long, offset long"))


def _encode(batch: pa.RecordBatch, tokenizer_path: str) -> list[np.ndarray]:
    tokenizer = load_tokenizer(tokenizer_path)
    return [np.array(tokenizer.ids(text) + [END_TOKEN], tokenizer.id_type) for text in batch.column(2).to_pylist()]


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """A random direction for each hash value of a token."""
    return np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)


def _place(tokens: list[np.ndarray], salt: pa.Array) -> np.ndarray:
    """Places on the curve, with bits of the document's hash below them."""
    vectors = np.array([_directions()[ids & 0xFFFF].sum(axis=0) for ids in tokens])
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = ((vectors / np.maximum(norms, 1e-9) + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.uint64)
    spread = salt.to_numpy().astype(np.uint64) >> np.uint64(64 - SPREAD_BITS)
    return ((hilbert_index(cells, CURVE_BITS) << np.uint64(SPREAD_BITS)) | spread).astype(np.int64)


def _places_only(batch: pa.RecordBatch, tokenizer_path: str) -> pa.RecordBatch:
    tokens = _encode(batch, tokenizer_path)
    place = _place(tokens, batch.column(1)) if tokens else []
    return pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(map(len, tokens), pa.int64())],
                                      ["place", "tokens"])
