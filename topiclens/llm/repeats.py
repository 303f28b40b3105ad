"""Removing text that repeats text of earlier documents, byte by byte.

A byte goes when a string of ``MIN_BYTES`` bytes around it also starts in a
document with a smaller id.  Comparing all such strings would shuffle many times
the text, so they are grouped by anchor: the ``GRAM``-byte string with the
smallest hash inside each.  Equal strings have equal anchors, and the strings of
one anchor overlap in a short context.  Contexts that occur in an earlier
document are repeats as a whole.  Single strings are compared only where
contexts agree in the anchor and the ``GRAM`` bytes on one side of it, which is
mostly at the ends of repeated passages, and only those that hold these bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.arrow import texts_of, utf8
from topiclens.llm.storage import SavedTable

#: Bytes of the shortest repeat, and of the grams that anchor it.  Of the bytes
#: beyond the anchor, at least ``GRAM`` must lie on one side.
MIN_BYTES, GRAM = 50, 16
#: A span is one number: its first byte times SPAN plus its length in strings.
SPAN = 64
#: Bits of a span's number, and of the hash of the bytes on each side of an anchor.  What is known of a
#: context is shuffled as one number: the span, whether it is known to repeat, and the sides.
SPAN_BITS, SIDE_BITS = 37, 12
#: In place of the bytes beside an anchor, where a string holds the anchor twice; no sides are larger.
SEVERAL = (1 << 2 * SIDE_BITS) - 1
#: The span of a shuffled number, and the bit that says that it is known to repeat.
SPAN_MASK, KNOWN = (1 << SPAN_BITS) - 1, 1 << SPAN_BITS

_FACTOR = 0x9E3779B97F4A7C15
_LOW = np.uint64(SPAN - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose high bits depend on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash factor and of its inverse."""
    factors = np.full((2, size), _FACTOR, np.uint64)
    factors[1] = pow(_FACTOR, -1, 1 << 64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


class Hashes:
    """Hashes of any strings of one text; equal strings have equal hashes."""

    def __init__(self, text: bytes):
        self.up, down = _powers(1 << len(text).bit_length())
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_CODES[np.frombuffer(text, np.uint8)] * down[:len(text)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position."""
        n = max(len(self.sums) - length, 0)
        return _mixed((self.sums[length:] - self.sums[:n]) * self.up[:n])

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The hash of each listed string."""
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.up[starts])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, context, span, sides`` of each run of strings that share an anchor.

    ``sides`` joins ``SIDE_BITS`` bits for the ``GRAM`` bytes before the anchor and
    as many for those after it, each 0 where the context ends earlier.
    """
    width = MIN_BYTES - GRAM + 1
    if len(text) < MIN_BYTES:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = Hashes(text)
    grams = hashes.every(GRAM)
    # The low bits tell where the anchor lies, counted upwards and downwards: the
    # two differ if a string holds its anchor twice.
    place = np.arange(len(grams), dtype=np.uint64) & _LOW
    least, other = _least(grams & ~_LOW | place, width), _least(grams & ~_LOW | (place ^ _LOW), width)
    anchor = least >> np.uint64(6)
    new = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    several = (least ^ other) != _LOW
    several[1:] |= (least[1:] != least[:-1]) & ~new[1:]
    starts = np.flatnonzero(new)
    several = np.logical_or.reduceat(several, starts)
    # A run is cut where its span would not fit.
    lengths = np.diff(np.append(starts, len(least)))
    pieces = -(-lengths // (SPAN - 1))
    order = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (SPAN - 1)
    firsts = np.repeat(starts, pieces) + order
    own = np.minimum(np.repeat(lengths, pieces) - order, SPAN - 1)
    ends = firsts + own + MIN_BYTES - 1
    at = firsts + (((least[firsts] & _LOW).astype(np.int64) - firsts) & (SPAN - 1))
    # Even numbers, so that two sides are never SEVERAL.
    part = np.maximum((grams >> np.uint64(64 - SIDE_BITS)).astype(np.int64) & ~1, 2)
    before = np.where(at - GRAM >= firsts, part[np.maximum(at - GRAM, 0)], 0)
    after = np.where(at + 2 * GRAM <= ends, part[np.minimum(at + GRAM, len(part) - 1)], 0)
    sides = np.where(np.repeat(several, pieces), SEVERAL, before << SIDE_BITS | after)
    return anchor[firsts], hashes.of(firsts, ends - firsts), firsts * SPAN + own, sides


def _first_of_batch(doc: np.ndarray, span: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have equal keys in a smaller document of the batch, and the first key for all rows.

    Only the smallest document has to meet other batches.  The others are known
    to be repeats; they get keys of their own, so that a passage that many
    documents share does not pile up under one key.
    """
    order = np.lexsort((doc, *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    known = np.zeros(len(order), bool)
    if len(order):
        known[order] = doc[order] > doc[order[np.flatnonzero(new)[np.cumsum(new) - 1]]]
    own = _mixed((doc * SPAN + span).astype(np.uint64) * np.uint64(_FACTOR))
    return known, np.where(known, keys[0] ^ own, keys[0]).view(np.int64)


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``anchor, context, id, tag, info`` for every anchor of every text."""
    for batch in batches:
        found = [(*anchors(b""), *np.zeros((2, 0), np.int64))]
        for doc, text, tag in zip(batch.column(0).to_pylist(), texts_of(batch, 1), batch.column(2).to_pylist()):
            anchor, context, span, sides = anchors(text)
            found.append((anchor, context, span, sides, *np.full((2, len(span)), [[doc], [tag]], np.int64)))
        anchor, context, span, sides, doc, tag = map(np.concatenate, zip(*found))
        known, anchor = _first_of_batch(doc, span, anchor, context)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor, context.view(np.int64), doc, tag,
                                   span | known * KNOWN | sides << (SPAN_BITS + 1))],
            ["anchor", "context", "id", "tag", "info"])


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``string, id, tag, info``: the single strings of each text that may repeat, by its contexts ``before, after``."""
    for batch in batches:
        found = [(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))]
        for doc, text, tag, before, after in zip(batch.column(0).to_pylist(), texts_of(batch, 1),
                                                 batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
            hashes = Hashes(text)
            at = _starts(hashes, before.values.to_numpy(), after.values.to_numpy())
            found.append((hashes.of(at, np.int64(MIN_BYTES)), at * SPAN + 1,
                          *np.full((2, len(at)), [[doc], [tag]], np.int64)))
        string, span, doc, tag = map(np.concatenate, zip(*found))
        known, string = _first_of_batch(doc, span, string)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (string, doc, tag, span | known * KNOWN)],
                                         ["string", "id", "tag", "info"])


def _starts(hashes: Hashes, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Where the strings start that hold the ``GRAM`` bytes before, or after, the anchor of a listed context.

    A context on both lists gives all its strings, since each holds one or the other.
    """
    spans, n = np.concatenate((before, after)), len(before)
    firsts, grams = spans // SPAN, hashes.every(GRAM)
    ends = firsts + spans % SPAN
    anchor = firsts + grams[firsts[:, None] + np.arange(MIN_BYTES - GRAM + 1)].argmin(axis=1)
    ends[:n] = np.maximum(np.minimum(anchor[:n] - GRAM + 1, ends[:n]), firsts[:n])
    firsts[n:] = np.minimum(np.maximum(anchor[n:] + 2 * GRAM - MIN_BYTES, firsts[n:]), ends[n:])
    listed = np.zeros(len(grams), bool)
    listed[_positions(firsts * SPAN + ends - firsts)] = True
    return np.flatnonzero(listed)


def _positions(spans: np.ndarray) -> np.ndarray:
    """Where the strings of the spans start."""
    sizes = spans % SPAN
    return np.repeat(spans // SPAN - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's remaining bytes, with its size and what was removed."""
    for batch in batches:
        rows = []
        for text, spans in zip(texts_of(batch, 1), batch.column(3).to_pylist()):
            if not spans:
                rows.append((text, len(text), 0, 0))
                continue
            spans = np.array(spans, np.int64)
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, spans // SPAN, 1)
            np.subtract.at(edges, spans // SPAN + spans % SPAN + MIN_BYTES - 1, 1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((kept, len(text), int(gone.sum()), runs))
        kept, size, removed, runs = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, removed, runs))],
            ["id", "kept", "n_bytes", "n_removed", "n_spans"])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, kept, n_bytes, n_removed, n_spans`` of every row.

    ``kept`` is the UTF-8 text without the bytes that lie in a string of
    ``MIN_BYTES`` bytes that also starts in a document with a smaller id; it may
    break a character.  Repeats are judged on the texts as given and never cross
    documents.  Ids are whole numbers; rows that share one take nothing from each
    other, and a row without one is returned whole and compared with nothing.  A
    null text counts as empty.  Strings are compared by 64-bit hashes.
    """
    texts = _tagged(docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), utf8(text_col).alias("body")))
    contexts = texts.where("id is not null").mapInArrow(
        _contexts, "anchor long, context long, id long, tag long, info long")
    marks = SavedTable(_marked(contexts.repartition("anchor")), "repeats")
    close = SavedTable(marks.rows.where("not repeat").groupBy("id", "tag").agg(
        *(F.collect_set(F.when(F.col(side), F.col("span"))).alias(side) for side in ("before", "after"))), "close-contexts")
    strings = texts.join(close.rows, ["id", "tag"]).select("id", "body", "tag", "before", "after").mapInArrow(
        _strings, "string long, id long, tag long, info long")
    repeated = SavedTable(strings.withColumn("first", F.min("id").over(Window.partitionBy("string")))
                          .where(_known() | (F.col("id") > F.col("first"))).select("id", "tag", _span()),
                          "repeated-strings")
    close.remove()
    spans = SavedTable(marks.rows.where("repeat").select("id", "tag", "span").unionByName(repeated.rows)
                       .groupBy("id", "tag").agg(F.collect_list("span").alias("spans")), "repeats")
    marks.remove()
    repeated.remove()
    cut = texts.join(spans.rows, ["id", "tag"], "left").select("id", "body", "tag", "spans").mapInArrow(
        _cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return cut.withColumnRenamed("id", id_col)


def _tagged(texts: DataFrame) -> DataFrame:
    """``id, body, tag``: the tag tells texts that share an id apart, and is 0 for all others."""
    # Saved, so that Spark knows its size, which is mostly nothing, and need not shuffle the texts.
    shared = SavedTable(texts.where("id is not null").groupBy("id").agg(F.count("*").alias("texts"))
                        .where("texts > 1").select("id", F.lit(True).alias("shared")), "shared-ids").rows
    return texts.join(shared, "id", "left").select(
        "id", "body", F.when(F.col("shared"), F.xxhash64("body")).otherwise(0).alias("tag"))


def _span() -> Column:
    return F.col("info").bitwiseAND(SPAN_MASK).alias("span")


def _known() -> Column:
    return F.col("info").bitwiseAND(KNOWN) != 0


def _marked(contexts: DataFrame) -> DataFrame:
    """``id, tag, span, repeat, before, after`` of the contexts that repeat as a whole or may hold strings that do.

    The latter agree with a context of another document in the anchor and in the
    bytes ``before`` or ``after`` it, and come twice if they do in both.  All
    comparisons stay within an anchor, by which ``contexts`` is partitioned, so none
    of them shuffles again.
    """
    ordered = Window.partitionBy("anchor").orderBy("context")
    equal = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    every = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The sides are the highest bits of info, which is taken apart once it is sorted.
    sides, most = (F.shiftright(info, SPAN_BITS + 1) for info in ("info", "most"))
    judged = (contexts.select("*", F.min("id").over(equal).alias("first"), F.max("info").over(every).alias("most"),
                              (F.min("context").over(every) < F.max("context").over(every)).alias("differ"))
              .select("anchor", "id", "tag", _span(), (_known() | (F.col("id") > F.col("first"))).alias("repeat"),
                      F.when(most == SEVERAL, SEVERAL).otherwise(sides).alias("sides"), "differ")
              .where("repeat or differ"))

    # Side 0 stands for contexts that repeat as a whole.
    before, after = F.shiftright("sides", SIDE_BITS), F.col("sides").bitwiseAND((1 << SIDE_BITS) - 1)
    keys = (F.when(F.col("repeat"), F.array(F.lit(0).cast("long"))).when(F.col("sides") == SEVERAL, F.array("sides"))
            .otherwise(F.array_compact(F.array(F.when(before != 0, before), F.when(after != 0, -after)))))
    side = F.col("side")
    return (judged.select("anchor", "id", "tag", "span", F.explode(keys).alias("side"))
            .select("id", "tag", "span", "side", _shared("anchor", "side").alias("shared")).where((side == 0) | F.col("shared"))
            .select("id", "tag", "span", (side == 0).alias("repeat"), (side > 0).alias("before"),
                    ((side < 0) | (side == SEVERAL)).alias("after")))


def _shared(*keys: str) -> Column:
    """Whether several documents have the keys of a row."""
    alike = Window.partitionBy(*keys)
    return F.min("id").over(alike) < F.max("id").over(alike)
