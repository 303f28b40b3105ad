"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit ``i`` is set when more than half of the text's
shingle hashes have it.  Two fingerprints link when they differ in at most two
bits.  There is a table of fingerprints for each half, by its 32 bits.  Of two
linked fingerprints either the lower halves are equal, or the upper ones differ in
at most one bit, so each fingerprint is looked up under its own halves and under
its upper half with each single set bit cleared; the other one of the pair finds
those that have a bit more.  The whole distance is checked for what is found.

Fingerprints that share a half are few, unless near copies of one text are very
many.  Table entries of more than ``ENTRY_LIMIT`` fingerprints are not compared
pair by pair: all that look there are linked through values one bit away from two
of them, of which none can have more than 65.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclens.llm.arrow import map_batches, texts_of, utf8
from topiclens.llm.components import connected_components
from topiclens.llm.storage import SavedTable
from topiclens.session import checkpoint_root, scratch_dir

#: Words in a shingle, unless stated otherwise.
SHINGLE_WORDS = 5
HASH_SEED = 42
BITS = 64
#: Fingerprints in a table entry that are compared one by one.
ENTRY_LIMIT = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: A-Z lower-cased, words joined by single spaces in shingles.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[:last + 1].tolist(), ends[len(words) - last - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col, fingerprint``: the SimHash of every row, as a signed 64-bit number."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(text, shingle_words) for text in texts_of(batch, 1)],
                          np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)],
                                          [id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(f"`{id_col}`"), utf8(text_col)), each,
                       f"`{id_col}` {id_type}, fingerprint long")


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """``a, b``: enough links within two bits to connect all that are that close.

    ``prints`` has a column ``fingerprint``.
    """
    prints = prints.select("fingerprint").distinct()
    upper = F.shiftrightunsigned("fingerprint", BITS // 2)
    # Entries of the lower halves' table have a bit of their own.
    lower = F.col("fingerprint").bitwiseAND((1 << BITS // 2) - 1).bitwiseOR(F.lit(1 << BITS // 2))
    cleared = [F.when(upper.bitwiseAND(1 << bit) != 0, upper.bitwiseXOR(F.lit(1 << bit))) for bit in range(BITS // 2)]
    filed = prints.select("fingerprint", F.explode(F.array(upper, lower)).alias("entry"))
    looked_up = prints.select("fingerprint", F.explode(F.array(upper, lower, *cleared)).alias("entry")).where("entry is not null")
    crowded = SavedTable(filed.groupBy("entry").agg(F.count("*").alias("n")).where(F.col("n") > ENTRY_LIMIT)
                         .select("entry"), "crowded-entries").rows

    a, b = F.col("fingerprint"), F.col("other")
    table = filed.join(crowded, "entry", "left_anti").withColumnRenamed("fingerprint", "other")
    found = (looked_up.join(table, "entry").where((a != b) & (F.bit_count(a.bitwiseXOR(b)) <= 2))
             .select(a.alias("a"), b.alias("b")))
    rest = looked_up.join(crowded, "entry", "left_semi").select("fingerprint").distinct()
    return found.unionByName(_linked_by_neighbours(rest)).distinct()


def _linked_by_neighbours(prints: DataFrame) -> DataFrame:
    """The same for distinct fingerprints of which very many may share a half.

    Two differ in at most two bits exactly when some value lies within one bit of
    both.  Those around a value are each linked to the smallest of them.
    """
    balls = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(1 << bit if bit < BITS - 1 else -1 << bit))
                                            for bit in range(BITS)))
    filed = prints.select("fingerprint", F.explode(balls).alias("entry"))
    least = F.min("fingerprint").over(Window.partitionBy("entry"))
    return filed.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row's near-duplicate group: ``id_col, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over links of at most two
    bits; a null id is reported with its group but never names one, unless the
    group has no other.  Null, empty and blank texts have fingerprint zero and
    link like any other text.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    groups = connected_components(linked_fingerprints(prints))
    placed = (prints.join(groups, prints.fingerprint == groups.node, "left")
              .select(F.col(f"`{id_col}`"), "fingerprint",
                      F.coalesce("component", "fingerprint").alias("root")))
    smallest = placed.groupBy("root").agg(F.min(f"`{id_col}`").alias("component_id"))
    return placed.join(smallest, "root").select(f"`{id_col}`", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: one with the smallest id.

    A null id comes after all others, and of rows that share an id one stays.
    """
    path = scratch_dir(docs.sparkSession, "numbered-documents")
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(path)
    numbered = docs.sparkSession.read.schema(numbered.schema).parquet(path)
    own_id = F.col("doc")[id_col]
    keys = numbered.select(F.struct(own_id.isNull().alias("missing"), own_id.alias("id"), "row").alias("key"),
                           F.col("doc")[text_col].alias("text"))
    groups = near_duplicates(keys, "key", "text", shingle_words)
    kept = groups.where("key.row = component_id.row").select("key.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")
