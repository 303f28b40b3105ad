"""Removing lines that recur across documents, with an index that takes batches.

The index is a log-structured merge tree of line hashes.  A run is a table
bucketed and sorted by hash, with the number of documents that hold the line and
the largest of their ids.  Each batch of documents merge-anti-joins the runs,
which drops the lines already known to be common and kept elsewhere, and adds
what is left as a run of its own; when a level has ``FANOUT`` runs they are
merged into one run of the next.  Runs are joined bucket by bucket, so a batch
shuffles only its own hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from topiclens.llm.arrow import texts_of, utf8
from topiclens.session import checkpoint_root, scratch_dir

#: Code points a line needs to be compared at all.
MIN_CHARS = 20
#: Documents that must hold a line before it is removed.
MIN_DOCS = 3
#: Batches that a whole table is fed to the index in.
BATCHES = 4
#: Runs of a level that are merged into one of the next.
FANOUT = 3

_CONTINUATION = bytes(range(0x80, 0xC0))


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The 128-bit hash that stands for a line, or None if the line is too short to compare.

    Lines are equal when they agree after ASCII white space at both ends is
    stripped and A-Z are lower-cased.
    """
    key = line.strip().lower()
    if len(key) < min_chars or len(key.translate(None, _CONTINUATION)) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class LineIndex:
    """How many documents hold each line, and the largest id among them."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS):
        self.spark = spark
        self.min_docs = min_docs
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = scratch_dir(spark, "line-runs")
        self.levels: dict[int, list[str]] = {}

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``key, id``, one row per document and distinct line.

        Batches may come in any order; with falling ids the runs already name
        the documents that keep the common lines, and least is added.
        """
        new = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
        for name in self._runs():
            run = self.spark.table(name).where(F.col("docs") >= self.min_docs)
            run = run.select(F.col("key").alias("known"), F.col("keeper").alias("last"))
            new = new.join(run, (F.col("key") == F.col("known"))
                           & (F.col("last") >= F.col("keeper")), "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            merged = self.levels[level]
            self._write(self._merge(merged), level + 1)
            self.levels[level] = []
            self._drop(merged)
            level += 1

    def common(self) -> DataFrame:
        """``key, keeper`` of the lines that enough documents hold."""
        return self._merge(self._runs()).where(F.col("docs") >= self.min_docs).drop("docs")

    def close(self) -> None:
        """Delete the runs."""
        self._drop(self._runs())
        self.levels = {}

    def _runs(self) -> list[str]:
        return [name for names in self.levels.values() for name in names]

    def _merge(self, names: list[str]) -> DataFrame:
        # Read as plain files: Spark takes a union of bucketed tables for bucketed even where it
        # scans them otherwise, and would then add up only part of a line's entries.
        schema = self.spark.table(names[0]).schema
        runs = self.spark.read.schema(schema).parquet(*(f"{self.folder}/{name}" for name in names))
        return runs.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def _write(self, entries: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (entries.repartition(self.buckets, "key").write.format("parquet")
         .bucketBy(self.buckets, "key").sortBy("key")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        self.levels.setdefault(level, []).append(name)

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")


def lines_of(docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """``key, id``: the distinct comparable lines of every row."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(texts_of(batch, 1)):
                own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                found += own
                rows += [row] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64()))],
                ["key", "id"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`"), utf8(text_col)).mapInArrow(
        keys, f"key binary, id {id_type}")


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      batches: int = BATCHES) -> DataFrame:
    """Every row without its common lines, with its ``n_lines`` before and ``n_dropped``.

    A line of at least ``min_chars`` code points that at least ``min_docs``
    documents hold stays only in the one with the largest id, each time it
    occurs there.  The other lines stay in order, joined by a line feed.  A null
    text counts as one empty line.  A row is a document; rows that share an id
    keep and lose lines together, and a null id is smaller than any other.  Ids are
    numbers or texts.  The
    other columns stay, but for any named ``n_lines`` or ``n_dropped`` before.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    lines = lines_of(docs, id_col, text_col, min_chars)
    if isinstance(docs.schema[id_col].dataType, NumericType):
        cuts = docs.where(F.col(f"`{id_col}`").isNotNull()).agg(
            F.percentile_approx(f"`{id_col}`", [k / batches for k in range(1, batches)])).first()[0]
        part = reduce(lambda total, cut: total + F.when(F.col("id") <= cut, 1).otherwise(0),
                      cuts or [], F.lit(0))
    else:
        part = F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")
    staged = scratch_dir(spark, "lines")
    lines.withColumn("part", part).write.partitionBy("part").parquet(staged)
    lines = spark.read.schema(f"{_ddl(lines)}, part int").parquet(staged)
    index = LineIndex(spark, min_docs)
    try:
        for number in range(batches):
            index.add(lines.where(F.col("part") == number).select("key", "id"))
        # Read back without its buckets, so that a line in very many documents can be joined in parts.
        found, path = index.common(), scratch_dir(spark, "common-lines")
        found.write.parquet(path)
    finally:
        index.close()
    losers = (lines.join(spark.read.schema(found.schema).parquet(path), "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
              .groupBy("id").agg(F.collect_set("key").alias("common")).checkpoint())

    columns = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    body = columns.index(text_col)

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, common in zip(texts_of(batch, body), batch.column(len(columns)).to_pylist()):
                all_lines = text.split(b"\n")
                kept = all_lines
                if common:
                    drop = set(common)
                    kept = [x for x in all_lines if line_key(x, min_chars) not in drop]
                texts.append(b"\n".join(kept))
                counts.append(len(all_lines))
                dropped.append(len(all_lines) - len(kept))
            made = batch.columns[:len(columns)]
            made[body] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*made, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                [*columns, "n_lines", "n_dropped"])

    rows = docs.select(*(utf8(c).alias(c) if c == text_col else F.col(f"`{c}`") for c in columns))
    losers = losers.select(F.col("id").alias("__line_owner"), F.col("common").alias("__common_lines"))
    joined = rows.join(losers, F.col(f"`{id_col}`").eqNullSafe(F.col("__line_owner")), "left")
    return (joined.drop("__line_owner")
            .mapInArrow(rewrite, f"{_ddl(docs.select(columns))}, n_lines long, n_dropped long"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
