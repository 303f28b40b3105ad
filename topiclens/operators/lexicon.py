"""Lexicon operators: the keyword index and matching words against it.

The lexicon is a table, so matching is a join rather than a driver-side map.
Matching is exact: case, punctuation, spaces and Unicode form all matter, and a
null word never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest number of rows, and of bytes as JSON text, that a table may have to be broadcast.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 1 << 27
#: Bits of the bitmap that stands for a lexicon too large to broadcast, as rows of 64: at most a million.
BITMAP_BITS = 1 << 26


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` is within both bounds; at most ``max_rows + 1`` of its rows are measured."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    count, measured = df.limit(max_rows + 1).agg(F.count("*"), size).first()
    return count <= max_rows and (measured or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The hint is only ever placed on a side of proven size; a larger side is left
    to a shuffle join.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One row per keyword entry: ``topic, keyword``, repeats within a list kept."""
    return lexicon.select("topic", F.explode("keywords").alias("keyword"))


def keyword_index(lexicon: DataFrame) -> DataFrame:
    """Invert ``topic -> keywords`` into ``word -> topics``.

    ``topics`` lists every topic whose list holds the keyword, once per listing,
    sorted ascending by code point.  Topics with empty lists contribute nothing.
    """
    return (lexicon_entries(lexicon)
            .groupBy(F.col("keyword").alias("word"))
            .agg(F.array_sort(F.collect_list("topic")).alias("topics")))


def topic_names(lexicon: DataFrame) -> DataFrame:
    """Distinct topic names, including topics without keywords: ``topic``."""
    return lexicon.select("topic").distinct()


def likely_keywords(words: DataFrame, index: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """All words that are keywords of ``index``, and the few others that share a hash with one.

    The keywords' hashes are marked in a bitmap of fixed size, which is broadcast
    however large the lexicon is.  With a keyword for every eight bits about one
    other word in eight is kept.
    """
    def place(word: Column) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(word), F.lit(bits))
        return F.shiftright(at, 6), F.pmod(at, F.lit(64)).cast("int")

    cell, bit = place(F.col("word"))
    bitmap = (index.select(cell.alias("cell"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
              .groupBy("cell").agg(F.bit_or("mark").alias("marks")))
    cell, bit = place(words["word"])
    return (words.join(F.broadcast(bitmap), (cell == bitmap["cell"]) & (F.getbit(bitmap["marks"], bit) == 1))
            .select(*[words[c] for c in words.columns]))


def tag_keywords(words: DataFrame, index: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Keep words equal to a keyword and attach its ``topics``; other words are dropped.

    The index is broadcast if it is small.  Otherwise words and index are
    shuffled, after :func:`likely_keywords` has dropped most of the other words.
    """
    if is_small(index, max_rows):
        return words.join(F.broadcast(index), "word")
    return likely_keywords(words, index).join(index, "word")


def topic_mentions(words: DataFrame, names: DataFrame) -> DataFrame:
    """Keep words equal to a topic name, renamed ``topic``."""
    kept = words.join(names.withColumnRenamed("topic", "word"), "word", "left_semi")
    return kept.select(*[F.col(c).alias("topic") if c == "word" else F.col(c) for c in words.columns])


def lexicon_coverage(lexicon: DataFrame, words: DataFrame) -> DataFrame:
    """Per topic, distinct keywords listed and distinct keywords seen among ``words``.

    ``words`` needs a ``word`` column.  Seen keywords are found with a semi join
    against the distinct keyword set, so the words are never deduplicated.
    """
    entries = lexicon_entries(lexicon).distinct()
    keywords = entries.select(F.col("keyword").alias("word")).distinct()
    seen = (words.select("word").join(broadcast_if_small(keywords), "word", "left_semi")
            .distinct().withColumn("seen", F.lit(True)))
    listed = entries.join(seen, entries["keyword"] == seen["word"], "left")
    per_topic = listed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("nbr_keywords"),
        F.count("seen").alias("nbr_keywords_seen"))
    return (topic_names(lexicon).join(per_topic, "topic", "left")
            .select("topic",
                    F.coalesce("nbr_keywords", F.lit(0)).cast("bigint").alias("nbr_keywords"),
                    F.coalesce("nbr_keywords_seen", F.lit(0)).cast("bigint").alias("nbr_keywords_seen")))
