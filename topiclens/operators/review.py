"""Checks that people make on words and hits: what was published, what was missed, what was tagged wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclens.functions.text import split_on_space, strip_punctuation_word
from topiclens.operators import analytics as A
from topiclens.operators.lexicon import broadcast_if_small, tag_keywords
from topiclens.operators.records import distinct_records
from topiclens.operators.words import file_lines, visible_files
from topiclens.session import checkpoint_root

#: Words shown on each side of a hit.
CONTEXT_WORDS = 5


def audit_published_words(words: DataFrame, published: DataFrame) -> DataFrame:
    """Sources whose words were not all published exactly once: ``source, nbr_missing, nbr_surplus``.

    Both inputs have ``source, word``, one row per occurrence and per message.
    Each word of a source is compared by itself, so one word's surplus never makes
    up for another's lack; files that share a name are one source.
    """
    counted = (words.select("source", "word", F.lit(1).alias("n"))
               .unionByName(published.select("source", "word", F.lit(-1).alias("n")))
               .groupBy("source", "word").agg(F.sum("n").alias("lacking")).where("lacking != 0"))
    total = lambda n, name: F.sum(F.greatest(n, F.lit(0))).cast("bigint").alias(name)
    return counted.groupBy("source").agg(total(F.col("lacking"), "nbr_missing"), total(-F.col("lacking"), "nbr_surplus"))


def missed_spellings(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Words that would be keywords but for case, punctuation or white space around them.

    ``records`` has ``partition_id, msg_offset, word``, copies included, and
    ``keywords`` a column ``keyword``.  Returns ``keyword, written, nbr_records``
    for every keyword that a word equals once both are lower-cased and stripped of
    punctuation, unless the word is a keyword as it stands.
    """
    clean = lambda text: strip_punctuation_word(F.lower(text))
    listed = keywords.where(F.col("keyword").isNotNull()).distinct()
    forms = listed.withColumn("form", clean(F.col("keyword"))).where("form != ''")
    exact = listed.select(F.col("keyword").alias("word"))
    missed = (records.select("partition_id", "msg_offset", "word", clean(F.col("word")).alias("form"))
              .join(broadcast_if_small(forms.select("form").distinct()), "form", "left_semi")
              .join(broadcast_if_small(exact), "word", "left_anti"))
    counts = distinct_records(missed).groupBy("form", F.col("word").alias("written")).agg(
        F.count(F.lit(1)).alias("nbr_records"))
    return counts.join(forms, "form").select("keyword", "written", "nbr_records")


def false_positives_in_context(files: DataFrame, index: DataFrame, threshold: float = A.DEFAULT_THRESHOLD) -> DataFrame:
    """Every false positive of the landed files where it stands, with the words around it.

    One row per hit and topic that its source belongs to but that does not list
    the word: ``file_id, line_no, word_no, source, word, topic, context``.  Lines
    and words count from 1; blank lines count, empty pieces between spaces don't.
    """
    checkpoint_root(files.sparkSession)
    lines = file_lines(visible_files(files), keep=("file_id", "source"))
    words = lines.select("file_id", "source", "line_no",
                         F.filter(split_on_space(F.col("value")), lambda w: w != "").alias("words"))
    first = F.greatest(F.col("pos") - CONTEXT_WORDS, F.lit(0))
    # Sliced before the join, so that a shuffle would carry the words around each word and never the whole line.
    placed = (words.select("*", F.posexplode("words").alias("pos", "word"))
              .select("file_id", "source", "line_no", (F.col("pos") + 1).alias("word_no"), "word",
                      F.slice("words", first + 1, F.col("pos") - first + 1 + CONTEXT_WORDS).alias("near")))
    hits = tag_keywords(placed, index).checkpoint()
    return (hits.join(A.membership_from_hits(hits, threshold), "source")
            .where(~F.array_contains("topics", F.col("topic")))
            .select("file_id", "line_no", "word_no", "source", "word", "topic", F.array_join("near", " ").alias("context")))
