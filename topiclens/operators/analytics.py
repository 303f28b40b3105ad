"""Keyword and topic analytics over keyword hits ``(source, word, topics)``.

Definitions, for a non-null source ``s``:

* ``n(s)``   distinct non-null words among all rows of ``s``
* ``k(s,t)`` distinct non-null words of ``s`` in rows whose topics contain ``t``
* ``s`` belongs to ``t`` when ``k(s,t) / n(s)`` is strictly above a threshold
  (0.6 by default), so a source may belong to several topics or to none
* ``N``      distinct source values among all rows, a null source counting as one
* ``b(t)``   member sources of ``t``
* ``g(w)``   distinct non-null sources having a row with word ``w``
* ``p(t,w)`` member sources of ``t`` having a row with word ``w``

Plan shape.  Counts work on one row per distinct source and word, made by
:func:`summarize` with a map-side partial aggregation, so a source holding a
third of all rows sends at most one row per distinct word from each map task.
Reports on single hits join them to the membership table, which is far smaller;
adaptive execution broadcasts it when it is measured small and splits a hot
source otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default membership threshold: the share of a source's keywords a topic must exceed.
DEFAULT_THRESHOLD = 0.6




# ---------------------------------------------------------------------------
# Reduced forms of the hits
# ---------------------------------------------------------------------------

def source_words(hits: DataFrame) -> DataFrame:
    """Hits narrowed to ``(source, word)``, every row kept, repeats included."""
    return hits.select("source", "word")


def hit_groups(hits: DataFrame) -> DataFrame:
    """Identical hit rows folded together: ``(source, word, topics, nbr_rows)``.

    Nulls form their own groups and
    ``topics`` is kept exactly as stored (element order and repeats).
    """
    return hits.groupBy("source", "word", "topics").agg(F.count(F.lit(1)).alias("nbr_rows"))


def summarize(hits: DataFrame) -> DataFrame:
    """One row per distinct ``(source, word)``, nulls included, in one shuffle.

    Columns: ``source, word, nbr_occurrences`` (rows with the pair) and
    ``topic_set`` (distinct topics over all its rows; null and empty arrays
    contribute nothing).
    The distinct ``topics`` arrays of a pair are gathered map-side with
    ``collect_set``, so a heavily repeated pair ships a handful of arrays per
    task, never its rows.
    """
    return hits.groupBy("source", "word").agg(
        F.count(F.lit(1)).alias("nbr_occurrences"),
        F.array_distinct(F.flatten(F.collect_set("topics"))).alias("topic_set"))


# ---------------------------------------------------------------------------
# Counts
# ---------------------------------------------------------------------------

def keyword_occurrences(summary: DataFrame) -> DataFrame:
    """Rows per ``(source, word)``: ``source, word, nbr_occurrences``."""
    return summary.select("source", "word", F.col("nbr_occurrences").cast("bigint"))


def keyword_occurrences_from_hits(hits: DataFrame) -> DataFrame:
    """Rows per ``(source, word)`` counted directly, with map-side partial counts."""
    return hits.groupBy("source", "word").agg(F.count(F.lit(1)).alias("nbr_occurrences"))


def keywords_per_source(summary: DataFrame) -> DataFrame:
    """``n(s)`` for every source value, the null source as its own group."""
    return summary.groupBy("source").agg(F.count("word").alias("nbr_words_by_source"))


def keywords_per_source_topic(hits: DataFrame) -> DataFrame:
    """Distinct non-null words per ``(source, topic)`` after unnesting ``topics``.

    Null or empty arrays give nothing; a null source is its own group.
    """
    return (hits.select("source", "word", F.explode(F.array_distinct("topics")).alias("topic"))
            .groupBy("source", "topic")
            .agg(F.count_distinct("word").alias("nbr_words_by_topic_by_source")))


def word_presence(summary: DataFrame) -> DataFrame:
    """``g(w)`` for every word value, the null word as its own group."""
    return summary.groupBy("word").agg(F.count("source").alias("global_nbr_presence"))


def source_count(summary: DataFrame) -> DataFrame:
    """One row: ``nbr_sources`` = ``N``."""
    return summary.agg(
        (F.count_distinct("source")
         + F.coalesce(F.max(F.when(F.col("source").isNull(), 1).otherwise(0)), F.lit(0))
         ).cast("bigint").alias("nbr_sources"))


# ---------------------------------------------------------------------------
# Membership
# ---------------------------------------------------------------------------

def source_topic_counts(summary: DataFrame) -> DataFrame:
    """``k(s,t)`` beside ``n(s)`` for every non-null source and each topic of its rows.

    Columns: ``source, topic, nbr_words_by_topic_by_source, nbr_words_by_source``.
    ``n`` is a window count over the source's distinct words, and the per-topic
    count reuses the same source partitioning, so this step adds one shuffle of
    distinct pairs only.  A topic whose rows all have a null word has ``k = 0``.
    """
    pairs = summary.where(F.col("source").isNotNull())
    per_source = Window.partitionBy("source")
    return (pairs.select("source", "word", "topic_set",
                         F.count("word").over(per_source).alias("nbr_words_by_source"))
            .select("source", "word", "nbr_words_by_source", F.explode("topic_set").alias("topic"))
            .where(F.col("topic").isNotNull())
            .groupBy("source", "topic", "nbr_words_by_source")
            .agg(F.count("word").alias("nbr_words_by_topic_by_source"))
            .select("source", "topic", "nbr_words_by_topic_by_source", "nbr_words_by_source"))


def topic_share(counts: DataFrame) -> Column:
    """``k / n`` as a double, null instead of an error when ``n`` is 0."""
    return F.try_divide(F.col("nbr_words_by_topic_by_source").cast("double"),
                        F.col("nbr_words_by_source").cast("double"))


def share_above_threshold(counts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs whose share is strictly above ``threshold``: ``source, topic, share``."""
    return (counts.select("source", "topic", topic_share(counts).alias("share"))
            .where(F.col("share") > F.lit(float(threshold))))


def source_topics(counts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Membership: ``(source, topic)`` pairs above ``threshold``."""
    return share_above_threshold(counts, threshold).select("source", "topic")


def membership_from_hits(hits: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Membership computed from raw hits."""
    return source_topics(source_topic_counts(summarize(hits)), threshold)


def sources_per_topic(membership: DataFrame) -> DataFrame:
    """``b(t)`` for each topic with a member: ``topic, nbr_belonged_sources``."""
    return membership.groupBy("topic").agg(F.count("source").alias("nbr_belonged_sources"))


# ---------------------------------------------------------------------------
# False positives
# ---------------------------------------------------------------------------

def join_hits_membership(hits: DataFrame, membership: DataFrame) -> DataFrame:
    """Each hit row paired with every topic its source belongs to.

    Columns ``source, word, topics, topic``; repeated rows give repeated pairs.
    """
    return (hits.where(F.col("source").isNotNull()).join(membership, "source")
            .select("source", "word", "topics", "topic"))


def off_topic_filter(hits: DataFrame, membership: DataFrame) -> DataFrame:
    """Hit-membership pairs whose own non-null ``topics`` lack the member topic."""
    # array_contains is NULL, not false, for an array holding a null element
    # and not the topic; such a row still lacks the topic.
    lacks = ~F.coalesce(F.array_contains("topics", F.col("topic")), F.lit(False))
    return join_hits_membership(hits, membership).where(F.col("topics").isNotNull() & lacks)


def false_positives(hits: DataFrame, membership: DataFrame) -> DataFrame:
    """Hits whose word is not a keyword of a member topic of their source.

    One row per hit row and member topic missing from its ``topics``:
    ``source, word, topic`` (the source's topic).  Repeats are kept; a null
    ``topics`` is never reported; an empty one is reported for every membership.
    """
    return off_topic_filter(hits, membership).select("source", "word", "topic")


# ---------------------------------------------------------------------------
# Relevance
# ---------------------------------------------------------------------------

def join_words_membership(summary: DataFrame, membership: DataFrame) -> DataFrame:
    """Distinct ``(source, word)`` paired with each member topic of the source."""
    pairs = summary.where(F.col("source").isNotNull()).select("source", "word")
    return pairs.join(membership, "source").select("source", "word", "topic")


def topic_word_presence(summary: DataFrame, membership: DataFrame) -> DataFrame:
    """``p(t,w)`` for every word value (null included): ``topic, word, nbr_presence_in_belonged_sources``."""
    return (join_words_membership(summary, membership)
            .groupBy("topic", "word")
            .agg(F.count(F.lit(1)).alias("nbr_presence_in_belonged_sources")))


def join_word_presence(summary: DataFrame, membership: DataFrame) -> DataFrame:
    """``p(t,w)`` beside ``g(w)`` for non-null words with ``p >= 1``."""
    named = summary.where(F.col("word").isNotNull())
    presence = topic_word_presence(named, membership)
    overall = word_presence(named)
    return (presence.join(overall, "word")
            .select("topic", "word", "nbr_presence_in_belonged_sources", "global_nbr_presence"))


def join_topic_sizes(summary: DataFrame, membership: DataFrame) -> DataFrame:
    """:func:`join_word_presence` with ``b(t)`` attached as ``nbr_belonged_sources``."""
    return (join_word_presence(summary, membership)
            .join(sources_per_topic(membership), "topic")
            .select("topic", "word", "nbr_presence_in_belonged_sources",
                    "global_nbr_presence", "nbr_belonged_sources"))


def relevance_rates(summary: DataFrame, membership: DataFrame) -> DataFrame:
    """Presence counts with ``N`` and the three relevance rates beside them.

    ``presence = p/b``, ``absence = 1 - presence`` and
    ``non-member presence = (g - p) / (N - b)``, null rather than an error
    when every source belongs to the topic.
    """
    p, g, b = (F.col("nbr_presence_in_belonged_sources"), F.col("global_nbr_presence"),
               F.col("nbr_belonged_sources"))
    presence = F.try_divide(p.cast("double"), b.cast("double"))
    # N is a global aggregate, so exactly one row: pairing every row with it
    # multiplies nothing, and as a join (unlike a scalar subquery) it shares
    # the summary's shuffle with the rest of the plan instead of recomputing it.
    total = F.broadcast(source_count(summary))
    return (join_topic_sizes(summary, membership)
            .crossJoin(total)
            .withColumn("presence_rate_in_belonged_sources", presence)
            .withColumn("absence_rate_in_belonged_sources",
                        F.lit(1.0) - F.col("presence_rate_in_belonged_sources"))
            .withColumn("presence_rate_in_non_belonged_sources",
                        F.try_divide((g - p).cast("double"), (F.col("nbr_sources") - b).cast("double"))))


RELEVANCE_COLUMNS = ["topic", "word", "presence_rate_in_belonged_sources",
                     "absence_rate_in_belonged_sources", "presence_rate_in_non_belonged_sources"]


def keyword_relevance(summary: DataFrame, membership: DataFrame) -> DataFrame:
    """The relevance report: ``topic, word`` and the three rates."""
    return relevance_rates(summary, membership).select(*RELEVANCE_COLUMNS)
