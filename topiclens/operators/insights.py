"""Further views over hits and membership: threshold sweeps, rankings,
approximate counts for very large archives, and the topic-share membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclens.functions.text import default_stop_words
from topiclens.operators.analytics import DEFAULT_THRESHOLD, relevance_rates, topic_share
from topiclens.operators.lexicon import broadcast_if_small

#: Thresholds tried by :func:`membership_threshold_sweep` by default.
SWEEP_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)

#: log2 of the number of HLL buckets: about 1.6% relative standard error in the
#: dense mode, and near-exact counts while a sketch is still sparse.
HLL_LG_K = 12


def membership_threshold_sweep(counts: DataFrame,
                               thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Membership at several thresholds in one pass: ``threshold, source, topic``.

    Each ``(source, topic)`` count row is paired with the thresholds it passes,
    so the counts are computed once whatever the number of thresholds.
    """
    grid = F.array(*[F.lit(float(x)) for x in thresholds])
    share = topic_share(counts)
    return (counts.select("source", "topic", share.alias("share"), F.explode(grid).alias("threshold"))
            .where(F.col("share") > F.col("threshold"))
            .select("threshold", "source", "topic"))


def keyword_sources_outside_topic(counts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Sources with keywords of a topic that still do not belong to it.

    ``topic, source, nbr_words`` with ``nbr_words = k(s,t)`` and ``k/n`` not
    above the threshold; a source without words belongs to nothing.
    """
    belongs = F.coalesce(topic_share(counts) > F.lit(float(threshold)), F.lit(False))
    return (counts.where(~belongs)
            .select("topic", "source", F.col("nbr_words_by_topic_by_source").alias("nbr_words")))


def top_relevant_keywords(relevance: DataFrame, k: int = 3) -> DataFrame:
    """For each topic the ``k`` words most present in its members.

    Ranked by member presence descending, then non-member presence ascending
    (nulls last), then word by code point.  The rank filter lets Spark apply a
    per-group limit before the shuffle, so each topic ships at most ``k`` rows
    per task.
    """
    order = Window.partitionBy("topic").orderBy(
        F.col("presence_rate_in_belonged_sources").desc(),
        F.col("presence_rate_in_non_belonged_sources").asc_nulls_last(),
        F.col("word").asc())
    return (relevance.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("topic", F.col("rank").cast("int"), "word",
                    "presence_rate_in_belonged_sources", "presence_rate_in_non_belonged_sources"))


#: Size of theta sketches, of up to 8 bytes times two to this power, and how many of them are broadcast at most.
THETA_LG_K, THETA_BROADCAST_ROWS = 14, 1000


def _sketched(name: str) -> Column:
    """A column as sketches count it: hashed, because they skip empty strings; nulls stay null."""
    return F.when(F.col(name).isNotNull(), F.xxhash64(name))


def approx_word_presence(hits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated ``g(w)`` per non-null word from mergeable HLL sketches.

    One shuffle of one sketch per word and map task; no distinct pairs are
    materialised.  Repeated rows leave a sketch unchanged.
    """
    return (hits.where(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_sketched("source"), lg_k)).cast("double").alias("approx_sources")))


def word_presence_sketches(hits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of sources per non-null word: ``word, sources_sketch`` (binary).

    Sketches can be stored and merged with :func:`merge_word_presence_sketches`
    when new hits arrive, so estimates for a growing archive never rescan it.
    """
    return (hits.where(F.col("word").isNotNull())
            .groupBy("word").agg(F.hll_sketch_agg(_sketched("source"), lg_k).alias("sources_sketch")))


def merge_word_presence_sketches(*sketch_tables: DataFrame) -> DataFrame:
    """Merge stored sketch tables and estimate: ``word, approx_sources``."""
    union = sketch_tables[0]
    for table in sketch_tables[1:]:
        union = union.unionByName(table)
    return (union.groupBy("word")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sources_sketch", True)).cast("double")
                 .alias("approx_sources")))


def approx_topic_word_presence(hits: DataFrame, membership: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """Estimated ``p(t,w)``, the member sources of each topic that contain each word, where it is not 0.

    Columns ``topic, word, approx_sources``.  One theta sketch holds the members of
    a topic and one the sources of a word, and their intersection is estimated, so
    hits are never joined to the membership.  Sketches of fewer than ``2**lg_k``
    sources are exact; beyond that the error stays, with the default, within 5 % of
    the larger of the two sets (four standard deviations).
    """
    sketch = F.theta_sketch_agg(_sketched("source"), lg_k).alias("sources")
    words = hits.where(F.col("source").isNotNull() & F.col("word").isNotNull()).groupBy("word").agg(sketch)
    members = membership.groupBy("topic").agg(sketch).withColumnRenamed("sources", "members")
    shared = F.theta_sketch_estimate(F.theta_intersection("sources", "members")).cast("double")
    # Every word meets every topic, which is the size of the result at most.
    return (words.crossJoin(broadcast_if_small(members, THETA_BROADCAST_ROWS))
            .select("topic", "word", shared.alias("approx_sources")).where("approx_sources > 0"))


def approx_keywords_per_source(hits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated ``n(s)`` per non-null source from mergeable HLL sketches."""
    return (hits.where(F.col("source").isNotNull())
            .groupBy("source")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_sketched("word"), lg_k)).cast("double").alias("approx_words")))


def topic_keyword_occurrences(hits: DataFrame) -> DataFrame:
    """Occurrences per ``(topic, source, word)``, a row counting once per distinct topic."""
    return (hits.select("source", "word", F.explode(F.array_distinct("topics")).alias("topic"))
            .groupBy("topic", "source", "word")
            .agg(F.count(F.lit(1)).alias("nbr_occurrences")))


def source_topics_by_topic_share(summary: DataFrame, lexicon_keywords: DataFrame,
                                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Membership by the share of the *topic's* keywords found in a source.

    ``lexicon_keywords`` holds distinct ``(topic, keyword)`` rows.  A source
    belongs to ``t`` when it contains more than ``threshold`` of ``t``'s
    distinct keywords: ``source, topic, share``.
    """
    sizes = lexicon_keywords.groupBy("topic").agg(F.count(F.lit(1)).alias("nbr_keywords"))
    pairs = summary.where(F.col("source").isNotNull() & F.col("word").isNotNull()).select("source", "word")
    found = (pairs.join(lexicon_keywords, pairs["word"] == lexicon_keywords["keyword"])
             .groupBy("source", "topic").agg(F.count(F.lit(1)).alias("nbr_found")))
    return (found.join(sizes, "topic")
            .select("source", "topic",
                    F.try_divide(F.col("nbr_found").cast("double"), F.col("nbr_keywords").cast("double")).alias("share"))
            .where(F.col("share") > F.lit(float(threshold))))


def keyword_false_positive_rate(groups: DataFrame, membership: DataFrame) -> DataFrame:
    """How often each keyword's hits in member sources are false positives.

    Over hit rows whose source belongs to at least one topic:
    ``nbr_member_hits`` counts the rows of the word, ``nbr_false_positive_hits``
    those whose non-null ``topics`` lacks at least one member topic of the
    source, and ``false_positive_rate`` is their ratio.  A keyword with a high
    rate tags sources that the lexicon assigns to other topics, a hint that it
    is ambiguous.  Works on folded hit groups, so repeated rows cost nothing.
    """
    per_source = membership.groupBy("source").agg(F.collect_set("topic").alias("member_topics"))
    joined = groups.where(F.col("source").isNotNull() & F.col("word").isNotNull()).join(per_source, "source")
    missing = F.size(F.array_except("member_topics", F.coalesce("topics", F.array().cast("array<string>"))))
    off = F.col("topics").isNotNull() & (missing > 0)
    return (joined.groupBy("word")
            .agg(F.sum("nbr_rows").alias("nbr_member_hits"),
                 F.sum(F.when(off, F.col("nbr_rows")).otherwise(0)).alias("nbr_false_positive_hits"))
            .select("word", F.col("nbr_member_hits").cast("bigint"),
                    F.col("nbr_false_positive_hits").cast("bigint"),
                    F.try_divide(F.col("nbr_false_positive_hits").cast("double"),
                                 F.col("nbr_member_hits").cast("double")).alias("false_positive_rate")))


def membership_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Memberships gained and lost between two membership tables.

    ``source, topic, change`` with ``change`` either ``gained`` (only in
    ``after``) or ``lost`` (only in ``before``).  Both inputs are deduplicated
    ``(source, topic)`` pairs, so a full outer join on the pair finds both
    directions in one shuffle.
    """
    b = before.select("source", "topic", F.lit(True).alias("_before"))
    a = after.select("source", "topic", F.lit(True).alias("_after"))
    both = b.join(a, ["source", "topic"], "full_outer")
    change = (F.when(F.col("_before").isNull(), F.lit("gained"))
              .when(F.col("_after").isNull(), F.lit("lost")))
    return both.select("source", "topic", change.alias("change")).where(F.col("change").isNotNull())


def lexicon_change_impact(summary: DataFrame, membership: DataFrame, versions: DataFrame,
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Memberships that re-tagging with each lexicon version would change.

    ``versions (version, topic, keywords)`` holds whole lexicons.  Returns
    ``version, source, topic, change``: ``gained`` if the source belongs only
    after, ``lost`` if only before.  Words that a version does not list no
    longer count for their source.
    """
    index = (versions.select("version", "topic", F.explode("keywords").alias("word"))
             .groupBy("version", "word").agg(F.collect_set("topic").alias("topics")))
    words = summary.where(F.col("source").isNotNull()).select("source", "word")
    tagged = words.join(broadcast_if_small(index), "word")
    totals = tagged.groupBy("version", "source").agg(F.count(F.lit(1)).alias("nbr_words_by_source"))
    counts = (tagged.select("version", "source", F.explode("topics").alias("topic"))
              .groupBy("version", "source", "topic").agg(F.count(F.lit(1)).alias("nbr_words_by_topic_by_source"))
              .join(totals, ["version", "source"]))
    after = counts.where(topic_share(counts) > F.lit(float(threshold))).select("version", "source", "topic")
    labels = versions.agg(F.collect_set("version")).first()[0]
    before = membership.withColumn("version", F.explode(F.lit(labels).cast("array<string>")))
    key = ["version", "source", "topic"]
    return (after.join(before, key, "left_anti").withColumn("change", F.lit("gained"))
            .unionByName(before.join(after, key, "left_anti").withColumn("change", F.lit("lost"))))


def membership_versus_mentions(membership: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per topic, the number of sources that belong to it, that name it, and that do both."""
    belongs = membership.select("source", "topic", F.lit(1).alias("belongs"), F.lit(0).alias("names"))
    names = mentions.dropna().select("source", "topic", F.lit(0).alias("belongs"), F.lit(1).alias("names"))
    per_source = (belongs.unionByName(names).groupBy("topic", "source")
                  .agg(F.max("belongs").alias("belongs"), F.max("names").alias("names")))
    total = lambda flag, name: F.sum(flag).cast("bigint").alias(name)
    return per_source.groupBy("topic").agg(
        total(F.col("belongs"), "nbr_belonged_sources"), total(F.col("names"), "nbr_naming_sources"),
        total(F.col("belongs") * F.col("names"), "nbr_both"))


def blank_stop_words(words: DataFrame, keywords: DataFrame) -> DataFrame:
    """``source, word`` with null for every stop word that is no keyword.

    Such words say nothing about topics, but their rows still show that a source
    exists.  Made null, they leave one distinct row for each source.
    """
    stop = F.lower("word").isin(*default_stop_words())
    # At most the spellings of the stop words, however large the lexicon is.
    kept = keywords.where(stop).select("word", F.lit(True).alias("kept"))
    return (words.join(F.broadcast(kept), "word", "left")
            .select("source", F.when(~stop | F.col("kept"), F.col("word")).alias("word")))


def suggest_keywords(pairs: DataFrame, membership: DataFrame, keywords: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` words per topic that its lexicon entry could gain.

    ``pairs`` holds the distinct ``(source, word)`` of all sources, ``keywords``
    the words of any topic.  A null word only counts its source.  Suggested are words, other than these and stop
    words, that are present in a larger share of the topic's members than of the
    other sources, by the difference of the two shares.  A topic to which every
    source belongs gets none.
    """
    p, g, b, n = (F.col(c) for c in ("nbr_presence_in_belonged_sources", "global_nbr_presence",
                                     "nbr_belonged_sources", "nbr_sources"))
    # The difference times b * (n - b), which is the same for all words of a topic.
    lead = p * (n - b) - (g - p) * b
    order = Window.partitionBy("topic").orderBy(F.col("lead").desc(), F.col("word").asc())
    return (relevance_rates(pairs, membership)
            .where(~F.lower("word").isin(*default_stop_words()))
            .join(broadcast_if_small(keywords.select("word")), "word", "left_anti")
            .withColumn("lead", lead).where("lead > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("topic", F.col("rank").cast("int"), "word",
                    "presence_rate_in_belonged_sources", "presence_rate_in_non_belonged_sources"))
