"""Reports over the Parquet hit archive ``hit_archive (source, word, topics)``.

Each function takes ``(spark, tables_dir)``.  The ``*_SQL`` constants state the
same results in DuckDB SQL over views named after the tables; the tests compare
both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.operators import analytics as A
from topiclens.operators import insights as I
from topiclens.operators.lexicon import keyword_index, lexicon_entries, tag_keywords
from topiclens.operators.records import decode_records, distinct_records
from topiclens.plans import jobs
from topiclens.plans.jobs import membership_parts
from topiclens.plans.tables import archived_hits, lexicon, queue_table, table_path
from topiclens.schemas import HIT_MESSAGE, RELEVANCE_REPORT
from topiclens.session import scratch_dir
from topiclens.sources.archive import load_hits

THRESHOLD = A.DEFAULT_THRESHOLD

# --- reference SQL ---------------------------------------------------------

# Membership of non-null sources: n = distinct non-null words, k = those in
# rows whose topics contain the topic; member when k / n > 0.6.
_COUNTS_CTE = """
sw AS (SELECT DISTINCT source, word FROM hit_archive
       WHERE source IS NOT NULL AND word IS NOT NULL),
n AS (SELECT source, count(DISTINCT word) AS n FROM hit_archive WHERE source IS NOT NULL GROUP BY source),
swt AS (SELECT DISTINCT source, word, topic FROM (
          SELECT source, word, unnest(topics) AS topic FROM hit_archive
          WHERE source IS NOT NULL) WHERE topic IS NOT NULL),
k AS (SELECT source, topic, count(word) AS k FROM swt GROUP BY source, topic),
counts AS (SELECT source, topic, k, n FROM k JOIN n USING (source)),
membership AS (SELECT source, topic FROM counts WHERE k::DOUBLE / nullif(n, 0) > 0.6)"""

_RELEVANCE_CTE = _COUNTS_CTE + """,
nn AS (SELECT count(DISTINCT source) + max(CASE WHEN source IS NULL THEN 1 ELSE 0 END) AS nn
       FROM hit_archive),
g AS (SELECT word, count(*) AS g FROM sw GROUP BY word),
p AS (SELECT topic, word, count(*) AS p FROM sw JOIN membership USING (source) GROUP BY topic, word),
b AS (SELECT topic, count(*) AS b FROM membership GROUP BY topic),
rel AS (SELECT topic, word, p, g, b, nn,
               p::DOUBLE / b AS presence_rate_in_belonged_sources,
               1 - p::DOUBLE / b AS absence_rate_in_belonged_sources,
               (g - p)::DOUBLE / nullif(nn - b, 0) AS presence_rate_in_non_belonged_sources
        FROM p JOIN g USING (word) JOIN b USING (topic), nn)"""

KEYWORD_OCCURRENCES_SQL = """
SELECT source, word, count(*)::BIGINT AS nbr_occurrences FROM hit_archive GROUP BY source, word"""

KEYWORDS_PER_SOURCE_SQL = """
SELECT source, count(DISTINCT word)::BIGINT AS nbr_words_by_source FROM hit_archive GROUP BY source"""

KEYWORDS_PER_SOURCE_TOPIC_SQL = """
SELECT source, topic, count(DISTINCT word)::BIGINT AS nbr_words_by_topic_by_source
FROM (SELECT source, word, unnest(topics) AS topic FROM hit_archive) GROUP BY source, topic"""

SOURCE_COUNT_SQL = """
SELECT (count(DISTINCT source) + coalesce(max(CASE WHEN source IS NULL THEN 1 ELSE 0 END), 0))::BIGINT
       AS nbr_sources FROM hit_archive"""

WORD_PRESENCE_SQL = """
SELECT word, count(DISTINCT source)::BIGINT AS global_nbr_presence FROM hit_archive GROUP BY word"""

SOURCE_TOPICS_SQL = "WITH" + _COUNTS_CTE + "\nSELECT source, topic FROM membership"

SHARE_ABOVE_THRESHOLD_SQL = "WITH" + _COUNTS_CTE + """
SELECT source, topic, k::DOUBLE / nullif(n, 0) AS share FROM counts WHERE k::DOUBLE / nullif(n, 0) > 0.6"""

JOIN_SOURCE_TOTALS_SQL = "WITH" + _COUNTS_CTE + """
SELECT source, topic, k::BIGINT AS nbr_words_by_topic_by_source, n::BIGINT AS nbr_words_by_source FROM counts"""

SOURCES_PER_TOPIC_SQL = "WITH" + _COUNTS_CTE + """
SELECT topic, count(*)::BIGINT AS nbr_belonged_sources FROM membership GROUP BY topic"""

MEMBERSHIP_THRESHOLD_SWEEP_SQL = "WITH" + _COUNTS_CTE + """
SELECT x AS threshold, source, topic
FROM counts, (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS x) xs WHERE k::DOUBLE / nullif(n, 0) > x"""

KEYWORD_SOURCES_OUTSIDE_TOPIC_SQL = "WITH" + _COUNTS_CTE + """
SELECT topic, source, k::BIGINT AS nbr_words FROM counts WHERE NOT coalesce(k::DOUBLE / nullif(n, 0) > 0.6, false)"""

JOIN_HITS_MEMBERSHIP_SQL = "WITH" + _COUNTS_CTE + """
SELECT h.source, h.word, h.topics, m.topic FROM hit_archive h JOIN membership m USING (source)"""

OFF_TOPIC_FILTER_SQL = "WITH" + _COUNTS_CTE + """
SELECT h.source, h.word, h.topics, m.topic FROM hit_archive h JOIN membership m USING (source)
WHERE h.topics IS NOT NULL AND NOT list_contains(h.topics, m.topic)"""

FALSE_POSITIVES_SQL = "WITH" + _COUNTS_CTE + """
SELECT h.source, h.word, m.topic FROM hit_archive h JOIN membership m USING (source)
WHERE h.topics IS NOT NULL AND NOT list_contains(h.topics, m.topic)"""

JOIN_WORDS_MEMBERSHIP_SQL = "WITH" + _COUNTS_CTE + """
SELECT DISTINCT h.source, h.word, m.topic FROM hit_archive h JOIN membership m USING (source)"""

TOPIC_WORD_PRESENCE_SQL = "WITH" + _COUNTS_CTE + """
SELECT m.topic, h.word, count(DISTINCT h.source)::BIGINT AS nbr_presence_in_belonged_sources
FROM hit_archive h JOIN membership m USING (source) GROUP BY m.topic, h.word"""

JOIN_WORD_PRESENCE_SQL = "WITH" + _RELEVANCE_CTE + """
SELECT topic, word, p::BIGINT AS nbr_presence_in_belonged_sources, g::BIGINT AS global_nbr_presence FROM rel"""

JOIN_TOPIC_SIZES_SQL = "WITH" + _RELEVANCE_CTE + """
SELECT topic, word, p::BIGINT AS nbr_presence_in_belonged_sources, g::BIGINT AS global_nbr_presence,
       b::BIGINT AS nbr_belonged_sources FROM rel"""

RELEVANCE_RATES_SQL = "WITH" + _RELEVANCE_CTE + """
SELECT topic, word, p::BIGINT AS nbr_presence_in_belonged_sources, g::BIGINT AS global_nbr_presence,
       b::BIGINT AS nbr_belonged_sources, nn::BIGINT AS nbr_sources, presence_rate_in_belonged_sources,
       absence_rate_in_belonged_sources, presence_rate_in_non_belonged_sources FROM rel"""

KEYWORD_RELEVANCE_SQL = "WITH" + _RELEVANCE_CTE + """
SELECT topic, word, presence_rate_in_belonged_sources, absence_rate_in_belonged_sources,
       presence_rate_in_non_belonged_sources FROM rel"""

TOP_RELEVANT_KEYWORDS_SQL = "WITH" + _RELEVANCE_CTE + """
SELECT topic, rank::INTEGER AS rank, word, presence_rate_in_belonged_sources,
       presence_rate_in_non_belonged_sources FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY presence_rate_in_belonged_sources DESC,
         presence_rate_in_non_belonged_sources ASC NULLS LAST, encode(word) ASC) AS rank FROM rel)
WHERE rank <= 3"""

TOPIC_KEYWORD_OCCURRENCES_SQL = """
SELECT topic, source, word, count(*)::BIGINT AS nbr_occurrences
FROM (SELECT source, word, unnest(list_distinct(topics)) AS topic FROM hit_archive)
GROUP BY topic, source, word"""

SOURCE_WORDS_SQL = "SELECT source, word FROM hit_archive"

LOAD_ARCHIVED_HITS_SQL = "SELECT source, word, topics FROM hit_archive"

SOURCE_TOPICS_BY_TOPIC_SHARE_SQL = """
WITH kw AS (SELECT DISTINCT topic, unnest(keywords) AS keyword FROM lexicon),
size AS (SELECT topic, count(*) AS size FROM kw GROUP BY topic),
sw AS (SELECT DISTINCT source, word FROM hit_archive WHERE source IS NOT NULL AND word IS NOT NULL),
f AS (SELECT source, topic, count(*) AS f FROM sw JOIN kw ON sw.word = kw.keyword GROUP BY source, topic)
SELECT source, topic, f::DOUBLE / size AS share FROM f JOIN size USING (topic) WHERE f::DOUBLE / size > 0.6"""

KEYWORD_FALSE_POSITIVE_RATE_SQL = "WITH" + _COUNTS_CTE + """,
ms AS (SELECT source, list(topic) AS member_topics FROM membership GROUP BY source),
rows AS (SELECT h.word, h.topics IS NOT NULL
                AND len(list_filter(ms.member_topics, lambda t: NOT list_contains(h.topics, t))) > 0 AS off
         FROM hit_archive h JOIN ms USING (source) WHERE h.word IS NOT NULL)
SELECT word, count(*)::BIGINT AS nbr_member_hits,
       count(*) FILTER (WHERE off)::BIGINT AS nbr_false_positive_hits,
       (count(*) FILTER (WHERE off))::DOUBLE / count(*) AS false_positive_rate
FROM rows GROUP BY word"""

# Membership (as in _COUNTS_CTE) over a hits relation named hits_all.
_MEMBERS_OF = """
  (SELECT k.source, k.topic FROM
     (SELECT source, topic, count(DISTINCT word) AS k FROM
        (SELECT source, word, unnest(topics) AS topic FROM {hits} WHERE source IS NOT NULL AND word IS NOT NULL)
      WHERE topic IS NOT NULL GROUP BY source, topic) k
   JOIN (SELECT source, count(DISTINCT word) AS n FROM {hits}
         WHERE source IS NOT NULL AND word IS NOT NULL GROUP BY source) n USING (source)
   WHERE k::DOUBLE / nullif(n, 0) > 0.6)"""

_HIT_QUEUE_RECORDS = """
SELECT json_extract_string(o, '$.source') AS source, json_extract_string(o, '$.word') AS word,
       CASE WHEN json_type(o, '$.topics') = 'ARRAY' THEN json_extract(o, '$.topics')::VARCHAR[] END AS topics
FROM (SELECT CASE WHEN json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT'
                  THEN decode(value) END AS o
      FROM (SELECT DISTINCT partition_id, msg_offset, value FROM hit_queue))"""

MEMBERSHIP_CHANGES_SQL = ("WITH updated AS (SELECT source, word, topics FROM hit_archive UNION ALL "
                          + _HIT_QUEUE_RECORDS + "),\nbefore AS " + _MEMBERS_OF.format(hits="hit_archive")
                          + ",\nafter AS " + _MEMBERS_OF.format(hits="updated") + """
SELECT source, topic, 'gained' AS change FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT source, topic, 'lost' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM after)""")

RETAG_ARCHIVE_SQL = """
SELECT source, word, idx.topics FROM hit_archive JOIN (
  SELECT word, list_sort(list(topic)) AS topics FROM (SELECT topic, unnest(keywords) AS word FROM lexicon) GROUP BY word) idx
USING (word)"""

LEXICON_CHANGE_IMPACT_SQL = "WITH" + _COUNTS_CTE + """,
idx AS (SELECT DISTINCT version, topic, unnest(keywords) AS word FROM lexicon_versions),
tagged AS (SELECT DISTINCT version, source, word, topic FROM sw JOIN idx USING (word)),
after AS (SELECT version, source, topic FROM (SELECT version, source, topic, count(*) AS k FROM tagged GROUP BY ALL)
          JOIN (SELECT version, source, count(DISTINCT word) AS n FROM tagged GROUP BY ALL) USING (version, source)
          WHERE k::DOUBLE / n > 0.6),
before AS (SELECT version, source, topic FROM membership, (SELECT DISTINCT version FROM lexicon_versions))
SELECT version, source, topic, 'gained' AS change FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT version, source, topic, 'lost' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM after)"""

# --- entry points ----------------------------------------------------------


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.summarize(archived_hits(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.source_topic_counts(_summary(spark, tables_dir))


def _membership_parts(spark: SparkSession, tables_dir: str):
    """Checkpointed pair summary and membership of the archive."""
    return membership_parts(archived_hits(spark, tables_dir), THRESHOLD)


def load_archived_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived hits as stored, read with their declared schema."""
    return archived_hits(spark, tables_dir)


def source_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits narrowed to ``source, word``; every row kept."""
    return A.source_words(archived_hits(spark, tables_dir))


def keyword_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each keyword occurs in each source."""
    return A.keyword_occurrences_from_hits(archived_hits(spark, tables_dir))


def keywords_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keywords of each source: ``n(s)``."""
    return A.keywords_per_source(_summary(spark, tables_dir))


def keywords_per_source_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keywords of each source tagged with each topic: ``k(s,t)``."""
    return A.keywords_per_source_topic(archived_hits(spark, tables_dir))


def source_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sources in the archive: ``N``."""
    return A.source_count(_summary(spark, tables_dir))


def word_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources containing each word: ``g(w)``."""
    return A.word_presence(_summary(spark, tables_dir))


def join_source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``k(s,t)`` beside ``n(s)``."""
    return _counts(spark, tables_dir)


def share_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-topic pairs above the threshold, with their share."""
    return A.share_above_threshold(_counts(spark, tables_dir), THRESHOLD)


def source_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-topic membership."""
    return A.source_topics(_counts(spark, tables_dir), THRESHOLD)


def sources_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member sources of each topic: ``b(t)``."""
    return A.sources_per_topic(source_topics(spark, tables_dir))


def join_hits_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hit paired with every topic its source belongs to."""
    hits = archived_hits(spark, tables_dir)
    return A.join_hits_membership(hits, A.membership_from_hits(hits, THRESHOLD))


def off_topic_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit-membership pairs whose own topics lack the member topic."""
    hits = archived_hits(spark, tables_dir)
    return A.off_topic_filter(hits, A.membership_from_hits(hits, THRESHOLD))


def false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits whose word is not a keyword of a topic their source belongs to."""
    hits = archived_hits(spark, tables_dir)
    return A.false_positives(hits, A.membership_from_hits(hits, THRESHOLD))


def join_words_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source-word pairs with each member topic of the source."""
    summary, membership = _membership_parts(spark, tables_dir)
    return A.join_words_membership(summary, membership)


def topic_word_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member sources of each topic containing each word: ``p(t,w)``."""
    summary, membership = _membership_parts(spark, tables_dir)
    return A.topic_word_presence(summary, membership)


def join_word_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``p(t,w)`` beside ``g(w)``."""
    summary, membership = _membership_parts(spark, tables_dir)
    return A.join_word_presence(summary, membership)


def join_topic_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``p(t,w)``, ``g(w)`` and ``b(t)``."""
    summary, membership = _membership_parts(spark, tables_dir)
    return A.join_topic_sizes(summary, membership)


def relevance_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence counts, ``N`` and the three relevance rates."""
    summary, membership = _membership_parts(spark, tables_dir)
    return A.relevance_rates(summary, membership)


def keyword_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword relevance report."""
    summary, membership = _membership_parts(spark, tables_dir)
    return A.keyword_relevance(summary, membership)


def membership_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership at thresholds 0.5 to 0.9 in one pass."""
    return I.membership_threshold_sweep(_counts(spark, tables_dir))


def keyword_sources_outside_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources holding a topic's keywords without belonging to it."""
    return I.keyword_sources_outside_topic(_counts(spark, tables_dir), THRESHOLD)


def top_relevant_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most relevant words of each topic."""
    return I.top_relevant_keywords(keyword_relevance(spark, tables_dir), 3)


def approx_word_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated ``g(w)`` from HLL sketches."""
    return I.approx_word_presence(archived_hits(spark, tables_dir))


def approx_topic_word_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated ``p(t,w)`` from theta sketches."""
    hits = archived_hits(spark, tables_dir)
    _, membership = membership_parts(hits, THRESHOLD)
    return I.approx_topic_word_presence(hits, membership)


def approx_keywords_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated ``n(s)`` from HLL sketches."""
    return I.approx_keywords_per_source(archived_hits(spark, tables_dir))


def topic_keyword_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per topic, source and word."""
    return I.topic_keyword_occurrences(archived_hits(spark, tables_dir))


def keyword_false_positive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, the share of its hits in member sources that are false positives."""
    hits = archived_hits(spark, tables_dir)
    groups, membership = A.hit_groups(hits), A.membership_from_hits(hits, THRESHOLD)
    return I.keyword_false_positive_rate(groups, membership)


def source_topics_by_topic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership by the share of the topic's own keywords found in the source."""
    entries = lexicon_entries(lexicon(spark, tables_dir)).distinct()
    return I.source_topics_by_topic_share(_summary(spark, tables_dir), entries, THRESHOLD)


ANALYTICS_REPORTS_SQL = KEYWORD_RELEVANCE_SQL


def analytics_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the analytics job into a scratch folder; return the relevance report it wrote."""
    out = scratch_dir(spark, "reports")
    jobs.analytics_job(spark, table_path(tables_dir, "hit_archive"), out, THRESHOLD)
    return jobs.read_report(spark, out, RELEVANCE_REPORT)


def membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships that appending the pending word_topics queue to the archive would change.

    Compares membership over ``hit_archive`` with membership over the archive
    plus every distinct ``hit_queue`` record, decoded: ``source, topic, change``.
    """
    archived = archived_hits(spark, tables_dir)
    pending = decode_records(distinct_records(queue_table(spark, tables_dir, "hit_queue")), HIT_MESSAGE, keep=[])
    return I.membership_changes(A.membership_from_hits(archived, THRESHOLD),
                                A.membership_from_hits(archived.unionByName(pending), THRESHOLD))


def retag_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive re-tagged with the current lexicon, written as a new table and read back."""
    path = f"{scratch_dir(spark, 'retag')}/archive"
    index = keyword_index(lexicon(spark, tables_dir))
    words = A.source_words(archived_hits(spark, tables_dir))
    tag_keywords(words, index).select("source", "word", "topics").write.parquet(path)
    return load_hits(spark, path)


def lexicon_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships gained and lost when the archive is re-tagged with each saved lexicon version."""
    summary, membership = _membership_parts(spark, tables_dir)
    versions = spark.read.parquet(table_path(tables_dir, "lexicon_versions"))
    return I.lexicon_change_impact(summary, membership, versions, THRESHOLD)
