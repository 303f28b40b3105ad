"""Queries over the exported queue tables and the lexicon.

``word_queue``, ``hit_queue`` and ``mention_queue`` hold queue records
``(partition_id, msg_offset, value, published_at)`` as exported from the
broker, re-read copies included.  Matching and decoding run before copies are
collapsed wherever that gives the same result, so only surviving rows are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.messages import encode
from topiclens.functions.text import strip_punctuation_word
from topiclens.operators import analytics as A
from topiclens.operators import insights as I
from topiclens.operators import lexicon as L
from topiclens.operators import records as R
from topiclens.operators import review
from topiclens.operators.themes import discover_themes
from topiclens.plans.jobs import membership_parts
from topiclens.plans.archive_versions import read_archive, replace_sources
from topiclens.plans.tables import archived_hits, lexicon, queue_table, table_path
from topiclens.schemas import HIT_MESSAGE, MENTION_MESSAGE, WORD_MESSAGE
from topiclens.session import checkpoint_root, scratch_dir

# --- reference SQL ---------------------------------------------------------

# The payload as JSON text when it holds one JSON object, else NULL.  Every
# JSON function sees either NULL or valid JSON.
_OBJ = ("CASE WHEN json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT' "
        "THEN decode(value) END")

_WORDS_CTE = f"""
recs AS (SELECT DISTINCT partition_id, msg_offset, value, published_at FROM word_queue),
words AS (SELECT partition_id, msg_offset, published_at,
            json_extract_string(o, '$.source') AS source, json_extract_string(o, '$.word') AS word
          FROM (SELECT *, {_OBJ} AS o FROM recs)),
idx AS (SELECT word, list_sort(list(topic)) AS topics
        FROM (SELECT topic, unnest(keywords) AS word FROM lexicon) GROUP BY word)"""

DECODE_WORD_MESSAGES_SQL = f"""
SELECT partition_id, msg_offset, json_extract_string(o, '$.source') AS source,
       json_extract_string(o, '$.word') AS word
FROM (SELECT *, {_OBJ} AS o FROM word_queue)"""

DECODE_HIT_MESSAGES_SQL = f"""
SELECT partition_id, msg_offset, json_extract_string(o, '$.source') AS source,
       json_extract_string(o, '$.word') AS word,
       CASE WHEN json_type(o, '$.topics') = 'ARRAY' THEN json_extract(o, '$.topics')::VARCHAR[] END AS topics
FROM (SELECT *, {_OBJ} AS o FROM hit_queue)"""

DECODE_MENTION_MESSAGES_SQL = f"""
SELECT partition_id, msg_offset, json_extract_string(o, '$.source') AS source,
       json_extract_string(o, '$.topic') AS topic
FROM (SELECT *, {_OBJ} AS o FROM mention_queue)"""

DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT DISTINCT partition_id, msg_offset, value, published_at FROM word_queue"""

KEYWORD_INDEX_SQL = """
SELECT word, list_sort(list(topic)) AS topics FROM (SELECT topic, unnest(keywords) AS word FROM lexicon) GROUP BY word"""

TAG_KEYWORDS_SQL = "WITH" + _WORDS_CTE + """
SELECT partition_id, msg_offset, source, word, topics FROM words JOIN idx USING (word)"""

TOPIC_MENTIONS_SQL = "WITH" + _WORDS_CTE + """
SELECT partition_id, msg_offset, source, word AS topic FROM words WHERE word IN (SELECT topic FROM lexicon)"""

WORDS_PER_SOURCE_SQL = "WITH" + _WORDS_CTE + """
SELECT source, count(*)::BIGINT AS nbr_words FROM words
WHERE source IS NOT NULL AND word IS NOT NULL AND word <> '' GROUP BY source"""

LEXICON_COVERAGE_SQL = "WITH" + _WORDS_CTE + """,
kw AS (SELECT DISTINCT topic, unnest(keywords) AS keyword FROM lexicon),
seen AS (SELECT DISTINCT word FROM words WHERE word IS NOT NULL)
SELECT l.topic, count(kw.keyword)::BIGINT AS nbr_keywords, count(seen.word)::BIGINT AS nbr_keywords_seen
FROM lexicon l LEFT JOIN kw USING (topic) LEFT JOIN seen ON seen.word = kw.keyword GROUP BY l.topic"""

QUARANTINE_MALFORMED_MESSAGES_SQL = f"""
SELECT partition_id, msg_offset, published_at, value FROM (
  SELECT DISTINCT partition_id, msg_offset, published_at, value, {_OBJ} AS o FROM word_queue)
WHERE NOT coalesce(json_type(o, '$.source') = 'VARCHAR' AND json_type(o, '$.word') = 'VARCHAR'
                   AND json_extract_string(o, '$.word') <> '', false)"""

REPORTS_FROM_WORD_QUEUE_SQL = "WITH" + _WORDS_CTE + """,
hits AS (SELECT source, word, topics FROM words JOIN idx USING (word)),
sw AS (SELECT DISTINCT source, word FROM hits WHERE source IS NOT NULL),
n AS (SELECT source, count(*) AS n FROM sw GROUP BY source),
k AS (SELECT source, topic, count(DISTINCT word) AS k
      FROM (SELECT source, word, unnest(topics) AS topic FROM hits WHERE source IS NOT NULL) GROUP BY source, topic),
membership AS (SELECT source, topic FROM k JOIN n USING (source) WHERE k::DOUBLE / n > 0.6),
nn AS (SELECT count(DISTINCT source) + max(CASE WHEN source IS NULL THEN 1 ELSE 0 END) AS nn FROM hits),
g AS (SELECT word, count(*) AS g FROM sw GROUP BY word),
p AS (SELECT topic, word, count(*) AS p FROM sw JOIN membership USING (source) GROUP BY topic, word),
b AS (SELECT topic, count(*) AS b FROM membership GROUP BY topic)
SELECT topic, word, p::DOUBLE / b AS presence_rate_in_belonged_sources,
       1 - p::DOUBLE / b AS absence_rate_in_belonged_sources,
       (g - p)::DOUBLE / nullif(nn - b, 0) AS presence_rate_in_non_belonged_sources
FROM p JOIN g USING (word) JOIN b USING (topic), nn"""

REPLACE_REINGESTED_SOURCES_SQL = "WITH" + _WORDS_CTE + """
SELECT source, word, topics FROM hit_archive h WHERE NOT EXISTS (SELECT 1 FROM words w WHERE w.source = h.source)
UNION ALL
SELECT source, word, topics FROM words JOIN idx USING (word) WHERE source IS NOT NULL"""

# --- shared steps ----------------------------------------------------------


def decoded_words(spark: SparkSession, tables_dir: str, keep=("partition_id", "msg_offset")) -> DataFrame:
    """Every row of the words queue decoded beside ``keep`` (copies not collapsed)."""
    return R.decode_records(queue_table(spark, tables_dir, "word_queue"), WORD_MESSAGE, list(keep))


def tagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword hits of the words queue, one row per record."""
    tagged = L.tag_keywords(decoded_words(spark, tables_dir), L.keyword_index(lexicon(spark, tables_dir)))
    return R.distinct_records(tagged).select("partition_id", "msg_offset", "source", "word", "topics")


def mention_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic-name mentions of the words queue, one row per record."""
    names = L.broadcast_if_small(L.topic_names(lexicon(spark, tables_dir)))
    kept = L.topic_mentions(decoded_words(spark, tables_dir), names)
    return R.distinct_records(kept).select("partition_id", "msg_offset", "source", "topic")


MEMBERSHIP_VERSUS_MENTIONS_SQL = f"""
WITH hits AS (SELECT json_extract_string(o, '$.source') AS source, json_extract_string(o, '$.word') AS word,
                CASE WHEN json_type(o, '$.topics') = 'ARRAY' THEN json_extract(o, '$.topics')::VARCHAR[] END AS topics
              FROM (SELECT {_OBJ} AS o FROM hit_queue)),
n AS (SELECT source, count(DISTINCT word) AS n FROM hits WHERE source IS NOT NULL GROUP BY source),
k AS (SELECT source, topic, count(DISTINCT word) AS k FROM (SELECT source, word, unnest(topics) AS topic FROM hits)
      WHERE source IS NOT NULL AND topic IS NOT NULL GROUP BY source, topic),
belongs AS (SELECT source, topic FROM k JOIN n USING (source) WHERE k::DOUBLE / nullif(n, 0) > 0.6),
names AS (SELECT DISTINCT source, topic FROM (SELECT json_extract_string(o, '$.source') AS source,
            json_extract_string(o, '$.topic') AS topic FROM (SELECT {_OBJ} AS o FROM mention_queue))
          WHERE source IS NOT NULL AND topic IS NOT NULL)
SELECT topic, count(b.source) AS nbr_belonged_sources, count(m.source) AS nbr_naming_sources,
       count(CASE WHEN b.source = m.source THEN 1 END) AS nbr_both
FROM belongs b FULL JOIN names m USING (source, topic) GROUP BY topic"""

# --- entry points ----------------------------------------------------------


def decode_word_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every words-queue row decoded into ``source, word``."""
    return decoded_words(spark, tables_dir)


def decode_hit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word_topics-queue row decoded into ``source, word, topics``."""
    return R.decode_records(queue_table(spark, tables_dir, "hit_queue"), HIT_MESSAGE)


def decode_mention_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file_topic-queue row decoded into ``source, topic``."""
    return R.decode_records(queue_table(spark, tables_dir, "mention_queue"), MENTION_MESSAGE)


def dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words-queue records with re-read copies collapsed."""
    return R.distinct_records(queue_table(spark, tables_dir, "word_queue")).select(
        "partition_id", "msg_offset", "value", "published_at")


def encode_word_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each words-queue record re-encoded as uniform JSON ``{source, word}``."""
    records = R.distinct_records(queue_table(spark, tables_dir, "word_queue"))
    return R.encode_records(R.decode_records(records, WORD_MESSAGE), ["source", "word"])


def encode_hit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived hits encoded as JSON ``{source, word, topics}``."""
    return archived_hits(spark, tables_dir).select(encode("source", "word", "topics").alias("value"))


def encode_mention_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic-name mentions of the words queue encoded as JSON ``{source, topic}``."""
    return R.encode_records(mention_records(spark, tables_dir), ["source", "topic"])


def keyword_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon inverted into ``word -> topics``."""
    return L.keyword_index(lexicon(spark, tables_dir))


def tag_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences of the words queue with their topics."""
    return tagged_records(spark, tables_dir)


def topic_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of topic names in the words queue."""
    return mention_records(spark, tables_dir)


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, keywords listed and keywords seen in the words queue."""
    return L.lexicon_coverage(lexicon(spark, tables_dir), decoded_words(spark, tables_dir, keep=()))


def words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word records per source, copies counted once."""
    words = decoded_words(spark, tables_dir).where(
        F.col("source").isNotNull() & F.col("word").isNotNull() & (F.col("word") != ""))
    keyed = words.select("partition_id", "msg_offset", "source")
    return R.distinct_records(keyed).groupBy("source").agg(F.count(F.lit(1)).alias("nbr_words"))


def reports_from_word_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword relevance report computed straight from the words queue.

    The words queue is decoded and tagged once: the pair summary
    and membership are checkpointed (see :func:`topiclens.plans.jobs.membership_parts`)
    before the report's branches read them.
    """
    hits = tagged_records(spark, tables_dir).select("source", "word", "topics")
    summary, membership = membership_parts(hits, A.DEFAULT_THRESHOLD)
    return A.keyword_relevance(summary, membership)


def quarantine_job(records: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid words-queue records decoded to ``clean_path`` and the others,
    unchanged, to ``quarantine_path``.  Both paths must not exist yet."""
    clean, quarantine = R.split_word_records(records)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)


def quarantine_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`quarantine_job` into a scratch folder and read the quarantine back."""
    out = scratch_dir(spark, "quarantine")
    quarantine_job(queue_table(spark, tables_dir, "word_queue"), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def membership_versus_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, how many sources belong to it, name it, and do both, from the routed queues."""
    hits = R.decode_records(queue_table(spark, tables_dir, "hit_queue"), HIT_MESSAGE, keep=[])
    mentions = R.decode_records(queue_table(spark, tables_dir, "mention_queue"), MENTION_MESSAGE, keep=[])
    return I.membership_versus_mentions(A.membership_from_hits(hits), mentions)


def suggest_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten new keywords per topic, found among the words of the words queue."""
    checkpoint_root(spark)
    words = decoded_words(spark, tables_dir, keep=()).where(F.col("source").isNotNull() & (F.col("word") != ""))
    index = L.keyword_index(lexicon(spark, tables_dir))
    pairs = I.blank_stop_words(words, index).distinct().checkpoint()
    membership = A.membership_from_hits(L.tag_keywords(pairs, index)).checkpoint()
    return I.suggest_keywords(pairs, membership, index)


def missed_keyword_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings in the words queue that miss a keyword by case, punctuation or white space."""
    keywords = L.lexicon_entries(lexicon(spark, tables_dir)).select("keyword")
    return review.missed_spellings(decoded_words(spark, tables_dir), keywords)


def replace_reingested_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive once the hits in the words queue have replaced all earlier ones of their sources.

    The archive's own files stay as they are; the new version goes to a scratch folder.
    """
    versions = scratch_dir(spark, "archive-versions")
    archive = table_path(tables_dir, "hit_archive")
    hits = tagged_records(spark, tables_dir).where(F.col("source").isNotNull())
    replace_sources(spark, archive, versions, decoded_words(spark, tables_dir, keep=()), hits)
    return read_archive(spark, archive, versions)


def discover_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten themes that the lexicon lacks, each with its ten leading words, from the words queue.

    Words are lower-cased and stripped of punctuation first.
    """
    checkpoint_root(spark)
    entries, names = L.lexicon_entries(lexicon(spark, tables_dir)), L.topic_names(lexicon(spark, tables_dir))
    pairs = decoded_words(spark, tables_dir, keep=()).dropna().distinct().checkpoint()
    tagged = L.tag_keywords(pairs, L.keyword_index(lexicon(spark, tables_dir)))
    clean = lambda word: strip_punctuation_word(F.lower(word)).alias("word")
    known = entries.select(clean(F.col("keyword"))).union(names.select(clean(F.col("topic"))))
    return discover_themes(pairs.select("source", clean(F.col("word"))).distinct(), A.membership_from_hits(tagged), known)
