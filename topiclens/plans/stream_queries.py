"""Streaming entry points over the exported queue tables.

The exported tables stand in for the three queues (``words``,
``word_topics``, ``file_topic``) through a :class:`FolderQueues` transport.
Each entry point runs its streaming job with an ``availableNow`` trigger into
a fresh folder under the session's checkpoint root, waits for it to end and
returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclens.operators.records import decode_records
from topiclens.plans.queue_queries import _OBJ, _WORDS_CTE
from topiclens.plans.tables import QUEUE_TABLES, lexicon
from topiclens.schemas import HIT_MESSAGE, HITS_QUEUE, MENTION_MESSAGE, MENTIONS_QUEUE
from topiclens.session import scratch_dir
from topiclens.sources.queues import FolderQueues
from topiclens.streaming import archive, counts, route
from topiclens.streaming.batches import read_batches, start_record_batches, write_batch

SUBSCRIBED_WORDS = T.StructType([
    T.StructField("partition_id", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("source", T.StringType()), T.StructField("word", T.StringType())])

# --- reference SQL: a finished stream equals the batch result ---------------

_HITS_CTE = _WORDS_CTE + """,
hits AS (SELECT partition_id, msg_offset, published_at, source, word, topics FROM words JOIN idx USING (word))"""

_HIT_RECORDS = f"""
SELECT json_extract_string(o, '$.source') AS source, json_extract_string(o, '$.word') AS word,
       CASE WHEN json_type(o, '$.topics') = 'ARRAY' THEN json_extract(o, '$.topics')::VARCHAR[] END AS topics
FROM (SELECT {_OBJ} AS o FROM (SELECT DISTINCT partition_id, msg_offset, value FROM hit_queue))"""

_MENTION_RECORDS = f"""
SELECT json_extract_string(o, '$.source') AS source, json_extract_string(o, '$.topic') AS topic
FROM (SELECT {_OBJ} AS o FROM (SELECT DISTINCT partition_id, msg_offset, value FROM mention_queue))"""

SUBSCRIBE_WORD_QUEUE_SQL = "WITH" + _WORDS_CTE + """
SELECT partition_id, msg_offset, source, word FROM words"""

ROUTE_WORD_QUEUE_TO_TOPIC_QUEUES_SQL = "WITH" + _HITS_CTE + """
SELECT source, word, topics FROM hits"""

STREAM_HITS_TO_QUEUE_SQL = ROUTE_WORD_QUEUE_TO_TOPIC_QUEUES_SQL

ARCHIVE_TOPIC_QUEUES_SQL = _HIT_RECORDS

STREAM_DRAIN_SQL = _HIT_RECORDS

STREAM_ARCHIVE_TO_PARQUET_SQL = _MENTION_RECORDS

STREAM_SCHEMA_DISPATCH_SQL = """
SELECT 'word_topics' AS queue, count(*)::BIGINT AS nbr_rows
FROM (SELECT DISTINCT partition_id, msg_offset FROM hit_queue)
UNION ALL
SELECT 'file_topic' AS queue, count(*)::BIGINT AS nbr_rows
FROM (SELECT DISTINCT partition_id, msg_offset FROM mention_queue)"""

STREAM_RESUME_SQL = STREAM_SCHEMA_DISPATCH_SQL

STREAM_KEYWORD_OCCURRENCES_SQL = "WITH" + _HITS_CTE + """
SELECT source, word, count(*)::BIGINT AS nbr_occurrences FROM hits GROUP BY source, word"""

STREAM_MENTION_COUNTS_SQL = "WITH m AS (" + _MENTION_RECORDS + """)
SELECT source, topic, count(*)::BIGINT AS nbr_mentions FROM m
WHERE source IS NOT NULL AND topic IS NOT NULL GROUP BY source, topic"""

HOURLY_TOPIC_HITS_SQL = "WITH" + _HITS_CTE + """
SELECT date_trunc('hour', published_at AT TIME ZONE 'UTC') AS window_start, topic, count(*)::BIGINT AS nbr_hits
FROM (SELECT published_at, unnest(list_distinct(topics)) AS topic FROM hits) GROUP BY ALL"""


def exported_queues(tables_dir: str) -> FolderQueues:
    """The exported queue tables of ``tables_dir`` as a queue transport."""
    return FolderQueues(tables_dir, {q: f"{t}.parquet" for q, t in QUEUE_TABLES.items()}, replays=True)


def read_queue_messages(spark: SparkSession, transport: FolderQueues, queue: str, schema) -> DataFrame:
    """Every message of a folder queue, decoded with ``schema``."""
    return decode_records(transport.read_batch(spark, queue), schema, keep=[])


def _route_into(spark: SparkSession, tables_dir: str, out: str):
    sink = FolderQueues(f"{out}/queues")
    queries = route.start_route(spark, exported_queues(tables_dir), lexicon(spark, tables_dir),
                                f"{out}/checkpoints", starting_offsets="earliest",
                                available_now=True, sink_transport=sink)
    route.await_all(queries)
    return sink


def subscribe_word_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words queue read as a stream and decoded, one row per record."""
    out = scratch_dir(spark, "subscribe")
    transport = exported_queues(tables_dir)
    stream = route.word_stream(spark, transport).select("partition_id", "msg_offset", "source", "word")

    def keep(records, batch_id):
        write_batch(records, f"{out}/words", batch_id)

    q = start_record_batches(stream, transport, keep, f"{out}/checkpoints/words", "subscribe_words",
                             available_now=True)
    route.await_all([q])
    return read_batches(spark, f"{out}/words", SUBSCRIBED_WORDS)


def route_word_queue_to_topic_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the routing job over the words queue; return the hits queue decoded."""
    sink = _route_into(spark, tables_dir, scratch_dir(spark, "route"))
    return read_queue_messages(spark, sink, HITS_QUEUE, HIT_MESSAGE)


def stream_hits_to_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream of keyword hits appended to the word_topics queue, read back."""
    return route_word_queue_to_topic_queues(spark, tables_dir)


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both outputs of one words stream: messages written per output queue."""
    sink = _route_into(spark, tables_dir, scratch_dir(spark, "fanout"))
    hits = sink.read_batch(spark, HITS_QUEUE).select(F.lit(HITS_QUEUE).alias("queue"))
    mentions = sink.read_batch(spark, MENTIONS_QUEUE).select(F.lit(MENTIONS_QUEUE).alias("queue"))
    return hits.unionByName(mentions).groupBy("queue").agg(F.count(F.lit(1)).alias("nbr_messages"))


def _archive_into(spark: SparkSession, tables_dir: str, out: str, queues) -> None:
    archive.run_archive(spark, exported_queues(tables_dir), f"{out}/base", f"{out}/checkpoints",
                        queues=queues)


def archive_topic_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archive job over both topic queues; return the word_topics table."""
    out = scratch_dir(spark, "archive")
    _archive_into(spark, tables_dir, out, (HITS_QUEUE, MENTIONS_QUEUE))
    return read_batches(spark, f"{out}/base/{HITS_QUEUE}", HIT_MESSAGE)


def stream_archive_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the file_topic stream to ``BASE/file_topic``; return that table."""
    out = scratch_dir(spark, "archive")
    _archive_into(spark, tables_dir, out, (MENTIONS_QUEUE,))
    return read_batches(spark, f"{out}/base/{MENTIONS_QUEUE}", MENTION_MESSAGE)


def stream_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the word_topics queue into Parquet and end by itself; return what it wrote."""
    out = scratch_dir(spark, "drain")
    archive.drain_queue(spark, exported_queues(tables_dir), HITS_QUEUE, HIT_MESSAGE, f"{out}/{HITS_QUEUE}",
                        f"{out}/checkpoints/{HITS_QUEUE}")
    return read_batches(spark, f"{out}/{HITS_QUEUE}", HIT_MESSAGE)


def _rows_per_queue(spark: SparkSession, base: str, queues) -> DataFrame:
    parts = [spark.read.parquet(f"{base}/{q}").select(F.lit(q).alias("queue")) for q in queues]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("queue").agg(F.count(F.lit(1)).alias("nbr_rows"))


def stream_schema_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the queue names ``word_topics, file_topic, words, misc``; rows copied per known queue."""
    out = scratch_dir(spark, "dispatch")
    _archive_into(spark, tables_dir, out, (HITS_QUEUE, MENTIONS_QUEUE, "words", "misc"))
    return _rows_per_queue(spark, f"{out}/base", (HITS_QUEUE, MENTIONS_QUEUE))


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archive twice under one checkpoint root; rows per queue after the rerun."""
    out = scratch_dir(spark, "resume")
    for _ in range(2):
        _archive_into(spark, tables_dir, out, (HITS_QUEUE, MENTIONS_QUEUE))
    return _rows_per_queue(spark, f"{out}/base", (HITS_QUEUE, MENTIONS_QUEUE))


def stream_keyword_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running keyword counts per source over the words stream, final state."""
    out = scratch_dir(spark, "occurrences")
    q = counts.start_keyword_occurrence_counts(spark, exported_queues(tables_dir), lexicon(spark, tables_dir),
                                               f"{out}/counts", f"{out}/checkpoint", available_now=True)
    route.await_all([q])
    return counts.current_counts(spark, f"{out}/counts", ["source", "word"], "nbr_occurrences",
                                 counts.OCCURRENCE_PARTIALS)


def stream_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running topic-name mention counts over the file_topic stream, final state."""
    out = scratch_dir(spark, "mentions")
    q = counts.start_mention_counts(spark, exported_queues(tables_dir), f"{out}/counts",
                                    f"{out}/checkpoint", available_now=True)
    route.await_all([q])
    return counts.current_counts(spark, f"{out}/counts", ["source", "topic"], "nbr_mentions",
                                 counts.MENTION_PARTIALS)


def hourly_topic_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword hits per topic and publication hour over the words stream, final state."""
    out = scratch_dir(spark, "hourly")
    q = counts.start_hourly_topic_hits(spark, exported_queues(tables_dir), lexicon(spark, tables_dir),
                                       f"{out}/counts", f"{out}/checkpoint", available_now=True)
    route.await_all([q])
    return counts.current_counts(spark, f"{out}/counts", ["window_start", "topic"], "nbr_hits",
                                 counts.HOURLY_PARTIALS)

