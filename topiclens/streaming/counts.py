"""Running counts over streams, kept as per-batch partial counts.

Each micro-batch takes only records not delivered before (see
:mod:`topiclens.streaming.batches`), counts its own rows per key and writes
those partial counts as its ``batch_id=N`` partition.  The
current table sums the partials per key (:func:`current_counts`).  A record counts in its own key (its own hour, for the
hourly view) however late it arrives.  A periodic batch job can compact the partials by summing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topiclens.operators import lexicon as L
from topiclens.operators import records as R
from topiclens.schemas import MENTION_MESSAGE, MENTIONS_QUEUE, WORDS_QUEUE
from topiclens.streaming.batches import (
    BATCH_COLUMN,
    check_output_pairing,
    read_batches_with_id,
    start_record_batches,
    summed_partials,
    write_batch,
)
from topiclens.streaming.route import word_stream

OCCURRENCE_PARTIALS = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("word", T.StringType()),
    T.StructField("nbr_occurrences", T.LongType())])
MENTION_PARTIALS = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("nbr_mentions", T.LongType())])
HOURLY_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("topic", T.StringType()),
    T.StructField("nbr_hits", T.LongType())])


def keyword_occurrence_counts(hits: DataFrame) -> DataFrame:
    """Hit records per ``(source, word)``."""
    return hits.groupBy("source", "word").agg(F.count(F.lit(1)).alias("nbr_occurrences"))


def mention_counts(mentions: DataFrame) -> DataFrame:
    """Mention records per ``(source, topic)``, null keys left out."""
    return (mentions.where(F.col("source").isNotNull() & F.col("topic").isNotNull())
            .groupBy("source", "topic").agg(F.count(F.lit(1)).alias("nbr_mentions")))


def hourly_topic_counts(hits: DataFrame) -> DataFrame:
    """Hits per topic and UTC hour of ``published_at``, once per distinct topic of a keyword.

    Hourly windows are aligned to the epoch, so they are UTC hours whatever
    the session time zone.
    """
    per_topic = hits.select(F.window("published_at", "1 hour").start.alias("window_start"),
                            F.explode(F.array_distinct("topics")).alias("topic"))
    return per_topic.groupBy("window_start", "topic").agg(F.count(F.lit(1)).alias("nbr_hits"))


def _partials(count, folder: str):
    def write(records: DataFrame, batch_id: int) -> None:
        write_batch(count(records), folder, batch_id)
    return write


def start_keyword_occurrence_counts(spark: SparkSession, transport, lexicon: DataFrame, folder: str,
                                    checkpoint: str, queue: str = WORDS_QUEUE,
                                    available_now: bool = False) -> StreamingQuery:
    """Keep keyword counts per source from the words stream."""
    check_output_pairing(spark, folder, checkpoint)
    hits = L.tag_keywords(word_stream(spark, transport, queue, "earliest"), L.keyword_index(lexicon))
    return start_record_batches(hits, transport, _partials(keyword_occurrence_counts, folder), checkpoint,
                                "keyword_occurrence_counts", available_now)


def start_mention_counts(spark: SparkSession, transport, folder: str, checkpoint: str,
                         queue: str = MENTIONS_QUEUE, available_now: bool = False) -> StreamingQuery:
    """Keep mention counts per source and topic from the file_topic stream."""
    check_output_pairing(spark, folder, checkpoint)
    records = transport.read_stream(spark, queue, "earliest")

    def count(batch: DataFrame) -> DataFrame:
        return mention_counts(R.decode_records(batch, MENTION_MESSAGE, keep=[]))

    return start_record_batches(records, transport, _partials(count, folder), checkpoint,
                                "mention_counts", available_now)


def start_hourly_topic_hits(spark: SparkSession, transport, lexicon: DataFrame, folder: str,
                            checkpoint: str, queue: str = WORDS_QUEUE,
                            available_now: bool = False) -> StreamingQuery:
    """Keep hourly hit counts per topic from the words stream, late records included."""
    check_output_pairing(spark, folder, checkpoint)
    hits = L.tag_keywords(word_stream(spark, transport, queue, "earliest"), L.keyword_index(lexicon))
    return start_record_batches(hits, transport, _partials(hourly_topic_counts, folder), checkpoint,
                                "hourly_topic_hits", available_now)


def current_counts(spark: SparkSession, folder: str, keys: list[str], count: str,
                   schema: T.StructType, snapshot: str | None = None) -> DataFrame:
    """The running totals: partial counts summed per key.

    With ``snapshot`` (written by :func:`snapshot_counts`), the snapshot's
    totals are combined with only the batches written after it, so reads stay
    proportional to the keys rather than to the number of batches.
    """
    if snapshot is None:
        return summed_partials(spark, folder, keys, count, schema)
    snap = spark.read.parquet(snapshot)
    covered = _last_batch(snap)
    later = read_batches_with_id(spark, folder, schema).where(F.col(BATCH_COLUMN) > F.lit(covered))
    both = snap.select(*schema.fieldNames()).unionByName(later.select(*schema.fieldNames()))
    return both.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))


def snapshot_counts(spark: SparkSession, folder: str, keys: list[str], count: str,
                    schema: T.StructType, snapshot: str) -> int:
    """Write the totals of every batch so far to the new table ``snapshot``.

    Returns the last batch id the snapshot covers.  Nothing is removed: the
    partial folder stays as written, and readers skip the covered batches.
    """
    partials = read_batches_with_id(spark, folder, schema)
    covered = _last_batch(partials)
    totals = (partials.where(F.col(BATCH_COLUMN) <= F.lit(covered)).groupBy(*keys)
              .agg(F.sum(count).cast("bigint").alias(count))
              .withColumn(BATCH_COLUMN, F.lit(covered).cast("bigint")))
    totals.write.mode("errorifexists").parquet(snapshot)
    return covered


def _last_batch(partials: DataFrame) -> int:
    """The last batch with counts; -1 if there are none yet, which leaves every batch to come."""
    last = partials.agg(F.max(BATCH_COLUMN)).first()[0]
    return -1 if last is None else int(last)
