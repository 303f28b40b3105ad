"""Record schemas shared by every stage.

Messages are decoded with fixed schemas and never inferred, so a malformed or
empty input still yields a DataFrame of the expected shape.
"""

from pyspark.sql import types as T

#: One word of a source, as published to the ``words`` queue.
WORD_MESSAGE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("word", T.StringType()),
])

#: A keyword hit, as published to the ``word_topics`` queue and archived.
HIT_MESSAGE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
])

#: A topic name found in a source, as published to the ``file_topic`` queue.
MENTION_MESSAGE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("topic", T.StringType()),
])

#: Archived hits: the input of every analytics report.
HITS = HIT_MESSAGE

#: A queue record with broker coordinates, as read from Kafka or a queue folder.
QUEUE_RECORD = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("published_at", T.TimestampType()),
])

#: The topic configuration: one row per topic with its keywords in order.
LEXICON = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

#: Default queue names of the three stages.
WORDS_QUEUE = "words"
HITS_QUEUE = "word_topics"
MENTIONS_QUEUE = "file_topic"

#: Queues that the archive job knows how to type, with their message schema.
ARCHIVED_QUEUES = {
    HITS_QUEUE: HIT_MESSAGE,
    MENTIONS_QUEUE: MENTION_MESSAGE,
}

#: Report folder names written by the analytics job.
OCCURRENCES_REPORT = "key-words-occurrences-nbr"
FALSE_POSITIVES_REPORT = "false-positive"
RELEVANCE_REPORT = "words-relevance"
