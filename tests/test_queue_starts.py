"""Where queue jobs start, what they refuse, and records that expire unread."""

import pytest

from topiclens.schemas import HIT_MESSAGE, MENTION_MESSAGE, QUEUE_RECORD
from topiclens.plans.stream_queries import read_queue_messages
from topiclens.session import scratch_dir
from topiclens.sources.queues import FolderQueues
from topiclens.streaming import route


def records(spark, partition, offsets, word="quay"):
    # Made-up messages of one partition.
    rows = [(partition, o, f'{{"source": "s{o}", "word": "{word}", "topics": ["harbours"]}}'.encode(), None) for o in offsets]
    return spark.createDataFrame(rows, QUEUE_RECORD).coalesce(1)


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame([("harbours", ["quay"]), ("quay", [])], "topic string, keywords array<string>")


def routed(spark, queues):
    read = lambda queue, schema: sorted(r.source for r in read_queue_messages(spark, queues, queue, schema).collect())
    hits, mentions = read("word_topics", HIT_MESSAGE), read("file_topic", MENTION_MESSAGE)
    assert hits == mentions
    return hits


def test_latest_passes_over_what_the_queue_held_at_the_first_start(spark, lexicon):
    out = scratch_dir(spark, "latest")
    queues = FolderQueues(f"{out}/queues", replays=True)
    run = lambda **how: route.await_all(route.start_route(spark, queues, lexicon, f"{out}/ck", available_now=True, **how), 600)
    words = queues.location("words")
    records(spark, 0, range(5)).write.parquet(words)
    run()
    assert routed(spark, queues) == []
    # A copy of an old record, later ones, and a new partition.
    records(spark, 0, [3, 5, 6]).write.mode("append").parquet(words)
    records(spark, 1, [0]).write.mode("append").parquet(words)
    run()
    assert routed(spark, queues) == ["s0", "s5", "s6"]
    records(spark, 0, [7]).write.mode("append").parquet(words)
    run(starting_offsets="earliest")
    assert routed(spark, queues) == ["s0", "s5", "s6", "s7"]


def test_latest_in_a_queue_of_this_library(spark, lexicon):
    out = scratch_dir(spark, "latest")
    queues = FolderQueues(f"{out}/queues")
    run = lambda: route.await_all(route.start_route(spark, queues, lexicon, f"{out}/ck", available_now=True), 600)
    queues.write_batch(records(spark, 0, range(20)), "words")
    run()
    queues.write_batch(records(spark, 0, range(20, 23)), "words")
    run()
    assert routed(spark, queues) == ["s20", "s21", "s22"]
