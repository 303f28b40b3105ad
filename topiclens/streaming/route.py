"""Routing job: words queue -> keyword hits and topic-name mentions.

One definition of the words stream feeds two independent queries, each with
its own checkpoint next to its output, so either can restart from its own
saved offsets.  The lexicon is a static table joined to every micro-batch;
its index is broadcast if it is small.  Matching runs before
copies of a record are collapsed, so only hits and mentions are shuffled.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topiclens.functions.messages import encode
from topiclens.operators import lexicon as L
from topiclens.operators import records as R
from topiclens.schemas import HITS_QUEUE, MENTIONS_QUEUE, WORD_MESSAGE, WORDS_QUEUE
from topiclens.sources.paths import path_exists
from topiclens.streaming.batches import start_record_batches


def word_stream(spark: SparkSession, transport, queue: str = WORDS_QUEUE,
                starting_offsets: str = "earliest", job: str | None = None) -> DataFrame:
    """The words queue decoded: ``partition_id, msg_offset, published_at, source, word``."""
    records = transport.read_stream(spark, queue, starting_offsets, job)
    return R.decode_records(records, WORD_MESSAGE, keep=["partition_id", "msg_offset", "published_at"])


def _publisher(sink, queue: str, fields: list[str], checkpoint: str):
    def publish(records: DataFrame, batch_id: int) -> None:
        sink.write_batch_once(records.select(encode(*fields).alias("value")), queue, batch_id, checkpoint)
    return publish


def start_route(spark: SparkSession, transport, lexicon: DataFrame, checkpoint_root: str, *,
                words_queue: str = WORDS_QUEUE, hits_queue: str = HITS_QUEUE,
                mentions_queue: str = MENTIONS_QUEUE, starting_offsets: str = "latest",
                available_now: bool = False, sink_transport=None, share_outputs: bool = False) -> list[StreamingQuery]:
    """Start the routing job and return its two running queries.

    Hits go to ``hits_queue`` as JSON ``{source, word, topics}`` and mentions
    to ``mentions_queue`` as JSON ``{source, topic}``, checkpointed at
    ``checkpoint_root/<queue>``.  With the default trigger the queries run
    until stopped; ``available_now`` processes what has arrived and ends.
    Records lost from a Kafka queue fail the queries unless the transport
    was built with ``fail_on_data_loss=False``.  ``sink_transport`` writes
    the two output queues elsewhere than the input (the same by default).

    ``starting_offsets`` counts at the first start only: ``latest`` passes over
    the records that the queue holds then, for both outputs alike, and a restart
    goes on from the checkpoints.  New checkpoints are refused over queues that a
    streaming job has written to, since they would route every record again;
    ``share_outputs`` allows it, for a job that adds to the queues of others.
    """
    sink = sink_transport or transport
    for queue in (hits_queue, mentions_queue):
        fresh = not path_exists(spark, f"{checkpoint_root}/{queue}/offsets")
        if fresh and not share_outputs and sink.holds_streams(spark, queue):
            raise RuntimeError(f"queue {queue!r} was written under another checkpoint; "
                               f"retire the output together with its checkpoint")
    index = L.keyword_index(lexicon)
    names = L.broadcast_if_small(L.topic_names(lexicon))
    words = word_stream(spark, transport, words_queue, starting_offsets, f"{checkpoint_root}/start-{words_queue}")
    hits = L.tag_keywords(words, index)
    mentions = L.topic_mentions(words, names)
    return [
        start_record_batches(hits, transport, _publisher(sink, hits_queue, ["source", "word", "topics"],
                                                     f"{checkpoint_root}/{hits_queue}"),
                             f"{checkpoint_root}/{hits_queue}", f"route_{hits_queue}", available_now),
        start_record_batches(mentions, transport, _publisher(sink, mentions_queue, ["source", "topic"],
                                                         f"{checkpoint_root}/{mentions_queue}"),
                             f"{checkpoint_root}/{mentions_queue}", f"route_{mentions_queue}", available_now),
    ]


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query has ended; on the first failure of any, stop the others and raise it."""
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while True:
            running = [q for q in queries if q.isActive]
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            if not running:
                return
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"query {running[0].name} did not finish in {timeout_s}s")
            running[0].awaitTermination(0.2)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
