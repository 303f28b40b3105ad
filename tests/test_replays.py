"""Replayed queue records are copied once, whether the copy arrives in the same
micro-batch or a later one."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from topiclens.session import scratch_dir
from topiclens.sources.queues import FolderQueues
from topiclens.streaming import counts, route
from topiclens.streaming.batches import start_record_batches, write_batch

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def record(partition, offset, minutes_late=0):
    # Made-up hit messages for the test.
    value = json.dumps({"source": f"doc_{partition}", "word": f"w{offset}", "topics": ["t"]}).encode()
    return (partition, offset, value, T0 + dt.timedelta(minutes=offset - minutes_late))


def test_writers_share_a_queue(spark):
    # Made-up words; two routing jobs and two publishes add to the same queue.
    out = scratch_dir(spark, "writers")
    queues = FolderQueues(f"{out}/queues")
    lexicon = spark.createDataFrame([("harbours", ["quay"])], "topic string, keywords array<string>")
    message = lambda word: spark.createDataFrame([('{"source": "s", "word": "%s"}' % word,)], "value string")
    queues.write_batch(message("quay"), "words")
    for job in ("one", "two"):
        route.await_all(route.start_route(spark, queues, lexicon, f"{out}/{job}", starting_offsets="earliest",
                                          available_now=True, share_outputs=True), 600)
    queues.write_batch(message("quay"), "word_topics")
    queues.write_batch(message("quay"), "word_topics")
    hits = queues.read_batch(spark, "word_topics")
    assert hits.count() == 4 and hits.select("partition_id", "msg_offset").distinct().count() == 4


def test_first_failure_ends_every_query(spark):
    def fail(batch, batch_id):
        raise ValueError("made up for the test")

    rate = spark.readStream.format("rate").load()
    running = rate.writeStream.format("noop").start()
    failing = rate.writeStream.foreachBatch(fail).start()
    with pytest.raises(Exception, match="made up"):
        route.await_all([running, failing], 120)
    assert not running.isActive


def test_snapshot_without_counts_hides_nothing(spark):
    out = scratch_dir(spark, "snapshot")
    keys, schema = ["source", "word"], counts.OCCURRENCE_PARTIALS
    write_batch(spark.createDataFrame([], schema), f"{out}/counts", 0)
    assert counts.snapshot_counts(spark, f"{out}/counts", keys, "nbr_occurrences", schema, f"{out}/snapshot") == -1
    write_batch(spark.createDataFrame([("s", "w", 1)], schema), f"{out}/counts", 1)
    now = counts.current_counts(spark, f"{out}/counts", keys, "nbr_occurrences", schema, f"{out}/snapshot")
    assert [tuple(r) for r in now.collect()] == [("s", "w", 1)]


def test_times_of_records_stay_in_any_time_zone(spark):
    out = scratch_dir(spark, "times")
    queues = FolderQueues(f"{out}/queues", replays=True)
    # An hour that happens twice where clocks are set back, and a time far outside of nanosecond range.
    seconds = [1761438600, 1761442200, -20000000000, None]
    rows = spark.createDataFrame(list(enumerate(seconds)), "msg_offset long, s long")
    rows.select(F.lit(0).alias("partition_id"), "msg_offset", F.lit(None).cast("binary").alias("value"),
                F.timestamp_seconds("s").alias("published_at")).write.parquet(queues.location("words"))
    found = []

    def keep(batch, batch_id):
        found.extend(batch.select("msg_offset", F.unix_seconds("published_at")).collect())

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        stream = queues.read_stream(spark, "words")
        route.await_all([start_record_batches(stream, queues, keep, f"{out}/ck", "times", available_now=True)], 600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(tuple(r) for r in found) == list(enumerate(seconds))
