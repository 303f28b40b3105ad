"""The queued pipeline (ingest, routing, archive, analytics) equals the direct batch path,
and running counts stay exact across runs."""

import datetime as dt
import json
from collections import Counter
from topiclens.schemas import  QUEUE_RECORD
from topiclens.session import scratch_dir
from topiclens.sources.queues import FolderQueues
from topiclens.streaming import counts, route


T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def word_record(partition, offset, word, when):
    # Made-up words-queue records for the test.
    return (partition, offset, json.dumps({"source": "doc", "word": word}).encode(), when)


def test_running_counts_across_runs_keep_late_records_in_their_hour(spark):
    out = scratch_dir(spark, "hourly")
    queues = FolderQueues(f"{out}/queues", replays=True)
    lex = spark.createDataFrame([("weather", ["rain"]), ("music", ["tempo"])], "topic string, keywords array<string>")
    first = [word_record(0, 0, "rain", T0), word_record(0, 1, "tempo", T0 + dt.timedelta(hours=80)),
             word_record(0, 1, "tempo", T0 + dt.timedelta(hours=80))]
    # The second run re-reads offset 1 and brings a record published three days earlier.
    second = [word_record(0, 1, "tempo", T0 + dt.timedelta(hours=80)),
              word_record(0, 2, "rain", T0 + dt.timedelta(minutes=30))]
    spark.createDataFrame(first, QUEUE_RECORD).write.parquet(queues.location("words"))
    for rows in (None, second):
        if rows:
            spark.createDataFrame(rows, QUEUE_RECORD).write.mode("append").parquet(queues.location("words"))
        q = counts.start_hourly_topic_hits(spark, queues, lex, f"{out}/counts", f"{out}/ck", available_now=True)
        route.await_all([q], 600)
    got = Counter({(r.window_start, r.topic): r.nbr_hits for r in counts.current_counts(
        spark, f"{out}/counts", ["window_start", "topic"], "nbr_hits", counts.HOURLY_PARTIALS).collect()})
    assert got == Counter({(T0, "weather"): 2, (T0 + dt.timedelta(hours=80), "music"): 1})


def test_hourly_windows_are_utc_hours_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hits = spark.createDataFrame([(T0 + dt.timedelta(minutes=m), ["weather"]) for m in (0, 20, 50, 70)],
                                     "published_at timestamp, topics array<string>")
        got = counts.hourly_topic_counts(hits).select(
            (F.col("window_start").cast("long") % 3600).alias("offset"), "nbr_hits").collect()
        assert {r.offset for r in got} == {0}
        assert sum(r.nbr_hits for r in got) == 4 and len(got) == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
