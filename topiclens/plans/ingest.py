"""Ingest that runs again and again as files land, and publishes every file once.

A ledger folder remembers what was published.  Each run first lists its files
there, then publishes their words as one numbered batch, and marks the run as
complete last.  A run that finds its predecessor unfinished publishes that one's
files first, unless their messages had arrived in full already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.messages import encode
from topiclens.operators.words import corpus_words
from topiclens.schemas import WORDS_QUEUE
from topiclens.sources.paths import matches, path_exists, touch


def ingest_new_files(spark: SparkSession, files: DataFrame, transport, ledger: str, queue: str = WORDS_QUEUE,
                     **cleaning: bool) -> int:
    """Publish the words of those ``files`` that no earlier run under ``ledger`` published.

    ``files`` has ``file_id, path, body``; a file is one ``file_id``, whatever
    its name or later content.  ``cleaning`` are the flags of
    :func:`~topiclens.operators.words.corpus_words`.  Returns the number of
    messages that this call published.  One run at a time may use a ledger.
    """
    run = len(matches(spark, f"{ledger}/complete-*")) + 1
    published = 0
    if path_exists(spark, _listed(ledger, run) + "/_SUCCESS"):
        published += _publish_run(spark, files, transport, ledger, queue, run, cleaning)
        run += 1
    new = files.select("file_id").distinct()
    if run > 1:
        known = spark.read.schema(new.schema).parquet(*(_listed(ledger, earlier) for earlier in range(1, run)))
        new = new.join(known, "file_id", "left_anti")
    new.write.mode("overwrite").parquet(_listed(ledger, run))
    return published + _publish_run(spark, files, transport, ledger, queue, run, cleaning)


def _listed(ledger: str, run: int) -> str:
    return f"{ledger}/files-{run}"


def _publish_run(spark: SparkSession, files: DataFrame, transport, ledger: str, queue: str, run: int,
                 cleaning: dict) -> int:
    """Publish the files that a run has listed, and mark it as complete."""
    count = 0
    if not transport.holds_batch(spark, queue, run, ledger):
        listed = spark.read.schema(files.select("file_id").schema).parquet(_listed(ledger, run))
        words = corpus_words(files.join(listed, "file_id", "left_semi"), **cleaning)
        seen = Observation("published")
        messages = words.select(encode("source", "word").alias("value")).observe(
            seen, F.count(F.lit(1)).alias("nbr_published"))
        transport.write_batch_once(messages, queue, run, ledger)
        count = int(seen.get["nbr_published"])
    touch(spark, f"{ledger}/complete-{run}")
    return count
