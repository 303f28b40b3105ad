"""Micro-batch writing with replay collapsing and exactly-once output.

Streams here run through ``foreachBatch``: each micro-batch is an ordinary
DataFrame.  Output for batch ``N`` goes to ``<folder>/batch_id=N`` with an
overwrite, so a batch replayed after a failure rewrites the same folder
instead of adding rows: together with the checkpointed source offsets every
record lands exactly once.

Queues that can hold re-read copies of records (:attr:`replays`) are cleaned by
:func:`~topiclens.streaming.replays.once` before they reach a batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topiclens.sources.paths import path_exists
from topiclens.streaming.replays import once

BATCH_COLUMN = "batch_id"


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the folder's partition for ``batch_id``."""
    df.write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str, available_now: bool = False) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` on every micro-batch of ``stream``.

    The query is named ``<name>-<random suffix>``: Spark refuses two active
    queries with one name, and the same job may run twice in a session.
    """
    unique = f"{name}-{uuid.uuid4().hex[:8]}"
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName(unique)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch` into ``folder``, in ``schema``'s columns."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(folder).select(*schema.fieldNames())


def read_batches_with_id(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_batches`, keeping the ``batch_id`` column."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(folder)


def summed_partials(spark: SparkSession, folder: str, keys: list[str], count: str,
                    schema: T.StructType) -> DataFrame:
    """The current totals of a folder of per-batch partial counts."""
    return (read_batches(spark, folder, schema).groupBy(*keys)
            .agg(F.sum(count).cast("bigint").alias(count)))


def start_record_batches(stream: DataFrame, transport, handle: Callable[[DataFrame, int], None],
                         checkpoint: str, name: str, available_now: bool = False) -> StreamingQuery:
    """Like :func:`start_batches`, with every record of ``stream`` handed over once."""
    return start_batches(once(stream, transport), handle, checkpoint, name, available_now)


def check_output_pairing(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint over an output an earlier checkpoint wrote.

    Starting over would write every record again next to the first copy, or over it.
    """
    if path_exists(spark, output) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(f"{output} was written under another checkpoint; "
                           f"retire the output together with its checkpoint")
