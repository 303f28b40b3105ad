"""Records that a queue hands over more than once, and records that it loses.

Exports of a broker's data can hold re-read copies of records, in any order and
in any later batch.  What has been seen is kept as ranges of offsets, so that the
state of a stream grows with the gaps between its records, not with the records.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from topiclens.sources.paths import path_exists

log = logging.getLogger(__name__)

#: Offsets of a partition whose ranges are kept together.  A busy partition has
#: many such blocks, which different tasks work on.
BLOCK_BITS = 16
BLOCK_OFFSETS = 1 << BLOCK_BITS


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The records of one block that no batch has held before, each once."""
    seen = np.zeros(BLOCK_OFFSETS, bool)
    if state.exists:
        for start, end in zip(*state.get):
            seen[start:end] = True
    for batch in batches:
        at = batch["msg_offset"].to_numpy() % BLOCK_OFFSETS
        unseen = ~seen[at] & ~batch["msg_offset"].duplicated().to_numpy()
        seen[at] = True
        yield batch[unseen]
    edges = np.flatnonzero(np.diff(seen, prepend=False, append=False)).tolist()
    state.update((edges[::2], edges[1::2]))


def once(stream: DataFrame, transport) -> DataFrame:
    """``stream`` without re-read copies of records, in whatever order they arrive.

    ``stream`` must keep the record key ``partition_id, msg_offset``, neither of
    them null.  A transport that never replays is passed through.  There is no
    watermark, because queue partitions are far apart in time and a valid late
    record would be lost.
    """
    if not transport.replays:
        return stream
    # Times travel as text: pandas would turn them into local times, which can be ambiguous.
    times = [f.name for f in stream.schema if isinstance(f.dataType, T.TimestampType)]
    plain = stream.withColumns({name: F.unix_micros(name).cast("string") for name in times})
    blocks = plain.withColumn("block", F.shiftright("msg_offset", BLOCK_BITS)).groupBy("partition_id", "block")
    found = blocks.applyInPandasWithState(
        _unseen, T.StructType([*plain.schema, T.StructField("block", T.LongType())]),
        "starts array<int>, ends array<int>", "append", GroupStateTimeout.NoTimeout)
    return (found.withColumns({name: F.timestamp_micros(F.col(name).cast("long")) for name in times})
            .select(*stream.columns))


def check_losses(spark: SparkSession, transport, queue: str, checkpoint: str) -> None:
    """Raise, or warn, if records have left the queue before the job under ``checkpoint`` read them.

    Compares, for each partition that the job has read from, the offset that it
    wants next with the lowest one still held.  A transport that never replays
    keeps no offsets to compare: a broker's source checks for itself, and nothing
    expires from a folder that only this library writes.
    """
    if not transport.replays or not path_exists(spark, f"{checkpoint}/commits/0"):
        return
    seen = F.col("key.block") * BLOCK_OFFSETS + F.element_at("value.groupState.ends", -1)
    read = spark.read.format("statestore").load(checkpoint).groupBy("key.partition_id").agg(F.max(seen).alias("wanted"))
    held = transport.read_batch(spark, queue).groupBy("partition_id").agg(F.min("msg_offset").alias("lowest"))
    lost = held.join(read, "partition_id").where("lowest > wanted")
    count, records = lost.agg(F.count("*"), F.sum(F.col("lowest") - F.col("wanted"))).first()
    if count:
        message = f"up to {records} records of {count} partitions of queue {queue!r} were lost before they were read"
        if transport.fail_on_data_loss:
            raise RuntimeError(message)
        log.warning(message)
        warnings.warn(message, stacklevel=2)
