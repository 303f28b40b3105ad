"""Spreading inputs that arrive in few pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def spread_thin_input(df: DataFrame) -> DataFrame:
    """Spread a batch input that the scan splits into fewer parts than the cluster has cores.

    A table written as one file or row group is read by a single task; a
    round-robin repartition lets every core work on it.  Inputs already split
    at least that finely (any large table) are returned unchanged, so they
    never pay the extra shuffle.
    """
    if df.isStreaming:
        return df
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD view of the plan
        return df
    return df.repartition(parallelism) if splits < parallelism else df
