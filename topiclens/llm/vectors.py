"""Vectors as Arrow and numpy see them, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has neither nulls nor infinite or undefined components."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))),
                      F.lit(False))


def on_grid(vector: Column, steps: int) -> Column:
    """Components as whole numbers of ``1/steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(steps)) * c.cast("double")))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of lists of equal length, without nulls, as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def summed(rows: DataFrame, each: Callable[[pa.RecordBatch], np.ndarray], exact: bool) -> list:
    """The sum over all batches of ``rows`` of the flat vector that ``each`` makes of one.

    Every task adds up its own batches first.  Exact sums are of whole numbers and
    may have any size; the list is empty if there are no rows.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = each(batch)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = rows.mapInArrow(add, f"at long, value {'long' if exact else 'double'}")
    value = F.col("value").cast("decimal(38,0)") if exact else F.col("value")
    totals = parts.groupBy("at").agg(F.sum(value).alias("total")).orderBy("at").collect()
    return [int(row.total) if exact else row.total for row in totals]
