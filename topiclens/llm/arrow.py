"""Streaming a table through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def texts_of(batch: pa.RecordBatch, column: int) -> list[bytes]:
    """The UTF-8 bytes of a binary column; a null counts as an empty text."""
    return [value or b"" for value in batch.column(column).to_pylist()]


def utf8(name: str):
    """A text column as its UTF-8 bytes, which Arrow passes to Python undecoded."""
    return F.col(f"`{name}`").cast("binary")


def parts_of(batch: pa.RecordBatch, part_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``part_bytes``, one row at least."""
    rows = max(1, batch.num_rows * part_bytes // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        if part.num_rows > 1 and part.nbytes > 2 * part_bytes:
            yield from parts_of(part, part_bytes)
        else:
            yield part


def map_batches(df: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str, part_bytes: int = 1 << 40) -> DataFrame:
    """Apply ``each`` to every Arrow batch, or to its parts; nothing is kept between them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(each, parts_of(batch, part_bytes))

    return df.mapInArrow(run, schema)
