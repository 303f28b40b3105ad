"""Landed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, glob: str, recursive: bool = False) -> DataFrame:
    """Read every file matching ``glob``, one row per line: ``source, value``.

    Lines end at LF, CR LF or CR; an empty file gives no row.  Files whose base
    name starts with ``_`` or ``.`` are skipped by the file lister.  ``source``
    is the base name as the reader reports it (percent-encoded where needed),
    so files with the same name in different folders share a source.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.text(glob).select(F.col("_metadata.file_name").alias("source"), "value")
