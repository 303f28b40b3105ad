"""The Parquet hit archive and the report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.schemas import HITS


def load_hits(spark: SparkSession, path: str) -> DataFrame:
    """Archived hits ``(source, word, topics)`` with their declared schema.

    Columns bind by name.  ``path`` may be a glob, and folders are read with
    their subfolders.  A missing folder, or one without data files, gives an
    empty DataFrame of the same schema instead of an error.
    """
    try:
        return spark.read.schema(HITS).option("recursiveFileLookup", True).parquet(path)
    except Exception as err:  # an existing folder holding no data files yet
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], HITS)
        raise


def write_report(df: DataFrame, path: str) -> None:
    """Write a report folder, replacing whatever an earlier run left there."""
    df.write.mode("overwrite").parquet(path)


def append_hits(hits: DataFrame, path: str) -> None:
    """Append hit rows as new files of the archive, leaving existing files untouched."""
    hits.select(*HITS.fieldNames()).write.mode("append").parquet(path)
