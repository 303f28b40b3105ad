"""Intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topiclens.session import scratch_dir

#: Spark's setting that removes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class SavedTable:
    """A DataFrame written to a new folder of shared storage and read back as ``rows``.

    Nothing refers to the steps before it, so a lost executor costs no more than
    reading again, and the steps' shuffle files go as soon as the table is
    written; Spark otherwise keeps them until it collects their plans as garbage.
    """

    def __init__(self, df: DataFrame, label: str):
        self.spark, self.path = df.sparkSession, scratch_dir(df.sparkSession, label)
        kept = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(self.path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, kept)
        self.rows = self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the folder, once nothing reads ``rows`` any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
