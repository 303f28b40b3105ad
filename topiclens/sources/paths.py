"""Path checks through the Hadoop file system of the session (any scheme Spark reads)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def matches(spark: SparkSession, glob: str) -> list[str]:
    """The names of the files and folders that match ``glob``, sorted."""
    fs, hpath = _fs_and_path(spark, glob)
    return sorted(found.getPath().getName() for found in fs.globStatus(hpath) or [])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one left by an earlier attempt)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()
