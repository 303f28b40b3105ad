"""Reading the input tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclens.operators.skew import spread_thin_input
from topiclens.schemas import LEXICON, QUEUE_RECORD
from topiclens.sources.archive import load_hits

#: Exported broker tables standing for each queue.
QUEUE_TABLES = {"words": "word_queue", "word_topics": "hit_queue", "file_topic": "mention_queue"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def archived_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_hits(spark, table_path(tables_dir, "hit_archive"))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LEXICON).parquet(table_path(tables_dir, "lexicon"))


def queue_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An exported queue table as records ``(partition_id, msg_offset, value, published_at)``."""
    return spread_thin_input(spark.read.schema(QUEUE_RECORD).parquet(table_path(tables_dir, name)))


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_thin_input(read_table(spark, tables_dir, "corpus_files"))
