"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm import decontaminate, lines, packing, quality, simhash
from topiclens.llm.queries import tokenizer_file
from topiclens.plans.tables import read_table
from topiclens.session import scratch_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that others hold too; ``n_chars`` follows the text."""
    n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return lines.drop_common_lines(docs).withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, by three-word shingles and two bits."""
    return simhash.keep_one_of_each(docs, shingle_words=3).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no passage of the table ``benchmark`` occurs."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return decontaminate.drop_contaminated(docs, benchmark).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all documents, packed into sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
