"""One entry point per operator over a folder of tables.

Each takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet`` whole
and returns a DataFrame.  Texts, spans and tokens are reported by digests, so
that results stay small enough to compare.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm import (centroids, chat, decontaminate, lines, packing, pieces, quality, repeats, simhash,
                           tokens, urls, whitening)
from topiclens.plans.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rule cascade keeps it."""
    return quality.quality_signals(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents packed into sequences of 1,024 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"),
                          tokenizer_file("byte_bpe_50k.json"),
                          content=packing.token_checksum, content_type="bigint")
    return pieces.withColumnRenamed("content", "ids_crc32")


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of what it keeps."""
    kept = lines.drop_common_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are benchmark passages, and of which items."""
    found = decontaminate.find_passages(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of ``turns (conv_id, turn, role, text)``, read back from the formatted conversations."""
    back = (chat.format_conversations(turns)
            .withColumn("turns", chat.read_turns(F.col("formatted")))
            .withColumn("loss", chat.learned_text(F.col("formatted"), F.col("learned"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def url_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    return urls.judge_urls(pages, rules)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier documents, and a digest of the rest."""
    cut = repeats.cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    back = pieces.decode(pieces.encode(read_table(spark, tables_dir, "documents"), model), model)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four main components of the distinct ones, scaled to unit variance."""
    vectors = read_table(spark, tables_dir, "embeddings")
    fitted = whitening.fit(vectors, components=4)
    explained = F.array(*(F.lit(float(variance / fitted.total)) for variance in fitted.variances)).cast("array<double>")
    return (whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every vector, after three rounds, and how tight the clusters are."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found, final = centroids.cluster(vectors, clusters=16, rounds=3, components=64)
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    digests = spark.createDataFrame(
        [(k, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for k, centroid in enumerate(final)],
        "cluster int, centroid_sha256 string")
    clusters = (sums.crossJoin(sums.agg(F.sum("own").alias("every"))).join(digests, "cluster")
                .select("cluster", F.col("own").try_cast("long").alias("cluster_inertia"),
                        F.col("every").try_cast("long").alias("inertia"), "centroid_sha256"))
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
