"""End-to-end batch jobs: ingest, analytics and the direct path from files.

The streaming jobs (routing and archiving) live in :mod:`topiclens.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.messages import encode
from topiclens.operators import analytics as A
from topiclens.operators import lexicon as L
from topiclens.operators.words import corpus_words, extract_words
from topiclens.schemas import FALSE_POSITIVES_REPORT, OCCURRENCES_REPORT, RELEVANCE_REPORT, WORDS_QUEUE
from topiclens.session import checkpoint_root
from topiclens.sources.archive import load_hits, write_report
from topiclens.sources.files import scan_text


def publish_words(words: DataFrame, transport, queue: str = WORDS_QUEUE) -> int:
    """Publish ``(source, word)`` rows as JSON messages with no key; return how many.

    The count is observed on the write itself, so the input is read once.
    """
    seen = Observation("published")
    messages = words.select(encode("source", "word").alias("value")).observe(
        seen, F.count(F.lit(1)).alias("nbr_published"))
    transport.write_batch(messages, queue)
    return int(seen.get["nbr_published"])


def ingest_files(files: DataFrame, transport, queue: str = WORDS_QUEUE, lowercase: bool = False,
                 strip: bool = False, drop_stop_words: bool = False) -> int:
    """Ingest job over landed files held as rows ``(file_id, path, body)``.

    Splits every visible file into words (the three flags switch lower-casing,
    punctuation stripping and stop-word removal) and publishes one
    ``{source, word}`` message per word.  Returns the number published.
    """
    words = corpus_words(files, lowercase, strip, drop_stop_words)
    return publish_words(words, transport, queue)


def ingest_text_files(spark: SparkSession, glob: str, transport, queue: str = WORDS_QUEUE,
                      lowercase: bool = False, strip: bool = False, drop_stop_words: bool = False) -> int:
    """Ingest job over files in storage matched by ``glob`` (see :func:`scan_text`)."""
    words = extract_words(scan_text(spark, glob), lowercase, strip, drop_stop_words)
    return publish_words(words, transport, queue)


def membership_parts(hits: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The checkpointed ``(summary, membership)`` of ``hits``.

    Reports use both in several branches, which Spark would otherwise compute
    once for each.  Checkpoints lie in shared storage, so a lost executor costs
    a re-read; Spark removes them with the DataFrames if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_root(hits.sparkSession)
    summary = A.summarize(hits).checkpoint()
    return summary, A.source_topics(A.source_topic_counts(summary), threshold).checkpoint()


def analytics_reports(hits: DataFrame, output_path: str, threshold: float = A.DEFAULT_THRESHOLD) -> None:
    """Write the three reports for ``hits`` under ``output_path``.

    ``key-words-occurrences-nbr`` (source, word, nbr_occurrences),
    ``false-positive`` (source, word, topic) and ``words-relevance`` (topic,
    word and three rates); each folder is replaced.
    """
    summary, membership = membership_parts(hits, threshold)
    write_report(A.keyword_occurrences(summary), f"{output_path}/{OCCURRENCES_REPORT}")
    write_report(A.false_positives(hits, membership), f"{output_path}/{FALSE_POSITIVES_REPORT}")
    write_report(A.keyword_relevance(summary, membership), f"{output_path}/{RELEVANCE_REPORT}")


def analytics_job(spark: SparkSession, hits_path: str, output_path: str,
                  threshold: float = A.DEFAULT_THRESHOLD) -> None:
    """Analytics job: read the archive with its declared schema and write the reports.

    An empty or missing archive gives three empty reports.
    """
    analytics_reports(load_hits(spark, hits_path), output_path, threshold)


def hits_from_words(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Keyword hits ``(source, word, topics)`` of ``(source, word)`` rows."""
    return L.tag_keywords(words, L.keyword_index(lexicon)).select("source", "word", "topics")


def batch_reports_from_files(files: DataFrame, lexicon: DataFrame, output_path: str,
                             threshold: float = A.DEFAULT_THRESHOLD) -> None:
    """Direct batch path from landed files to the three reports, without queues.

    Equal to running ingest (all flags off), routing, archiving and analytics.
    """
    analytics_reports(hits_from_words(corpus_words(files), lexicon), output_path, threshold)


def read_report(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{output_path}/{name}")
