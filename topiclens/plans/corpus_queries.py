"""Queries over the landed text files ``corpus_files (file_id, path, body, modified_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.functions.text import remove_stop_words as drop_stop, strip_punctuation as strip_marks
from topiclens.operators import review
from topiclens.operators import words as W
from topiclens.operators.lexicon import keyword_index
from topiclens.plans import jobs
from topiclens.plans.tables import corpus_files, lexicon
from topiclens.schemas import RELEVANCE_REPORT, WORD_MESSAGE
from topiclens.session import scratch_dir
from topiclens.sources.queues import FolderQueues

# --- reference SQL ---------------------------------------------------------

# Lines: bodies split at CR LF, CR or LF; a final line end adds no line.
_LINES_CTE = r"""
split AS (SELECT file_id, path,
            CASE WHEN body = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS arr
          FROM corpus_files),
lines AS (SELECT file_id, path, generate_subscripts(arr, 1) AS line_no, unnest(arr) AS value FROM split),
pieces AS (SELECT file_id, path, line_no,
             CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ' '), ' ') END AS words FROM lines)"""

SOURCE_FILE_NAME_SQL = r"""
SELECT file_id, regexp_extract(path, '([^/]*)$', 1) AS source FROM corpus_files"""

DUPLICATE_SOURCE_NAMES_SQL = r"""
SELECT source, count(*)::BIGINT AS nbr_files
FROM (SELECT regexp_extract(path, '([^/]*)$', 1) AS source FROM corpus_files)
WHERE NOT (starts_with(source, '_') OR starts_with(source, '.')) GROUP BY source HAVING count(*) >= 2"""

SPLIT_WORDS_SQL = "WITH" + _LINES_CTE + """
SELECT file_id, line_no::INTEGER AS line_no, words FROM pieces"""

FLATTEN_WORDS_SQL = "WITH" + _LINES_CTE + """
SELECT file_id, line_no::INTEGER AS line_no, word
FROM (SELECT file_id, line_no, unnest(words) AS word FROM pieces) WHERE word <> ''"""

INGEST_FILES_TO_WORD_QUEUE_SQL = "WITH" + _LINES_CTE + r""",
named AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS source, words FROM pieces)
SELECT source, word FROM (SELECT source, unnest(words) AS word FROM named)
WHERE word <> '' AND NOT (starts_with(source, '_') OR starts_with(source, '.'))"""

PUBLISH_WORD_MESSAGES_SQL = INGEST_FILES_TO_WORD_QUEUE_SQL

PUBLISHED_COUNT_SQL = ("WITH words AS (" + INGEST_FILES_TO_WORD_QUEUE_SQL +
                       ")\nSELECT count(*)::BIGINT AS nbr_published FROM words")

BATCH_REPORTS_FROM_FILES_SQL = "WITH" + _LINES_CTE + r""",
named AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS source, words FROM pieces),
words AS (SELECT source, word FROM (SELECT source, unnest(words) AS word FROM named)
          WHERE word <> '' AND NOT (starts_with(source, '_') OR starts_with(source, '.'))),
idx AS (SELECT word, list_sort(list(topic)) AS topics
        FROM (SELECT topic, unnest(keywords) AS word FROM lexicon) GROUP BY word),
hits AS (SELECT source, word, topics FROM words JOIN idx USING (word)),
sw AS (SELECT DISTINCT source, word FROM hits),
n AS (SELECT source, count(*) AS n FROM sw GROUP BY source),
k AS (SELECT source, topic, count(DISTINCT word) AS k
      FROM (SELECT source, word, unnest(topics) AS topic FROM hits) GROUP BY source, topic),
membership AS (SELECT source, topic FROM k JOIN n USING (source) WHERE k::DOUBLE / n > 0.6),
nn AS (SELECT count(*) AS nn FROM n),
g AS (SELECT word, count(*) AS g FROM sw GROUP BY word),
p AS (SELECT topic, word, count(*) AS p FROM sw JOIN membership USING (source) GROUP BY topic, word),
b AS (SELECT topic, count(*) AS b FROM membership GROUP BY topic)
SELECT topic, word, p::DOUBLE / b AS presence_rate_in_belonged_sources,
       1 - p::DOUBLE / b AS absence_rate_in_belonged_sources,
       (g - p)::DOUBLE / nullif(nn - b, 0) AS presence_rate_in_non_belonged_sources
FROM p JOIN g USING (word) JOIN b USING (topic), nn"""

FALSE_POSITIVES_IN_CONTEXT_SQL = "WITH" + _LINES_CTE + r""",
named AS (SELECT file_id, line_no, regexp_extract(path, '([^/]*)$', 1) AS source,
            list_filter(words, lambda w: w <> '') AS words FROM pieces),
placed AS (SELECT *, generate_subscripts(words, 1) AS word_no, unnest(words) AS word FROM named
           WHERE NOT (starts_with(source, '_') OR starts_with(source, '.'))),
idx AS (SELECT word, list(topic) AS topics FROM (SELECT topic, unnest(keywords) AS word FROM lexicon) GROUP BY word),
hits AS (SELECT * FROM placed JOIN idx USING (word)),
n AS (SELECT source, count(DISTINCT word) AS n FROM hits GROUP BY source),
k AS (SELECT source, topic, count(DISTINCT word) AS k
      FROM (SELECT source, word, unnest(topics) AS topic FROM hits) GROUP BY source, topic),
membership AS (SELECT source, topic FROM k JOIN n USING (source) WHERE k::DOUBLE / n > 0.6)
SELECT file_id, line_no::INTEGER AS line_no, word_no::INTEGER AS word_no, source, word, topic,
       array_to_string(words[greatest(word_no - 5, 1):word_no + 5], ' ') AS context
FROM hits JOIN membership USING (source) WHERE NOT list_contains(topics, topic)"""

# --- entry points ----------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.file_lines(corpus_files(spark, tables_dir))


def _pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.split_words(_lines(spark, tables_dir))


def source_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file with its source name, the last segment of its path."""
    return W.file_sources(corpus_files(spark, tables_dir))


def duplicate_source_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several visible files, which later stages merge."""
    visible = W.visible_files(corpus_files(spark, tables_dir))
    return (visible.groupBy("source").agg(F.count(F.lit(1)).alias("nbr_files"))
            .where(F.col("nbr_files") >= 2))


def lowercase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line lower-cased: ``file_id, line_no, value``."""
    return W.lowercase_lines(_lines(spark, tables_dir))


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split on the space character: ``file_id, line_no, words``."""
    return _pieces(spark, tables_dir)


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines with the six punctuation marks removed from each piece and edges trimmed."""
    return _pieces(spark, tables_dir).withColumn("words", strip_marks(F.col("words")))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines without the default English stop words (case-insensitive)."""
    return _pieces(spark, tables_dir).withColumn("words", drop_stop(F.col("words")))


def flatten_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty piece: ``file_id, line_no, word``."""
    return W.flatten_words(_pieces(spark, tables_dir))


def extract_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word extraction with lower-casing, punctuation and stop-word removal all on."""
    return W.corpus_words(corpus_files(spark, tables_dir), lowercase=True, strip=True, drop_stop_words=True)


def tokenize_column_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with ``value`` replaced in place by the feature tokenizer's tokens."""
    return W.tokenize_in_place(_lines(spark, tables_dir), "value")


def _ingest_to_scratch(spark: SparkSession, tables_dir: str) -> tuple[FolderQueues, int]:
    transport = FolderQueues(scratch_dir(spark, "queues"))
    count = jobs.ingest_files(corpus_files(spark, tables_dir), transport)
    return transport, count


def _read_back_words(spark: SparkSession, transport: FolderQueues) -> DataFrame:
    from topiclens.operators.records import decode_records

    return decode_records(transport.read_batch(spark, "words"), WORD_MESSAGE, keep=[])


def ingest_files_to_word_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job (flags off) into a folder queue and read the words back."""
    transport, _ = _ingest_to_scratch(spark, tables_dir)
    return _read_back_words(spark, transport)


def publish_word_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the corpus words as keyless JSON messages and decode them back."""
    transport = FolderQueues(scratch_dir(spark, "queues"))
    jobs.publish_words(W.corpus_words(corpus_files(spark, tables_dir)), transport, "words")
    return _read_back_words(spark, transport)


def published_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages the ingest job published, observed during the publish."""
    _, count = _ingest_to_scratch(spark, tables_dir)
    return spark.range(1).select(F.lit(count).cast("bigint").alias("nbr_published"))


def batch_reports_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three reports straight from the files and return the relevance report."""
    out = scratch_dir(spark, "reports")
    jobs.batch_reports_from_files(corpus_files(spark, tables_dir), lexicon(spark, tables_dir), out)
    return jobs.read_report(spark, out, RELEVANCE_REPORT)


def false_positives_in_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every false positive of the landed files, with its place and the words around it."""
    return review.false_positives_in_context(corpus_files(spark, tables_dir), keyword_index(lexicon(spark, tables_dir)))
