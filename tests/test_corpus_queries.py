"""Text queries against DuckDB SQL, or a plain-Python restatement where SQL differs
from the JVM's string rules (lower-casing, white space)."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StopWordsRemover

from topiclens.plans import corpus_queries as Q
from tests.compare import assert_same, rows_of_spark

SQL_CASES = [
    (Q.source_file_name, Q.SOURCE_FILE_NAME_SQL),
    (Q.duplicate_source_names, Q.DUPLICATE_SOURCE_NAMES_SQL),
    (Q.split_words, Q.SPLIT_WORDS_SQL),
    (Q.flatten_words, Q.FLATTEN_WORDS_SQL),
    (Q.ingest_files_to_word_queue, Q.INGEST_FILES_TO_WORD_QUEUE_SQL),
    (Q.publish_word_messages, Q.PUBLISH_WORD_MESSAGES_SQL),
    (Q.published_count, Q.PUBLISHED_COUNT_SQL),
    (Q.batch_reports_from_files, Q.BATCH_REPORTS_FROM_FILES_SQL),
    (Q.false_positives_in_context, Q.FALSE_POSITIVES_IN_CONTEXT_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), tables_dir, sql)


# --- plain-Python restatement of the text rules ----------------------------

def py_lines(body):
    if body == "":
        return []
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", body))


def py_split(line):
    # Java's String.split(" "): trailing empty pieces dropped.
    pieces = line.split(" ")
    while pieces and pieces[-1] == "" and len(pieces) > 1:
        pieces.pop()
    if pieces == [""] and line != "":
        return []
    return pieces


def py_strip(word):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", re.sub(r"[,.!?:;]", "", word))




def _files(tables_dir):
    return pq.read_table(f"{tables_dir}/corpus_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def stop_words(spark):
    return {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}


def _per_line(tables_dir, fn):
    out = Counter()
    for f in _files(tables_dir):
        for i, line in enumerate(py_lines(f["body"]), start=1):
            out[(f["file_id"], i, fn(line))] += 1
    return out


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_lowercase_lines(spark, request, which):
    d = request.getfixturevalue(which)
    assert rows_of_spark(Q.lowercase_lines(spark, d)) == _per_line(d, str.lower)


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_strip_punctuation(spark, request, which):
    d = request.getfixturevalue(which)
    want = _per_line(d, lambda line: tuple(py_strip(w) for w in py_split(line)))
    assert rows_of_spark(Q.strip_punctuation(spark, d)) == want


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_remove_stop_words(spark, request, which, stop_words):
    d = request.getfixturevalue(which)
    want = _per_line(d, lambda line: tuple(w for w in py_split(line) if w.lower() not in stop_words))
    assert rows_of_spark(Q.remove_stop_words(spark, d)) == want


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_tokenize_column_in_place(spark, request, which):
    d = request.getfixturevalue(which)

    def tokens(line):
        pieces = re.split(r"[ \t\n\x0b\f\r]", line.lower())
        while len(pieces) > 1 and pieces[-1] == "":
            pieces.pop()
        return tuple(pieces) if pieces != [""] or line == "" else ()

    df = Q.tokenize_column_in_place(spark, d)
    assert df.columns == ["file_id", "line_no", "value"]
    assert rows_of_spark(df) == _per_line(d, tokens)


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_extract_words(spark, request, which, stop_words):
    d = request.getfixturevalue(which)
    want = Counter()
    for f in _files(d):
        source = f["path"].rsplit("/", 1)[-1]
        if source.startswith(("_", ".")):
            continue
        for line in py_lines(f["body"]):
            for w in py_split(line.lower()):
                w = py_strip(w)
                if w and w.lower() not in stop_words:
                    want[(source, w)] += 1
    got = rows_of_spark(Q.extract_words(spark, d))
    assert got == want
