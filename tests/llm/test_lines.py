from collections import defaultdict

import pytest

from topiclens.llm import lines
from tests.llm.samples import documents, texts

SPACE = " \t\n\v\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(made):
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc, text in made.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc)
    gone = {k: max(docs) for k, docs in holders.items() if len(docs) >= 3}
    result = {}
    for doc, text in made.items():
        own = (text or "").split("\n")
        kept = [x for x in own if gone.get(key(x), doc) == doc]
        result[doc] = ("\n".join(kept), len(own), len(own) - len(kept))
    return result


def test_matches_plain_rule_whatever_the_batches(spark):
    made = texts()
    for batches in (1, 5):
        found = lines.drop_common_lines(documents(spark), batches=batches)
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == expected(made)
    assert sum(row[2] for row in expected(made).values()) > 20


def test_no_rows_and_null_ids(spark):
    assert lines.drop_common_lines(documents(spark).limit(0)).count() == 0
    line = "a line that several documents hold"
    docs = spark.createDataFrame([(None, line), (1, line), (2, line), (2, line)], "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.text) for row in lines.drop_common_lines(docs).collect())
    assert found == [(0, ""), (1, ""), (2, line), (2, line)]


def test_text_ids_and_a_failure_half_way(spark, monkeypatch):
    line = "a line that several documents hold"
    docs = spark.createDataFrame([(name, line) for name in "abcde"] + [(None, line)], "doc_id string, text string")
    found = {row.doc_id: row.text for row in lines.drop_common_lines(docs).collect()}
    assert found == {**dict.fromkeys("abcd", ""), "e": line, None: ""}
    tables = len(spark.catalog.listTables())
    monkeypatch.setattr(lines.LineIndex, "common", lambda index: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        lines.drop_common_lines(docs)
    assert len(spark.catalog.listTables()) == tables
