"""Analytics on random small hit tables against a plain-Python restatement."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from topiclens.operators import analytics as A

SOURCES = st.sampled_from(["s1", "s2", "s3", "S1", None])
WORDS = st.sampled_from(["a", "b", "c", "A", "", None])
TOPICS = st.one_of(st.none(), st.lists(st.sampled_from(["x", "y", "z", None]), max_size=3))
HITS = st.lists(st.tuples(SOURCES, WORDS, TOPICS), max_size=25)


def py_membership(rows, threshold=0.6):
    words, tagged = {}, {}
    for s, w, ts in rows:
        if s is None or w is None:
            continue
        words.setdefault(s, set()).add(w)
        for t in set(ts or []) - {None}:
            tagged.setdefault((s, t), set()).add(w)
    return {(s, t) for (s, t), ws in tagged.items() if len(ws) / len(words[s]) > threshold}


def py_false_positives(rows, members):
    out = Counter()
    for s, w, ts in rows:
        if ts is None:
            continue
        for (ms, t) in members:
            if ms == s and t not in ts:
                out[(s, w, t)] += 1
    return out


def py_relevance(rows, members):
    n_sources = len({s for s, _, _ in rows})
    pairs = {(s, w) for s, w, _ in rows if s is not None and w is not None}
    b = Counter(t for _, t in members)
    g = Counter(w for _, w in pairs)
    p = Counter((t, w) for s, w in pairs for (ms, t) in members if ms == s)
    out = {}
    for (t, w), pc in p.items():
        rest = n_sources - b[t]
        out[(t, w)] = (pc / b[t], 1 - pc / b[t], (g[w] - pc) / rest if rest else None)
    return out


@pytest.fixture(scope="module")
def run(spark):
    def go(rows):
        hits = spark.createDataFrame(rows, "source string, word string, topics array<string>")
        summary = A.summarize(hits)
        membership = A.source_topics(A.source_topic_counts(summary))
        members = {tuple(r) for r in membership.collect()}
        fps = Counter(tuple(r) for r in A.false_positives(hits, membership).collect())
        rel = {(r[0], r[1]): (r[2], r[3], r[4]) for r in A.keyword_relevance(summary, membership).collect()}
        return members, fps, rel
    return go


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=HITS)
def test_analytics_match_bruteforce(run, rows):
    members, fps, rel = run(rows)
    want_members = py_membership(rows)
    assert members == want_members
    assert fps == py_false_positives(rows, want_members)
    want_rel = py_relevance(rows, want_members)
    assert set(rel) == set(want_rel)
    for key, rates in want_rel.items():
        assert rel[key] == pytest.approx(rates, abs=1e-12)


def test_hot_source_with_repeated_rows(spark):
    # One source holds most rows, many of them identical.
    rows = ([("hot", "a", ["x"])] * 9000 + [("hot", "b", ["y"])] * 3000 + [("hot", "c", ["x"])] * 50
            + [("cold", "a", ["x"])])
    hits = spark.createDataFrame(rows, "source string, word string, topics array<string>")
    summary = A.summarize(hits)
    membership = A.source_topics(A.source_topic_counts(summary), 0.5)
    assert {tuple(r) for r in membership.collect()} == {("hot", "x"), ("cold", "x")}
    fps = Counter(tuple(r) for r in A.false_positives(hits, membership).collect())
    assert fps == Counter({("hot", "b", "x"): 3000})
    occ = {(r[0], r[1]): r[2] for r in A.keyword_occurrences(summary).collect()}
    assert occ[("hot", "a")] == 9000
