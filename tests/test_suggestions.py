"""Keyword suggestions against a plain computation with exact fractions."""

from collections import defaultdict
from fractions import Fraction

import pytest

from topiclens.functions.text import default_stop_words
from topiclens.operators import insights as I
from topiclens.plans import queue_queries as Q
from topiclens.plans.tables import lexicon


def expected(pairs, topics, k=10):
    words = defaultdict(set)
    for source, word in pairs:
        words[source].add(word)
    listed = set().union(*topics.values())
    excluded = set(default_stop_words())
    result = set()
    for topic, keywords in topics.items():
        members = {s for s, own in words.items()
                   if own & listed and len(own & keywords) / len(own & listed) > 0.6}
        others = words.keys() - members
        if not members or not others:
            continue
        inside, outside = defaultdict(int), defaultdict(int)
        for source, own in words.items():
            for word in own:
                (inside if source in members else outside)[word] += 1
        ranked = sorted((Fraction(outside[w], len(others)) - Fraction(n, len(members)), w)
                        for w, n in inside.items() if w not in listed and w.lower() not in excluded)
        result |= {(topic, rank, w, round(inside[w] / len(members), 9), round(outside[w] / len(others), 9))
                   for rank, (lead, w) in enumerate(ranked[:k], 1) if lead < 0}
    return result


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_suggested_keywords(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    pairs = {(r.source, r.word) for r in Q.decode_word_messages(spark, tables_dir).collect()
             if r.source is not None and r.word}
    topics = {r.topic: set(r.keywords) for r in lexicon(spark, tables_dir).collect()}
    found = [(r[0], r[1], r[2], round(r[3], 9), round(r[4], 9))
             for r in Q.suggest_keywords(spark, tables_dir).collect()]
    assert found and len(found) == len(set(found))
    assert set(found) == expected(pairs, topics)


def test_stop_words_leave_one_row_for_each_source(spark):
    words = spark.createDataFrame(
        [("a", "the"), ("a", "The"), ("a", "of"), ("a", "and"), ("a", "harbour"), ("a", "quay"), ("a", "quay"), ("b", "the"),
         ("b", "is"), ("c", "of"), ("c", "OF"), ("c", None), ("d", "river"), ("d", "quay"), ("e", "harbour"), ("e", "quay")],
        "source string, word string")
    keywords = spark.createDataFrame([("of", ["grammar"]), ("harbour", ["sea"]), ("river", ["land"])],
                                     "word string, topics array<string>")
    pairs = I.blank_stop_words(words, keywords).distinct()
    assert {tuple(r) for r in pairs.collect()} == {
        ("a", None), ("a", "of"), ("a", "harbour"), ("a", "quay"), ("b", None), ("c", "of"), ("c", None),
        ("d", "river"), ("d", "quay"), ("e", "harbour"), ("e", "quay")}
    membership = spark.createDataFrame([("e", "sea"), ("c", "grammar"), ("d", "land")], "source string, topic string")
    found, unblanked = ({tuple(r) for r in I.suggest_keywords(p, membership, keywords).collect()}
                        for p in (pairs, words.distinct()))
    assert found == unblanked == {("sea", 1, "quay", 1.0, 0.5), ("land", 1, "quay", 1.0, 0.5)}
