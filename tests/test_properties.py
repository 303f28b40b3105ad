"""Laws of the analytics, checked on the odd tables (nulls, repeats, dirty topics)."""

from collections import Counter

from pyspark.sql import functions as F

from topiclens.operators import analytics as A
from topiclens.operators import insights as I
from topiclens.plans.tables import archived_hits


def bag(df):
    def h(v):
        return tuple(v) if isinstance(v, list) else (round(v, 12) if isinstance(v, float) else v)
    return Counter(tuple(h(x) for x in r) for r in df.collect())


def relevance_and_membership(hits):
    summary = A.summarize(hits)
    membership = A.source_topics(A.source_topic_counts(summary))
    return bag(membership), bag(A.keyword_relevance(summary, membership))


def test_repeating_rows_changes_neither_membership_nor_relevance(spark, odd_dir):
    hits = archived_hits(spark, odd_dir)
    assert relevance_and_membership(hits) == relevance_and_membership(hits.unionAll(hits))


def test_higher_threshold_never_adds_a_member(spark, odd_dir):
    counts = A.source_topic_counts(A.summarize(archived_hits(spark, odd_dir)))
    sweep = I.membership_threshold_sweep(counts).collect()
    by_threshold = {}
    for r in sweep:
        by_threshold.setdefault(r.threshold, set()).add((r.source, r.topic))
    levels = sorted(by_threshold)
    for low, high in zip(levels, levels[1:]):
        assert by_threshold[high] <= by_threshold[low]
    assert by_threshold.get(0.6, set()) == set(bag(A.source_topics(counts)))


def test_occurrence_counts_add_up_to_rows(spark, odd_dir):
    hits = archived_hits(spark, odd_dir)
    total = A.keyword_occurrences_from_hits(hits).agg(F.sum("nbr_occurrences")).first()[0]
    assert total == hits.count()


def test_false_positives_are_off_topic_pairs_without_topics(spark, odd_dir):
    hits = archived_hits(spark, odd_dir)
    membership = A.source_topics(A.source_topic_counts(A.summarize(hits)))
    pairs = A.off_topic_filter(hits, membership).drop("topics")
    assert bag(pairs) == bag(A.false_positives(hits, membership))


def test_relevance_counts_are_bounded(spark, odd_dir):
    summary = A.summarize(archived_hits(spark, odd_dir))
    membership = A.source_topics(A.source_topic_counts(summary))
    rows = A.join_topic_sizes(summary, membership).collect()
    assert rows
    for r in rows:
        assert 1 <= r.nbr_presence_in_belonged_sources <= min(r.nbr_belonged_sources, r.global_nbr_presence)
