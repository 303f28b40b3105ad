"""Queries without reference SQL: approximate counts against exact ones, and
message encodings by exact round trip."""

import re

import pytest
from pyspark.sql import functions as F

from topiclens.functions.messages import decode
from topiclens.operators import analytics as A
from topiclens.operators import insights as I
from topiclens.plans import archive_queries as aq
from topiclens.plans import queue_queries as qq
from topiclens.plans.jobs import membership_parts
from topiclens.plans.tables import archived_hits, queue_table
from topiclens.schemas import HITS, MENTION_MESSAGE, WORD_MESSAGE


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_approx_word_presence_within_ten_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {r.word: r.global_nbr_presence for r in aq.word_presence(spark, d).collect() if r.word is not None}
    approx = {r.word: r.approx_sources for r in aq.approx_word_presence(spark, d).collect()}
    assert set(approx) == set(exact)
    for word, g in exact.items():
        assert abs(approx[word] - g) <= 0.1 * g


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_approx_keywords_per_source_within_ten_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {r.source: r.nbr_words_by_source for r in aq.keywords_per_source(spark, d).collect()
             if r.source is not None}
    approx = {r.source: r.approx_words for r in aq.approx_keywords_per_source(spark, d).collect()}
    assert set(approx) == set(exact)
    for source, n in exact.items():
        assert abs(approx[source] - n) <= 0.1 * n


def test_approx_estimates_ignore_repeated_rows(spark, odd_dir):
    hits = archived_hits(spark, odd_dir)
    once = {r.word: r.approx_sources for r in I.approx_word_presence(hits).collect()}
    twice = {r.word: r.approx_sources for r in I.approx_word_presence(hits.unionAll(hits)).collect()}
    assert once == twice


ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})")


def assert_json_text_rules(values):
    for v in values:
        assert not re.search(r"[\x00-\x1f]", v)
        for code in ESCAPE.findall(v):
            assert code == code.upper() and int(code, 16) < 0x20


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_encode_word_messages_round_trip(spark, request, which):
    d = request.getfixturevalue(which)
    encoded = qq.encode_word_messages(spark, d)
    assert encoded.count() == queue_table(spark, d, "word_queue").dropDuplicates(["partition_id", "msg_offset"]).count()
    back = encoded.select("partition_id", "msg_offset", decode(F.col("value"), WORD_MESSAGE).alias("m")).select(
        "partition_id", "msg_offset", "m.source", "m.word")
    assert back.exceptAll(qq.decode_word_messages(spark, d).dropDuplicates(["partition_id", "msg_offset"])).count() == 0
    assert_json_text_rules([r.value for r in encoded.collect()])


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_encode_hit_messages_round_trip(spark, request, which):
    d = request.getfixturevalue(which)
    encoded = qq.encode_hit_messages(spark, d)
    back = encoded.select(decode(F.col("value"), HITS).alias("m")).select("m.*")
    hits = archived_hits(spark, d)
    assert back.exceptAll(hits).count() == 0 and hits.exceptAll(back).count() == 0
    values = [r.value for r in encoded.collect()]
    assert "{}" in values or hits.where("source IS NULL AND word IS NULL AND topics IS NULL").count() == 0
    assert_json_text_rules(values)


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_encode_mention_messages_round_trip(spark, request, which):
    d = request.getfixturevalue(which)
    encoded = qq.encode_mention_messages(spark, d)
    back = encoded.select("partition_id", "msg_offset", decode(F.col("value"), MENTION_MESSAGE).alias("m")).select(
        "partition_id", "msg_offset", "m.source", "m.topic")
    mentions = qq.topic_mentions(spark, d)
    assert back.exceptAll(mentions).count() == 0 and mentions.exceptAll(back).count() == 0
    assert all(v.startswith('{"source":') or v.startswith('{"topic":') for v in (r.value for r in encoded.collect()))


def test_merged_sketches_estimate_the_whole_archive(spark, sf_small):
    hits = archived_hits(spark, sf_small)
    first, second = hits.randomSplit([0.5, 0.5], seed=3)
    merged = I.merge_word_presence_sketches(I.word_presence_sketches(first), I.word_presence_sketches(second))
    approx = {r.word: r.approx_sources for r in merged.collect()}
    exact = {r.word: r.global_nbr_presence for r in aq.word_presence(spark, sf_small).collect() if r.word is not None}
    assert set(approx) == set(exact)
    for word, g in exact.items():
        assert abs(approx[word] - g) <= 0.1 * g


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("lg_k", [I.THETA_LG_K, 6])
def test_approx_topic_word_presence(spark, request, which, lg_k):
    hits = archived_hits(spark, request.getfixturevalue(which))
    summary, membership = membership_parts(hits, 0.6)
    exact = {(r.topic, r.word): r.nbr_presence_in_belonged_sources
             for r in A.topic_word_presence(summary.where("word is not null"), membership).collect()}
    found = {(r.topic, r.word): r.approx_sources
             for r in I.approx_topic_word_presence(hits.unionAll(hits), membership, lg_k).collect()}
    if lg_k == I.THETA_LG_K:  # All sets fit into their sketches.
        assert found == exact
    members = {r.topic: r.nbr_belonged_sources for r in A.sources_per_topic(membership).collect()}
    holders = {r.word: r.global_nbr_presence for r in A.word_presence(summary).collect()}
    # The standard error falls with the root of the sketch's size.
    allowed = 0.05 * 2 ** ((I.THETA_LG_K - lg_k) / 2)
    for topic, word in exact.keys() | found.keys():
        gap = abs(found.get((topic, word), 0) - exact.get((topic, word), 0))
        assert gap <= allowed * max(members[topic], holders[word])
