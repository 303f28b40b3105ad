"""Streaming jobs run to completion equal the batch results stated in SQL."""

import pytest

from topiclens.plans import stream_queries as S
from tests.compare import assert_same

CASES = [
    (S.subscribe_word_queue, S.SUBSCRIBE_WORD_QUEUE_SQL),
    (S.route_word_queue_to_topic_queues, S.ROUTE_WORD_QUEUE_TO_TOPIC_QUEUES_SQL),
    (S.stream_hits_to_queue, S.STREAM_HITS_TO_QUEUE_SQL),
    (S.archive_topic_queues, S.ARCHIVE_TOPIC_QUEUES_SQL),
    (S.stream_drain, S.STREAM_DRAIN_SQL),
    (S.stream_archive_to_parquet, S.STREAM_ARCHIVE_TO_PARQUET_SQL),
    (S.stream_schema_dispatch, S.STREAM_SCHEMA_DISPATCH_SQL),
    (S.stream_resume, S.STREAM_RESUME_SQL),
    (S.stream_keyword_occurrences, S.STREAM_KEYWORD_OCCURRENCES_SQL),
    (S.stream_mention_counts, S.STREAM_MENTION_COUNTS_SQL),
    (S.hourly_topic_hits, S.HOURLY_TOPIC_HITS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), tables_dir, sql)


def test_fan_out_feeds_both_outputs(spark, sf_small):
    rows = {r["queue"]: r["nbr_messages"] for r in S.stream_fan_out(spark, sf_small).collect()}
    hits = S.route_word_queue_to_topic_queues(spark, sf_small).count()
    assert set(rows) == {"word_topics", "file_topic"}
    assert rows["word_topics"] == hits and rows["file_topic"] > 0
