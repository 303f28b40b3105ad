"""Archive reports against their DuckDB reference SQL on the odd and sf0.01 tables."""

import pytest

from topiclens.plans import archive_queries as Q
from tests.compare import assert_same

CASES = [
    (Q.keyword_occurrences, Q.KEYWORD_OCCURRENCES_SQL),
    (Q.keywords_per_source, Q.KEYWORDS_PER_SOURCE_SQL),
    (Q.keywords_per_source_topic, Q.KEYWORDS_PER_SOURCE_TOPIC_SQL),
    (Q.source_count, Q.SOURCE_COUNT_SQL),
    (Q.word_presence, Q.WORD_PRESENCE_SQL),
    (Q.source_topics, Q.SOURCE_TOPICS_SQL),
    (Q.share_above_threshold, Q.SHARE_ABOVE_THRESHOLD_SQL),
    (Q.join_source_totals, Q.JOIN_SOURCE_TOTALS_SQL),
    (Q.sources_per_topic, Q.SOURCES_PER_TOPIC_SQL),
    (Q.membership_threshold_sweep, Q.MEMBERSHIP_THRESHOLD_SWEEP_SQL),
    (Q.keyword_sources_outside_topic, Q.KEYWORD_SOURCES_OUTSIDE_TOPIC_SQL),
    (Q.join_hits_membership, Q.JOIN_HITS_MEMBERSHIP_SQL),
    (Q.off_topic_filter, Q.OFF_TOPIC_FILTER_SQL),
    (Q.false_positives, Q.FALSE_POSITIVES_SQL),
    (Q.join_words_membership, Q.JOIN_WORDS_MEMBERSHIP_SQL),
    (Q.topic_word_presence, Q.TOPIC_WORD_PRESENCE_SQL),
    (Q.join_word_presence, Q.JOIN_WORD_PRESENCE_SQL),
    (Q.join_topic_sizes, Q.JOIN_TOPIC_SIZES_SQL),
    (Q.relevance_rates, Q.RELEVANCE_RATES_SQL),
    (Q.keyword_relevance, Q.KEYWORD_RELEVANCE_SQL),
    (Q.top_relevant_keywords, Q.TOP_RELEVANT_KEYWORDS_SQL),
    (Q.topic_keyword_occurrences, Q.TOPIC_KEYWORD_OCCURRENCES_SQL),
    (Q.source_words, Q.SOURCE_WORDS_SQL),
    (Q.load_archived_hits, Q.LOAD_ARCHIVED_HITS_SQL),
    (Q.source_topics_by_topic_share, Q.SOURCE_TOPICS_BY_TOPIC_SHARE_SQL),
    (Q.keyword_false_positive_rate, Q.KEYWORD_FALSE_POSITIVE_RATE_SQL),
    (Q.retag_archive, Q.RETAG_ARCHIVE_SQL),
    (Q.lexicon_change_impact, Q.LEXICON_CHANGE_IMPACT_SQL),
    (Q.membership_changes, Q.MEMBERSHIP_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), tables_dir, sql)
