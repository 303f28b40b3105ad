"""Guards on the physical plans: the properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from topiclens.plans import archive_queries as aq
from topiclens.plans import corpus_queries as cq
from topiclens.plans import queue_queries as qq


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|RoundRobinPartitioning|rangepartitioning)", plan))


def test_occurrences_combine_map_side_and_read_two_columns(spark, sf_small):
    plan = plan_of(aq.keyword_occurrences(spark, sf_small))
    assert shuffles(plan) == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<source:string,word:string>" in plan


def test_null_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(aq.source_topics(spark, sf_small))
    assert re.search(r"DataFilters: \[[^\]]*isnotnull\(source", plan)
    assert "partial_collect_set" in plan or "partial_collect" in plan


def test_lexicon_index_is_broadcast_and_words_are_not_shuffled_before_matching(spark, sf_small):
    plan = plan_of(qq.tag_keywords(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    below_join = plan[join_at:]
    # the only shuffles under the join are the input spread and the index build
    assert "hashpartitioning(partition_id" not in below_join


def test_multi_branch_reports_do_not_rescan_the_archive(spark, sf_small):
    plan = plan_of(aq.keyword_relevance(spark, sf_small))
    assert "FileScan" not in plan and "Scan parquet" not in plan
    assert plan.count("Window") <= 1


def test_extraction_keeps_word_tests_out_of_array_lambdas(spark, sf_small):
    plan = plan_of(cq.extract_words(spark, sf_small))
    assert "lambdafunction" not in plan.lower()
    assert "Generate explode" in plan


def test_broadcast_hint_only_below_the_row_bound(spark):
    from topiclens.operators.lexicon import broadcast_if_small

    small = spark.range(5)
    big = spark.range(50)
    other = spark.range(100).withColumnRenamed("id", "k")
    hinted = other.join(broadcast_if_small(small, max_rows=10), other["k"] == F.col("id"))
    unhinted = other.join(broadcast_if_small(big, max_rows=10), other["k"] == F.col("id"))
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in unhinted._jdf.queryExecution().logical().toString().lower()


def test_large_table_is_not_broadcast_for_its_few_rows(spark):
    from topiclens.operators.lexicon import is_small

    wide = spark.range(5).select(F.repeat(F.lit("w"), 1000).alias("text"))
    assert is_small(wide) and not is_small(wide, max_bytes=4000) and is_small(wide.limit(0), max_rows=0)


def test_bitmap_of_a_large_lexicon_drops_words_before_the_shuffle(spark):
    from topiclens.operators.lexicon import likely_keywords, tag_keywords

    index = spark.range(2000).select(F.concat(F.lit("k"), "id").alias("word"), F.array(F.lit("t")).alias("topics"))
    words = spark.range(40000).select("id", F.concat(F.lit("k"), F.col("id") % 20000).alias("word"), F.lit(1).alias("cell"))
    words = words.union(spark.createDataFrame([(-1, None, 1), (-2, "", 1)], words.schema))
    small, large = tag_keywords(words, index), tag_keywords(words, index, max_rows=10)
    assert large.columns == small.columns
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect())) and large.count() == 4000
    likely = likely_keywords(words, index, bits=1 << 14)
    assert likely.join(index, "word").count() == 4000 and likely.count() < 10000
    plan = plan_of(likely)
    assert "BroadcastHashJoin" in plan and shuffles(plan) == 1  # That of the bitmap's own rows.
