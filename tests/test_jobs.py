"""The batch and streaming jobs: written reports, reruns and guards."""

import os

import pytest

from topiclens.plans import archive_queries as aq
from topiclens.plans import jobs
from topiclens.plans.tables import table_path
from topiclens.schemas import FALSE_POSITIVES_REPORT, OCCURRENCES_REPORT, RELEVANCE_REPORT
from topiclens.session import scratch_dir
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_analytics_job_writes_three_reports(spark, request, which):
    d = request.getfixturevalue(which)
    out = scratch_dir(spark, "reports")
    jobs.analytics_job(spark, table_path(d, "hit_archive"), out)
    assert_same(jobs.read_report(spark, out, OCCURRENCES_REPORT), d, aq.KEYWORD_OCCURRENCES_SQL)
    assert_same(jobs.read_report(spark, out, FALSE_POSITIVES_REPORT), d, aq.FALSE_POSITIVES_SQL)
    assert_same(jobs.read_report(spark, out, RELEVANCE_REPORT), d, aq.KEYWORD_RELEVANCE_SQL)


def test_reports_are_replaced_on_rerun(spark, sf_small):
    out = scratch_dir(spark, "reports")
    path = table_path(sf_small, "hit_archive")
    jobs.analytics_job(spark, path, out)
    jobs.analytics_job(spark, path, out)
    assert_same(jobs.read_report(spark, out, OCCURRENCES_REPORT), sf_small, aq.KEYWORD_OCCURRENCES_SQL)


def test_quarantine_partitions_the_records(spark, odd_dir):
    from topiclens.plans.queue_queries import quarantine_job
    from topiclens.plans.tables import queue_table

    out = scratch_dir(spark, "quarantine")
    records = queue_table(spark, odd_dir, "word_queue")
    quarantine_job(records, f"{out}/clean", f"{out}/bad")
    clean = spark.read.parquet(f"{out}/clean")
    bad = spark.read.parquet(f"{out}/bad")
    distinct = records.dropDuplicates(["partition_id", "msg_offset"]).count()
    assert clean.count() + bad.count() == distinct
    assert clean.join(bad, ["partition_id", "msg_offset"]).count() == 0
    assert clean.where("source IS NULL OR word IS NULL OR word = ''").count() == 0
    assert os.path.basename(out).startswith("quarantine")
