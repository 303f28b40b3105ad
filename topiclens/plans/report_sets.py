"""The three analytics reports, published as one set.

Each run writes its reports to a folder of its own.  An empty marker file, made
last, tells readers which folder is current, so that they find the reports of one
successful run whatever happens to a later one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from topiclens.operators.analytics import DEFAULT_THRESHOLD
from topiclens.plans.jobs import analytics_reports, read_report
from topiclens.sources.paths import matches, touch


def publish_reports(hits: DataFrame, output_path: str, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Write the three reports for ``hits`` and then make them the current set of ``output_path``.

    Earlier sets stay where they are, for readers that have opened them; one run
    at a time may publish to a path.
    """
    spark, name = hits.sparkSession, uuid.uuid4().hex
    analytics_reports(hits, f"{output_path}/set-{name}", threshold)
    touch(spark, f"{output_path}/current-{len(_published(spark, output_path)) + 1:09d}-{name}")


def read_current_report(spark: SparkSession, output_path: str, report: str) -> DataFrame:
    """A report of the last set that was published in full."""
    published = _published(spark, output_path)
    if not published:
        raise FileNotFoundError(f"no reports have been published to {output_path}")
    return read_report(spark, f"{output_path}/set-{published[-1].rpartition('-')[2]}", report)


def _published(spark: SparkSession, output_path: str) -> list[str]:
    return matches(spark, f"{output_path}/current-*")
