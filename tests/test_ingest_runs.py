"""Repeated ingest, and report sets, with failures in between."""

import pytest

from topiclens.plans import ingest, jobs, report_sets
from topiclens.schemas import FALSE_POSITIVES_REPORT, HITS, OCCURRENCES_REPORT, RELEVANCE_REPORT, WORD_MESSAGE
from topiclens.plans.stream_queries import read_queue_messages
from topiclens.session import scratch_dir
from topiclens.sources.queues import FolderQueues


@pytest.mark.parametrize("point", ["write_batch_once", "touch"])
def test_a_crash_neither_loses_nor_doubles_files(spark, monkeypatch, point):
    # Made-up files; the second run fails before or after its messages have arrived.
    out = scratch_dir(spark, "ingest")
    queues = FolderQueues(f"{out}/queues")
    files = [(k, f"s3://a/f{k}.txt", f"w{k} w{k}\n") for k in range(6)]
    run = lambda n: ingest.ingest_new_files(
        spark, spark.createDataFrame(files[:n], "file_id long, path string, body string"), queues, f"{out}/ledger")
    words = lambda: sorted(r.word for r in read_queue_messages(spark, queues, "words", WORD_MESSAGE).collect())
    assert (run(2), run(2)) == (4, 0)

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(FolderQueues if point == "write_batch_once" else ingest, point, fail)
        with pytest.raises(OSError):
            run(4)
    before = {(r.partition_id, r.msg_offset) for r in queues.read_batch(spark, "words").collect()}
    assert run(6) == (8 if point == "write_batch_once" else 4)
    assert words() == sorted(f"w{k}" for k in range(6) for _ in range(2))
    # What had arrived before the crash is not written again.
    assert before <= {(r.partition_id, r.msg_offset) for r in queues.read_batch(spark, "words").collect()}
    assert run(6) == 0


def test_readers_keep_a_whole_set_after_a_failed_run(spark, monkeypatch):
    out = scratch_dir(spark, "sets")
    with pytest.raises(FileNotFoundError):
        report_sets.read_current_report(spark, out, RELEVANCE_REPORT)
    hits = lambda *words: spark.createDataFrame([("s", word, ["t"]) for word in words], HITS)
    read = lambda: [report_sets.read_current_report(spark, out, name).count()
                    for name in (OCCURRENCES_REPORT, FALSE_POSITIVES_REPORT, RELEVANCE_REPORT)]
    report_sets.publish_reports(hits("a"), out)
    assert read() == [1, 0, 1]
    write = jobs.write_report

    def fail_on_relevance(df, path):
        if path.endswith(RELEVANCE_REPORT):
            raise OSError("made up for the test")
        write(df, path)

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "write_report", fail_on_relevance)
        with pytest.raises(OSError):
            report_sets.publish_reports(hits("a", "b"), out)
    assert read() == [1, 0, 1]
    report_sets.publish_reports(hits("a", "b", "c"), out)
    assert read() == [3, 0, 3]
