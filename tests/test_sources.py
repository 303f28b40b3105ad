"""Landed-file ingest, queue transports and the archive reader."""

from collections import Counter

from topiclens.operators.records import decode_records
from topiclens.plans import jobs
from topiclens.schemas import HITS, WORD_MESSAGE
from topiclens.session import scratch_dir
from topiclens.sources.archive import load_hits
from topiclens.sources.files import scan_text
from topiclens.sources.queues import FolderQueues, KafkaQueues


def land(tmp_path):
    # Made-up landed files: mixed line ends, a space in a name, hidden and empty files.
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "a b.txt").write_bytes(b"x y\r\nred\rz\n")
    (tmp_path / "b" / "a b.txt").write_bytes(b"red  tide")
    (tmp_path / "b" / "_lock.txt").write_bytes(b"hidden words")
    (tmp_path / "b" / ".marker").write_bytes(b"hidden")
    (tmp_path / "b" / "empty.txt").write_bytes(b"")
    return str(tmp_path)


def test_scan_text_lines_and_sources(spark, tmp_path):
    root = land(tmp_path)
    rows = Counter(tuple(r) for r in scan_text(spark, f"{root}/*/*").collect())
    assert rows == Counter({("a%20b.txt", "x y"): 1, ("a%20b.txt", "red"): 1, ("a%20b.txt", "z"): 1,
                            ("a%20b.txt", "red  tide"): 1})


def test_ingest_text_files_publishes_every_word(spark, tmp_path):
    root = land(tmp_path)
    queues = FolderQueues(scratch_dir(spark, "queues"))
    n = jobs.ingest_text_files(spark, f"{root}/*/*", queues)
    words = decode_records(queues.read_batch(spark, "words"), WORD_MESSAGE, keep=[])
    got = Counter(tuple(r) for r in words.collect())
    assert n == 6
    assert got == Counter({("a%20b.txt", "x"): 1, ("a%20b.txt", "y"): 1, ("a%20b.txt", "red"): 2,
                           ("a%20b.txt", "z"): 1, ("a%20b.txt", "tide"): 1})


def test_kafka_options(spark):
    queues = KafkaQueues("broker:9092", fail_on_data_loss=True)
    opts = queues._reader_options("words", "earliest")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "words",
                    "startingOffsets": "earliest", "failOnDataLoss": "true"}
    assert KafkaQueues("b:1", fail_on_data_loss=False)._reader_options("x", "latest")["failOnDataLoss"] == "false"
    assert not queues.replays


def test_load_hits_of_missing_or_empty_folder_is_empty(spark, tmp_path):
    assert load_hits(spark, str(tmp_path / "missing")).schema == HITS
    (tmp_path / "empty").mkdir()
    df = load_hits(spark, str(tmp_path / "empty"))
    assert df.schema == HITS and df.count() == 0


def test_kafka_rows_map_to_queue_records(spark):
    import datetime as dt

    from topiclens.schemas import QUEUE_RECORD

    # A DataFrame shaped like Spark's Kafka source output, made up for the test.
    kafka_rows = spark.createDataFrame(
        [(None, b'{"source":"s","word":"w"}', "words", 3, 42, dt.datetime(2026, 10, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    records = KafkaQueues._records(kafka_rows)
    assert records.schema == QUEUE_RECORD
    row = records.first()
    assert (row.partition_id, row.msg_offset, bytes(row.value)) == (3, 42, b'{"source":"s","word":"w"}')
