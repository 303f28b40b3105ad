"""Queue transports.

A queue is read as records ``(partition_id, msg_offset, value, published_at)``
and written from rows holding a JSON ``value``.  Two transports share that
shape:

* :class:`KafkaQueues` uses Spark's Kafka source and sink (the
  ``spark-sql-kafka`` package must be on the classpath);
* :class:`FolderQueues` keeps each queue as a folder of Parquet records, which
  serves tests, replays of exported broker data and clusters without a broker.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.schemas import QUEUE_RECORD
from topiclens.sources.paths import is_file, matches, path_exists


@dataclass(frozen=True)
class KafkaQueues:
    """Queues on a Kafka broker.

    ``options`` passes further source and sink options through; on a large
    backlog set ``maxOffsetsPerTrigger`` so each micro-batch stays a bounded
    slice of the queue.
    """

    bootstrap_servers: str
    fail_on_data_loss: bool = True
    options: dict = field(default_factory=dict)
    #: Kafka hands each offset to a query once, so streams need no collapsing.
    replays: bool = False

    def _reader_options(self, queue: str, starting: str) -> dict:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": queue,
                "startingOffsets": starting, "failOnDataLoss": str(self.fail_on_data_loss).lower(),
                **self.options}

    @staticmethod
    def _records(df: DataFrame) -> DataFrame:
        return df.select(F.col("partition").cast("int").alias("partition_id"),
                         F.col("offset").alias("msg_offset"), "value",
                         F.col("timestamp").alias("published_at"))

    def read_batch(self, spark: SparkSession, queue: str) -> DataFrame:
        opts = self._reader_options(queue, "earliest")
        return self._records(spark.read.format("kafka").options(**opts).load())

    def read_stream(self, spark: SparkSession, queue: str, starting: str = "earliest",
                    job: str | None = None) -> DataFrame:
        """Stream the queue; a restarted query goes on from its checkpoint, wherever ``starting`` points."""
        opts = self._reader_options(queue, starting)
        return self._records(spark.readStream.format("kafka").options(**opts).load())

    def write_batch(self, messages: DataFrame, queue: str) -> None:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers).option("topic", queue)
         .options(**self.options).save())

    def write_batch_once(self, messages: DataFrame, queue: str, batch_id: int, writer: str) -> None:
        """Publish one micro-batch (Kafka writes are at-least-once)."""
        self.write_batch(messages, queue)

    def holds_batch(self, spark: SparkSession, queue: str, batch_id: int, writer: str) -> bool:
        """Whether a batch has arrived in full; a broker can't tell."""
        return False

    def holds_streams(self, spark: SparkSession, queue: str) -> bool:
        """Whether streaming jobs have written to the queue; a broker can't tell."""
        return False


@dataclass(frozen=True)
class FolderQueues:
    """Queues kept as folders of Parquet records under ``root``.

    ``locations`` maps a queue name to another path (absolute, or relative to
    ``root``), for instance an exported table file.  Every writer has a subfolder
    of its own, so any number of jobs can publish into one queue, and every
    record gets an id of its own.  Nothing is written twice, so by default
    nothing is collapsed; set ``replays`` for data that holds re-read copies of
    records, such as a broker export.
    """

    root: str
    locations: dict = field(default_factory=dict)
    replays: bool = False
    #: Whether records that expired before a copying job read them fail the job, or only raise a warning.
    fail_on_data_loss: bool = True
    #: Upper bound on files per micro-batch (all new files when None).
    max_files_per_trigger: int | None = None

    def location(self, queue: str) -> str:
        loc = self.locations.get(queue, queue)
        return loc if loc.startswith("/") or "://" in loc else f"{self.root.rstrip('/')}/{loc}"

    def read_batch(self, spark: SparkSession, queue: str) -> DataFrame:
        return spark.read.schema(QUEUE_RECORD).option("recursiveFileLookup", True).parquet(self.location(queue))

    def read_stream(self, spark: SparkSession, queue: str, starting: str = "earliest",
                    job: str | None = None) -> DataFrame:
        """Stream the queue from its first record, or with ``latest`` from its present end.

        ``job`` is a folder that the reading job keeps.  Its first start records
        there where each partition begins for it, and later starts use that again,
        wherever ``starting`` points by then.
        """
        if job is None:
            if starting != "earliest":
                raise ValueError("to start anywhere but at the first record, a job needs a folder to remember where")
            return self._stream(spark, queue)
        path = f"{job}/first-offsets"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            held = self.read_batch(spark, queue).where(F.lit(starting == "latest"))
            (held.groupBy("partition_id").agg((F.max("msg_offset") + 1).alias("first_offset"))
             .write.mode("overwrite").parquet(path))
        first = spark.read.schema("partition_id int, first_offset long").parquet(path)
        stream = self._stream(spark, queue).join(first, "partition_id", "left")
        return (stream.where(F.col("first_offset").isNull() | (F.col("msg_offset") >= F.col("first_offset")))
                .select(*QUEUE_RECORD.fieldNames()))

    def _stream(self, spark: SparkSession, queue: str) -> DataFrame:
        loc = self.location(queue)
        if is_file(spark, loc):
            parent, _, name = loc.rpartition("/")
            loc = f"{parent}/{{{name}}}"  # a file source needs a folder or a glob
        reader = spark.readStream.schema(QUEUE_RECORD).option("recursiveFileLookup", True)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(loc)

    @staticmethod
    def _records(messages: DataFrame, writer: str) -> DataFrame:
        """Records with places of their own.

        Each task of a writer fills a partition.  Offsets start with the second of
        writing, so that they only grow even if two writers share a partition.
        """
        partition = F.hash(F.lit(writer)).bitwiseXOR(F.spark_partition_id()).bitwiseAND((1 << 31) - 1)
        row = F.monotonically_increasing_id().bitwiseAND((1 << 31) - 1)
        return messages.select(
            partition.cast("int").alias("partition_id"),
            F.shiftleft(F.unix_seconds(F.current_timestamp()), 31).bitwiseOR(row).alias("msg_offset"),
            F.col("value").cast("binary").alias("value"),
            F.current_timestamp().alias("published_at"))

    def write_batch(self, messages: DataFrame, queue: str) -> None:
        writer = f"publish-{uuid.uuid4().hex}"
        self._records(messages, writer).write.parquet(f"{self.location(queue)}/{writer}")

    def write_batch_once(self, messages: DataFrame, queue: str, batch_id: int, writer: str) -> None:
        """Publish one micro-batch of the job that ``writer`` names, replacing an earlier attempt at it."""
        own = self._batch(batch_id, writer)
        self._records(messages, own).write.mode("overwrite").parquet(f"{self.location(queue)}/{own}")

    @staticmethod
    def _batch(batch_id: int, writer: str) -> str:
        return f"stream-{hashlib.sha256(writer.encode()).hexdigest()[:32]}/{batch_id}"

    def holds_batch(self, spark: SparkSession, queue: str, batch_id: int, writer: str) -> bool:
        """Whether a batch of :meth:`write_batch_once` has arrived in full."""
        return path_exists(spark, f"{self.location(queue)}/{self._batch(batch_id, writer)}/_SUCCESS")

    def read_batch_of(self, spark: SparkSession, queue: str, batch_id: int, writer: str) -> DataFrame:
        """The records of one batch of :meth:`write_batch_once`."""
        return spark.read.schema(QUEUE_RECORD).parquet(f"{self.location(queue)}/{self._batch(batch_id, writer)}")

    def holds_streams(self, spark: SparkSession, queue: str) -> bool:
        """Whether streaming jobs have written to the queue."""
        return bool(matches(spark, f"{self.location(queue)}/stream-*"))
