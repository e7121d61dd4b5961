"""Message topics backed by a Kafka broker or a directory of Parquet files.

Both are read with the envelope schema, so jobs are independent of the backend.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltide.functions.times import from_instant
from calltide.schemas import ENVELOPE_SCHEMA
from calltide.session import get_batch_bytes
from calltide.sources.commits import MicroBatch, CommitLog
from calltide.sources.parquet import write_parquet

# Default maximum messages per batch, and messages per file for topics read without a limit.
MAX_MESSAGES = 120
BULK_SEGMENT_SIZE = 1_000_000

# Number of low bits monotonically_increasing_id uses for a row's position within its partition.
_POSITION_BITS = 33


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def read_stream(self, max_messages: int | None = MAX_MESSAGES) -> DataFrame:
        """Stream messages from the earliest offset, with at most ``max_messages`` per batch."""

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        """Publish rows of ``msg_key`` and ``msg_value``; ``batch`` identifies their micro-batch."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, which must be on the classpath.

    ``options`` are passed to the connector: for example, ``minPartitions`` spreads a few topic
    partitions over many tasks. Published batches are recorded in the ``sent_log`` directory and
    skipped on restart. Delivery is at-least-once: the connector is not transactional, so a task
    retry or a crash before a batch is recorded can still produce duplicates.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    sent_log: str | None = None

    def source_options(self, max_messages: int | None = None) -> dict[str, str]:
        rate_limit = (
            {} if max_messages is None else {"maxOffsetsPerTrigger": str(max_messages)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self) -> DataFrame:
        return kafka_to_envelopes(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def read_stream(self, max_messages: int | None = MAX_MESSAGES) -> DataFrame:
        options = self.source_options(max_messages)
        return kafka_to_envelopes(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        if batch is None or self.sent_log is None:
            self._send(messages)
        elif not (
            commit_log := CommitLog(self.spark, self.sent_log, is_topic=True)
        ).holds(batch):
            with commit_log.adding(batch):
                self._send(messages)

    def _send(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.save(format="kafka", **self.sink_options())


def kafka_to_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the envelope schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        from_instant("timestamp").alias("msg_timestamp"),
        F.col("timestampType").alias("timestamp_type"),
    )


class FolderTopic:
    """A topic backed by a directory of Parquet files. Each batch is published exactly once.

    Each task writes its own topic partition to avoid a shuffle; offsets increase within a
    partition, with gaps between commits. Readers consume whole files, so ``segment_messages``, the
    maximum messages per file, is also the smallest batch limit they can request. It is fixed by
    the first commit. Use hundreds of thousands for bulk data.
    """

    def __init__(
        self, spark: SparkSession, path: str, segment_messages: int = MAX_MESSAGES
    ):
        self._spark = spark
        self._commits = CommitLog(spark, path, is_topic=True)
        metadata = self._commits.latest().notes
        self.segment_messages = metadata.get("segment_messages", segment_messages)
        self._commits.root.make_folder()

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(ENVELOPE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self._commits.root))

    def read_stream(self, max_messages: int | None = MAX_MESSAGES) -> DataFrame:
        root = self._commits.root
        segment_size = self.segment_messages
        if max_messages is None:
            rate_limit = {"maxBytesPerTrigger": get_batch_bytes(self._spark)}
        elif max_messages >= segment_size:
            rate_limit = {"maxFilesPerTrigger": max_messages // segment_size}
        else:
            raise ValueError(
                f"{root} cannot be read in batches below {segment_size} messages"
            )
        reader = self._spark.readStream.schema(ENVELOPE_SCHEMA)
        return reader.options(recursiveFileLookup=True, **rate_limit).parquet(str(root))

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        commit_number = self._commits.latest().number + 1
        position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
        envelope_columns = {
            "msg_offset": position + (commit_number << _POSITION_BITS),
            "msg_partition": F.spark_partition_id(),
            "topic": F.lit(self._commits.root.name),
            "msg_timestamp": from_instant(F.current_timestamp()),
            "timestamp_type": F.lit(0),
        }
        self.restore(messages.withColumns(envelope_columns), batch)

    def restore(self, envelopes: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append archived messages, preserving their partitions, offsets and timestamps."""
        if self._commits.holds(batch):
            return
        with self._commits.adding(batch) as (commit, staging_path):
            segment_size = commit.notes.setdefault(
                "segment_messages", self.segment_messages
            )
            write_parquet(
                envelopes.select(*ENVELOPE_SCHEMA.names),
                str(staging_path),
                maxRecordsPerFile=segment_size,
            )
