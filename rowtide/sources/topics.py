"""Change message topics backed by a Kafka cluster or by directories of files.

Both backends provide at-least-once delivery: a publish retried after an interruption resends its
messages, and consumers deduplicate them by position or by version.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.schemas import MESSAGE_SCHEMA, PARTITION
from rowtide.sources.files import Folder, stream_files

_FILE_OPTIONS = {
    "parquet": {},
    # A malformed archive line must fail the job. The default timestamp format drops microseconds.
    "json": {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}

# Cap the messages per Spark task so that a hot Kafka partition is split across tasks.
_MESSAGES_PER_TASK = 200_000
_MESSAGES_PER_CORE = 1_000_000


class Topics(Protocol):
    """Message store interface for the capture job and the loader. Rows use `MESSAGE_SCHEMA`."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each message to its topic, preserving offset order within each key."""

    def stream(
        self,
        topic_names: Sequence[str],
        limit: int | None = None,
        starting_offsets: DataFrame | None = None,
        worth_a_batch: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Stream topics from each partition's `start_offset` in `starting_offsets`.

        Partitions without one start at their earliest offset. A micro-batch has at most `limit`
        messages or files; the default scales with the cluster. `worth_a_batch` is a pair of
        (minimum messages, maximum delay in seconds): a backend that can count its messages delays
        the batch until either threshold is reached.
        """

    def extents(self, topic_names: Sequence[str]) -> DataFrame:
        """Return each partition's `first_offset` (inclusive) and `end_offset` (exclusive)."""


@dataclass(frozen=True)
class FolderTopics:
    """File-backed topics, with one directory of Parquet or JSON Lines files per topic in `path`.

    Also reads files that contain multiple topics identified by a column. Set `nested` to search
    arbitrary subdirectories recursively. Spark uses one staging location for all appends to a
    directory, so only one job may publish at a time.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    nested: bool = False

    def create(self) -> FolderTopics:
        """Create the directory if missing, so a reader can start before the first message."""
        Folder(self.spark, self.path).create()
        return self

    def publish(self, messages: DataFrame) -> None:
        writer = (
            messages.select(MESSAGE_SCHEMA.names)
            .write.mode("append")
            .partitionBy("topic")
        )
        writer.format(self.file_format).options(**_FILE_OPTIONS[self.file_format]).save(
            self.path
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the directory, including redeliveries."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA).format(self.file_format)
        return reader.options(**self._read_options()).load(self.path)

    def stream(
        self,
        topic_names: Sequence[str],
        limit: int | None = None,
        starting_offsets: DataFrame | None = None,
        worth_a_batch: tuple[int, int] | None = None,
    ) -> DataFrame:
        reader_args = MESSAGE_SCHEMA, self.file_format, self._read_options()
        messages = stream_files(
            self.spark, self.path, *reader_args, files_per_batch=limit
        )
        messages = messages.filter(F.col("topic").isin(*topic_names))
        if starting_offsets is None:
            return messages
        in_range = F.col("start_offset").isNull() | (
            F.col("msg_offset") >= F.col("start_offset")
        )
        return (
            messages.join(starting_offsets, list(PARTITION), "left")
            .filter(in_range)
            .select(messages.columns)
        )

    def extents(self, topic_names: Sequence[str]) -> DataFrame:
        messages = self.read().filter(F.col("topic").isin(*topic_names))
        return messages.groupBy(*PARTITION).agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
        )

    def _read_options(self) -> dict[str, str]:
        return {
            **_FILE_OPTIONS[self.file_format],
            "recursiveFileLookup": str(self.nested),
        }


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's `spark-sql-kafka-0-10` package.

    `properties` are passed to the Kafka clients, for example `security.protocol`.
    """

    spark: SparkSession
    brokers: Sequence[str]
    properties: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        to_kafka_rows(messages).write.format("kafka").options(**self._options()).save()

    def stream(
        self,
        topic_names: Sequence[str],
        limit: int | None = None,
        starting_offsets: DataFrame | None = None,
        worth_a_batch: tuple[int, int] | None = None,
    ) -> DataFrame:
        if starting_offsets is not None:
            all_partitions = self.extents(topic_names).join(
                starting_offsets, list(PARTITION), "left"
            )
            starting_offsets = all_partitions.withColumn(
                "start_offset", F.greatest("start_offset", "first_offset")
            )
        options = self.read_options(topic_names, limit, starting_offsets, worth_a_batch)
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def read_options(
        self,
        topic_names: Sequence[str],
        limit: int | None,
        starting_offsets: DataFrame | None,
        worth_a_batch: tuple[int, int] | None = None,
    ) -> dict[str, str]:
        """Build the options for Spark's Kafka source, which takes a start offset per partition."""
        offsets: dict[str, dict[int, int]] = {}
        for row in [] if starting_offsets is None else starting_offsets.collect():
            offsets.setdefault(row.topic, {})[row.msg_partition] = row.start_offset
        if limit is None:
            limit = _MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        options = {
            **self._options(),
            "subscribe": ",".join(topic_names),
            "maxOffsetsPerTrigger": str(max(limit, 1)),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            "startingOffsets": json.dumps(offsets) if offsets else "earliest",
            # Otherwise every restart would fail once retention deletes the checkpointed offsets.
            "failOnDataLoss": "false",
        }
        if worth_a_batch:
            min_messages, max_delay_seconds = worth_a_batch
            options["minOffsetsPerTrigger"] = str(min(min_messages, max(limit, 1)))
            options["maxTriggerDelay"] = f"{max_delay_seconds}s"
        return options

    def extents(self, topic_names: Sequence[str]) -> DataFrame:
        kafka = self.spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            self._client_properties(), deserializer, deserializer
        )
        try:
            partitions = [
                kafka.common.TopicPartition(topic, partition.partition())
                for topic in topic_names
                for partition in consumer.partitionsFor(topic)
            ]
            first_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            rows = [
                (tp.topic(), tp.partition(), first_offsets[tp], end_offsets[tp])
                for tp in partitions
            ]
        finally:
            consumer.close()
        schema = (
            "topic string, msg_partition int, first_offset bigint, end_offset bigint"
        )
        return self.spark.createDataFrame(rows, schema)

    def _client_properties(self) -> dict[str, str]:
        return {**self.properties, "bootstrap.servers": ",".join(self.brokers)}

    def _options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value for name, value in self._client_properties().items()
        }


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Rename and decode the columns of Spark's Kafka source."""
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        "topic",
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Repartition, sort and format messages for Spark's Kafka sink.

    Kafka preserves send order per key, so all messages for a key must be sent by the same task.
    """
    sorted_df = messages.repartition("topic", "msg_key").sortWithinPartitions(
        "msg_offset"
    )
    return sorted_df.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def with_synthetic_positions(df: DataFrame, label: str) -> DataFrame:
    """Assign partitions and offsets to changes that do not come from a log, such as a snapshot.

    Expects one row per `id`. Positions depend only on `label` and the id, so a retried publish is
    detected as a redelivery. Partitions are negative, which avoids collisions with log partitions
    and gives a logged change precedence over a snapshot from the same millisecond.
    """
    digest = hashlib.sha256(label.encode()).digest()
    partition, offset_prefix = (
        int.from_bytes(digest[i : i + 4], "big") >> 2 for i in (0, 4)
    )
    offset = F.col("id").bitwiseXOR(F.lit(offset_prefix << 32))
    return df.withColumns(
        {"msg_partition": F.lit(-1 - partition), "msg_offset": offset}
    )


def with_batch_metadata(messages: DataFrame, label: str) -> DataFrame:
    """Add timestamps and synthetic positions to a batch of messages.

    `label` identifies the snapshot, comparison or statement that produced the batch.
    """
    return with_synthetic_positions(
        messages.withColumn("msg_time", F.timestamp_millis("ts_ms")), label
    )


def publish_batch(topics: Topics, messages: DataFrame, label: str) -> None:
    """Apply `with_batch_metadata` to the messages and publish them."""
    topics.publish(with_batch_metadata(messages, label))
