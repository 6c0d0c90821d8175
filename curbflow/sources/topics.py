"""Message topics backed by Kafka or by a directory of Parquet files."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from curbflow.schemas import MESSAGE_SCHEMA
from curbflow.sources.feeds import Feed
from curbflow.sources.folders import Folder
from curbflow.sources.tables import Table

_TOPIC_NAME_PATTERN = re.compile(r"(?!\.\.?\Z)[A-Za-z0-9._-]{1,249}")
_BROKER_PATTERN = re.compile(r"[^\s,]+:([0-9]{1,5})")

# The low bits of `monotonically_increasing_id` hold the row number within a partition.
_ROW_BITS = 33


class Topic(Protocol):
    """A log of messages that one job writes and others consume."""

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        """Publish rows of `msg_key` and `msg_value`. Retries reuse the same `tag`."""

    def subscribe(self) -> DataFrame:
        """Return the messages as a streaming DataFrame with the message schema."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once. Duplicate messages do not affect pairing, and the archive job
    deduplicates them. Offsets are stored in the consumer's checkpoint. `group` is used verbatim as
    the consumer group ID, so concurrent jobs should not share one.
    """

    spark: SparkSession
    brokers: str
    name: str
    group: str | None = None
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None

    def __post_init__(self) -> None:
        for broker in self.brokers.split(","):
            match = _BROKER_PATTERN.fullmatch(broker.strip())
            if not match or not 0 < int(match[1]) < 2**16:
                raise ValueError(f"a broker must be given as host:port, not {broker!r}")
        if not _TOPIC_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(f"{self.name!r} is not a valid topic name")
        if self.group is not None and not self.group.strip():
            raise ValueError("the consumer group must not be blank")
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError("the starting offsets must be 'earliest' or 'latest'")
        if (
            self.max_offsets_per_trigger is not None
            and self.max_offsets_per_trigger < 1
        ):
            raise ValueError("the offsets per trigger must be positive")

    def producer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.name}

    def consumer_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "kafka.group.id": self.group,
            "maxOffsetsPerTrigger": self.max_offsets_per_trigger,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format("kafka").options(**self.producer_options()).save()

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options()
        )
        return from_kafka_records(reader.load())

    def read(self) -> DataFrame:
        options = {"kafka.bootstrap.servers": self.brokers, "subscribe": self.name}
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the message schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "timestamp AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
    )


class FolderTopic:
    """A Parquet-backed topic with exactly-once publishing, for deployments without a broker."""

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ):
        self.table = Table(spark, path)
        self._max_files_per_trigger = max_files_per_trigger

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> FolderTopic:
        """Open a topic, creating it if needed so consumers can start before the first message."""
        Folder(spark, path).create()
        return cls(spark, path)

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        base_offset = self.table.version << _ROW_BITS
        records = messages.selectExpr(
            f"{base_offset}L + monotonically_increasing_id() % {2**_ROW_BITS} AS msg_offset",
            "spark_partition_id() AS msg_partition",
            "current_timestamp() AS msg_time",
            "msg_key",
            "msg_value",
        )
        self.table.append(records, tag)

    def subscribe(self) -> DataFrame:
        spark, path = self.table.spark, self.table.path
        return Feed(
            spark, path, MESSAGE_SCHEMA, "parquet", self._max_files_per_trigger
        ).stream()

    def read(self) -> DataFrame:
        return Feed(self.table.spark, self.table.path, MESSAGE_SCHEMA).read()
