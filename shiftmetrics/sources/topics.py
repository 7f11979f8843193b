"""Batch and streaming readers for message topics. All sources return the columns of ``schemas.MESSAGE_SCHEMA``."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics import schemas
from shiftmetrics.functions.clock import epoch_seconds, timestamp_literal

KAFKA_SCHEME = "kafka://"
# Kafka partitions with more records than this are split across tasks, so skew from one producer can't stall a job.
RECORDS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic. ``options`` are passed to Spark's Kafka connector and override the defaults set here."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read all messages in the topic, or only those appended at or after ``since``."""
        records = (
            spark.read.format("kafka").options(**self.reader_options(since)).load()
        )
        return _filter_appended_since(from_kafka_records(records), since)

    def stream(self, spark: SparkSession, *, from_start: bool = False) -> DataFrame:
        """Stream the topic. A new stream starts at the latest offsets, or at the earliest if ``from_start`` is set."""
        options = {
            "startingOffsets": "earliest" if from_start else "latest",
            **self.reader_options(),
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def reader_options(self, since: datetime | None = None) -> dict[str, str]:
        """Build the connector options. If ``since`` is set, older messages are skipped on the broker side."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
        }
        if since is not None:
            options["startingTimestamp"] = str(epoch_seconds(since) * 1000)
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return {**options, **self.options}


@dataclass(frozen=True)
class ParquetTopic:
    """A topic dump stored as a single Parquet file or as a directory that may receive new files."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read all messages in the dump, or only those appended at or after ``since``."""
        messages = (
            spark.read.schema(schemas.MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(self.path)
        )
        return _filter_appended_since(messages, since)

    def stream(self, spark: SparkSession, *, from_start: bool = True) -> DataFrame:
        """Stream messages from all existing files, then from new files as they arrive. ``from_start`` is ignored."""
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        parent_dir, name = posixpath.split(self.path.rstrip("/"))
        path_glob = (
            posixpath.join(parent_dir, f"{{{name}}}")
            if name.endswith(".parquet")
            else self.path
        )
        return (
            spark.readStream.schema(schemas.MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(path_glob)
        )


Topic = KafkaTopic | ParquetTopic


def open_topic(location: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``ParquetTopic`` for any other path."""
    if not location.startswith(KAFKA_SCHEME):
        return ParquetTopic(location, options or {})
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {location!r}")
    return KafkaTopic(servers, name, options or {})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("time_type"),
    )


def filter_appended_until(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the messages appended to the topic at or before ``cutoff``."""
    return messages.filter(F.col("msg_time") <= timestamp_literal(cutoff))


def _filter_appended_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return (
        messages
        if since is None
        else messages.filter(F.col("msg_time") >= timestamp_literal(since))
    )
