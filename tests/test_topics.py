"""Test topic reads. A mock records the reader calls, so Spark's Kafka connector isn't required."""

from datetime import datetime
from unittest.mock import MagicMock

import pytest

from shiftmetrics.schemas import MESSAGE_SCHEMA
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.sources.topics import KafkaTopic, ParquetTopic, open_topic
from tests.builders import at, make_df
from tests.compare import get_physical_plan, collect_sorted_rows

KAFKA_RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


@pytest.fixture
def kafka_session(spark) -> MagicMock:
    """Return a mock session whose batch and streaming readers load two records with the Kafka source schema."""
    records = [
        (None, b"a.b 1 5", "lines", 3, hour, at(hours=hour), 1) for hour in (0, 1)
    ]
    session = MagicMock()
    for reader in (session.read, session.readStream):
        reader.format().options().load.return_value = make_df(
            spark, records, KAFKA_RECORD_SCHEMA
        )
    return session


def test_open_topic_parses_uris():
    assert open_topic("kafka://a:9092,b:9092/lines") == KafkaTopic(
        "a:9092,b:9092", "lines"
    )
    assert open_topic("hdfs:///dumps/lines") == ParquetTopic("hdfs:///dumps/lines")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_read_starts_at_timestamp_and_uses_message_schema(spark, kafka_session):
    messages_df = KafkaTopic("a:9092", "lines").read(kafka_session, since=at(hours=1))
    kafka_session.read.format.assert_called_with("kafka")
    options = kafka_session.read.format().options.call_args.kwargs
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "a:9092",
        "lines",
    )
    assert options["startingTimestamp"] == "1760922000000"
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert collect_sorted_rows(messages_df) == [
        (1, 3, "lines", None, b"a.b 1 5", at(hours=1), 1)
    ]


@pytest.mark.parametrize(
    ("from_start", "offsets"), [(False, "latest"), (True, "earliest")]
)
def test_kafka_stream_forwards_options_and_hides_them_from_repr(
    kafka_session, from_start, offsets
):
    # Dummy password used only in this test.
    topic = KafkaTopic("a:9092", "lines", {"kafka.ssl.key.password": "made-up"})
    topic.stream(kafka_session, from_start=from_start)
    options = kafka_session.readStream.format().options.call_args.kwargs
    assert (options["startingOffsets"], options["kafka.ssl.key.password"]) == (
        offsets,
        "made-up",
    )
    assert "made-up" not in repr(topic)


def test_parquet_topic_pushes_down_time_filter(spark, awkward_folder):
    recent_df = (
        DataFolder(spark, awkward_folder)
        .topic("metric_messages")
        .read(spark, since=datetime(2025, 10, 27))
    )
    assert "GreaterThanOrEqual(msg_time" in get_physical_plan(recent_df)


def test_parquet_topic_is_read_without_shuffle(spark, sample_folder):
    assert "Exchange" not in get_physical_plan(
        DataFolder(spark, sample_folder).read("metric_messages")
    )
