"""Replay a stored topic incrementally to simulate messages arriving over time."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import timestamp_literal
from shiftmetrics.sources.topics import ParquetTopic, filter_appended_until
from shiftmetrics.workspace import new_folder_path


def replay(
    messages_df: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[tuple[ParquetTopic, datetime | None]]:
    """Append messages to a new topic up to each cutoff time, yielding ``(topic, cutoff)`` after each write.

    Finally, append the remaining messages and yield ``(topic, None)``.
    """
    topic = ParquetTopic(new_folder_path(messages_df.sparkSession, "replay"))
    for cutoff in sorted(cutoffs):
        filter_appended_until(messages_df, cutoff).write.mode("append").parquet(
            topic.path
        )
        messages_df = messages_df.filter(F.col("msg_time") > timestamp_literal(cutoff))
        yield topic, cutoff
    messages_df.write.mode("append").parquet(topic.path)
    yield topic, None
