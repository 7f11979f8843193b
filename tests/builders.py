"""Builders for small test inputs. Naive datetimes are treated as UTC."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.functions.clock import epoch_seconds
from shiftmetrics.functions.indicators import LOAD
from shiftmetrics.operators.labels import Specs
from shiftmetrics.schemas import MESSAGE_SCHEMA
from shiftmetrics.sources.tables import TABLE_SCHEMAS

MONDAY = datetime(2025, 10, 20)
READING_SCHEMA = "nodo string, indicador string, ts timestamp, valor double"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Message(NamedTuple):
    """A topic message with its payload, arrival time and partition."""

    payload: str | bytes | None
    arrived: datetime = MONDAY
    partition: int = 0


def at(**offset: float) -> datetime:
    """Return ``MONDAY`` plus an offset given as ``timedelta`` keyword arguments."""
    return MONDAY + timedelta(**offset)


def label(ts: datetime) -> str:
    """Format a timestamp as an hour label."""
    return f"{ts:%Y-%m-%dT%H}:00"


def sample(
    node: str,
    value,
    ts: datetime,
    indicator: str = LOAD,
    *,
    delay: float = 1,
    partition: int = 0,
) -> Message:
    """Build a metric message that arrives ``delay`` seconds after its event time."""
    return Message(
        f"{node}.{indicator} {value} {epoch_seconds(ts)}\n",
        ts + timedelta(seconds=delay),
        partition,
    )


def make_batch_row(
    node: str, hour: datetime, avg: float, indicator: str = LOAD, count: int = 1
) -> tuple:
    """Build a batch view row whose min and max equal ``avg``."""
    return label(hour), "day", "web", node, indicator, avg, avg, avg, count


def make_node_record(node: str, group: str | None) -> str:
    """Build the JSON record that assigns a node to a group."""
    return json.dumps({"servidor_nombre": node, "servidor_grupo": group})


def make_shift_record(name: str, start: str, end: str) -> str:
    """Build the JSON record for a shift, with ``start`` and ``end`` in the form "lunes 06:00"."""
    (start_day, start_hour), (end_day, end_hour) = start.rsplit(" ", 1), end.rsplit(
        " ", 1
    )
    return json.dumps(
        {
            "nombre": name,
            "dia_inicio": start_day,
            "hora_inicio": start_hour,
            "dia_fin": end_day,
            "hora_fin": end_hour,
        }
    )


def make_topic_rows(messages: Iterable[Message | str | bytes | None]) -> list[tuple]:
    """Build message table rows with sequential offsets starting at 0."""
    wrapped = (
        message if isinstance(message, Message) else Message(message)
        for message in messages
    )
    return [
        (
            offset,
            partition,
            "topic",
            None,
            payload.encode() if isinstance(payload, str) else payload,
            arrival_ts,
            1,
        )
        for offset, (payload, arrival_ts, partition) in enumerate(wrapped)
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def topic(
    spark: SparkSession, messages: Iterable[Message | str | bytes | None]
) -> DataFrame:
    """Build a DataFrame of topic messages."""
    return make_df(spark, make_topic_rows(messages), MESSAGE_SCHEMA)


def make_specs(spark: SparkSession, *records: Message | str) -> Specs:
    """Load group and shift specs from the given records."""
    return Specs.load(topic(spark, records))


def write_data_folder(path: Path, **tables: list[tuple]) -> str:
    """Write every table to ``path`` as Parquet. Omitted tables are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)
