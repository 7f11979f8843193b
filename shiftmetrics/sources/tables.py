"""Readers for a data directory containing both topic dumps, both stored views and the operators' tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics import schemas
from shiftmetrics.functions.clock import Period
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.sources.topics import ParquetTopic
from shiftmetrics.stores.views import BatchView, SpeedView

TABLE_SCHEMAS = {
    "metric_messages": schemas.MESSAGE_SCHEMA,
    "remote_messages": schemas.MESSAGE_SCHEMA,
    "spec_messages": schemas.MESSAGE_SCHEMA,
    "batch_store": schemas.BATCH_VIEW_SCHEMA,
    "speed_store": schemas.SPEED_VIEW_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUEST_SCHEMA,
    "incident_tickets": schemas.INCIDENT_TICKET_SCHEMA,
    "threshold_rules": schemas.THRESHOLD_RULE_SCHEMA,
}


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables in ``TABLE_SCHEMAS``, each a Parquet file or directory at ``<path>/<name>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        if TABLE_SCHEMAS[name] == schemas.MESSAGE_SCHEMA:
            return self.topic(name).read(self.spark)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))

    def samples(
        self, *, period: Period | None = None, indicators: Sequence[str] = ()
    ) -> DataFrame:
        """Parse samples from the metric topic, optionally filtered by ``period`` and ``indicators`` masks."""
        return parse_samples(
            self.read("metric_messages"), period=period, indicators=indicators
        )

    def specs(self) -> Specs:
        """Load the node groups and shift calendar from the full spec topic."""
        return Specs.load(self.read("spec_messages"))

    def batch_view(self) -> BatchView:
        """Return the stored batch view of hourly statistics."""
        return BatchView(self.spark, self.location("batch_store"))

    def speed_view(self) -> SpeedView:
        """Return the stored speed view of real-time samples."""
        return SpeedView(self.spark, self.location("speed_store"))

    def topic(self, name: str) -> ParquetTopic:
        """Return a message table as a topic."""
        return ParquetTopic(self.location(name))

    def stream(self, name: str) -> DataFrame:
        """Read a message table as a streaming DataFrame."""
        return self.topic(name).stream(self.spark)
