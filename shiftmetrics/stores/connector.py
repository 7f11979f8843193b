"""An external store accessed through its Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.schemas import MESSAGE_ID, SPEED_COLUMNS, SPEED_VIEW_SCHEMA
from shiftmetrics.stores.table import validate_partitioned_layout

# Key columns are never null. A line that was sent twice has two offsets, so both rows are kept.
DELIVERY_KEY = (*MESSAGE_ID, "shift_key")
DELIVERED_COLUMNS = (*DELIVERY_KEY, *SPEED_COLUMNS)

_DELIVERY_SCHEMA = (
    f"msg_partition bigint, msg_offset bigint, shift_key string, {SPEED_VIEW_SCHEMA}"
)
_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "xml")


@dataclass(frozen=True)
class ConnectorStore:
    """A table backed by any Spark data source, such as Cassandra. The caller supplies all connection options.

    The table must use ``DELIVERY_KEY`` as its primary key. File formats have no keys, so they are partitioned by
    micro-batch instead.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows from the table."""
        schema = _DELIVERY_SCHEMA if self.format.lower() in _FILE_FORMATS else None
        return spark.read.load(format=self.format, schema=schema, **self.options)

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        """Write a micro-batch of speed rows idempotently: a replay after a failure overwrites the same rows."""
        keyed_rows = rows.withColumn(
            "shift_key", F.coalesce("turno", F.lit(""))
        ).select(*DELIVERED_COLUMNS)
        if self.format.lower() in _FILE_FORMATS:
            validate_partitioned_layout(rows.sparkSession, self.options["path"])
            writer = (
                keyed_rows.withColumn("batch", F.lit(batch))
                .write.partitionBy("batch")
                .mode("overwrite")
            )
            writer.options(**self.options).option(
                "partitionOverwriteMode", "dynamic"
            ).save(format=self.format)
        else:
            keyed_rows.write.save(format=self.format, mode="append", **self.options)
