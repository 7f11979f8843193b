"""Join a large, possibly skewed table to a lookup table with few rows per key."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from shiftmetrics.workspace import materialize_with_metrics

# Number of salt buckets per join key when a lookup is too large to broadcast.
NUM_SALTS = 16

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its measured size and join ``keys``.

    The size is measured because Spark's estimate is unavailable for topics and unreliable after parsing and exploding.
    Up to ``spark.sql.autoBroadcastJoinThreshold``, the table is broadcast and the fact side is not shuffled.

    Larger tables are replicated once per salt, and both sides are shuffled by key and salt. This spreads hot keys
    even in stateful streams, where adaptive query execution (AQE) is unavailable. Elsewhere AQE can always split any
    partitions that remain skewed, since no downstream step can rely on the salted partitioning.
    If the table is about as large as the fact side, use one salt and leave skew handling to AQE.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    salts: int = NUM_SALTS

    @classmethod
    def of(cls, df: DataFrame, *keys: str, salts: int = NUM_SALTS) -> "Lookup":
        """Materialize ``df`` and measure its size in a single pass."""
        lookup_df, metrics = materialize_with_metrics(
            df, size=estimate_size_in_bytes(df)
        )
        return cls(lookup_df, keys, metrics["size"], salts)

    def attach(
        self, df: DataFrame, how: str = "left", *, where: Column | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table on its keys and the optional extra condition ``where``.

        ``how`` is left, inner, left_semi or left_anti. The two sides must share no column names except the join keys.
        """
        lookup_df, join_keys, strategy = self.rows, self.keys, "broadcast"
        if self.size_bytes > get_broadcast_threshold(df.sparkSession):
            # Salting by partition ID also spreads identical rows, and is deterministic across task retries.
            df = df.withColumn("_salt", F.spark_partition_id() % self.salts)
            lookup_df = lookup_df.selectExpr(
                "*", f"explode(sequence(0, {self.salts - 1})) AS _salt"
            )
            join_keys, strategy = (*join_keys, "_salt"), "merge"
        aliases = {key: f"_lookup_{key}" for key in join_keys}
        condition = F.expr(
            " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
        )
        if where is not None:
            condition &= where
        return df.join(
            lookup_df.withColumnsRenamed(aliases).hint(strategy), condition, how
        ).drop("_salt", *aliases.values())


def estimate_size_in_bytes(df: DataFrame, where: str = "true") -> Column:
    """Return an aggregate estimating the in-memory size of the rows in ``df`` matching the SQL condition ``where``."""
    terms = [str(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))]
    for field in df.schema:
        text_bytes = f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0L)"
        if isinstance(field.dataType, StringType):
            terms.append(text_bytes)
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"{_FIELD_BYTES} * {text_bytes}")
    return F.expr(f"coalesce(sum(if({where}, {' + '.join(terms)}, 0)), 0)")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasting is switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
