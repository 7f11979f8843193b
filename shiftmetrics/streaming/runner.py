"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftmetrics.workspace import cached, materialize, new_folder_path

# Called with the micro-batch DataFrame and the batch name.
BatchHandler = Callable[[DataFrame, str], None]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    With ``drain``, the query processes all available data and stops. Otherwise it runs until stopped, triggering a
    micro-batch every ``interval`` (such as "30 seconds") or, if unset, as soon as the previous one finishes.

    Every batch writes one file per state store partition, so ``state_partitions`` should be much lower than a
    batch job's shuffle partition count. It defaults to ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    drain: bool = False
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def drain_afresh(cls, spark: SparkSession) -> "Schedule":
        """Return a schedule that starts from a new checkpoint, processes all available data and stops."""
        parallelism = spark.sparkContext.defaultParallelism
        return cls(
            new_folder_path(spark, "stream-progress"),
            drain=True,
            state_partitions=parallelism,
        )


def start(
    rows: DataFrame,
    handler: BatchHandler,
    schedule: Schedule,
    *,
    stateful: bool = False,
) -> StreamingQuery:
    """Start or resume a streaming query. Set ``stateful`` for aggregations, which run in update output mode.

    A batch replayed after a failure keeps its name, which lets handlers write idempotently.
    The name includes the query ID, so batches from a new query are never mistaken for replays of an old one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Materialize stateful output once, since each action on it would update the state store again.
        handler(
            materialize(batch_df) if stateful else batch_df,
            f"{query_id}-{batch_id:08d}",
        )

    writer = rows.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", schedule.checkpoint
    )
    if schedule.drain:
        writer = writer.trigger(availableNow=True)
    elif schedule.interval:
        writer = writer.trigger(processingTime=schedule.interval)
    if not stateful:
        return writer.start()

    # The query copies the session config when it starts, so the original value can be restored right after.
    conf = rows.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, schedule.state_partitions or original_partitions)
    try:
        return writer.outputMode("update").start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def fan_out(handlers: Sequence[BatchHandler]) -> BatchHandler:
    """Return a handler that passes each micro-batch to all ``handlers``, reading the source only once."""
    if len(handlers) == 1:
        return handlers[0]

    def dispatch_batch(rows: DataFrame, batch: str) -> None:
        with cached(rows):
            for handler in handlers:
                handler(rows, batch)

    return dispatch_batch
