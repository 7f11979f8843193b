"""Raise and clear threshold alerts from a stream of samples.

The only state a rule needs per series is its *streak*: the number of consecutive breaches up to the latest sample.
A streak is the distance to the last non-breaching sample, which window functions can compute block by block. A batch
therefore needs no per-series state machine, and a skewed series is still distributed across tasks.

Streaks follow message order, but a batch may read topic partitions unevenly. Samples are therefore buffered until
every partition has been read past their message time.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftmetrics.functions.clock import HOUR, steps_since_epoch
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.ordered import before, assign_balanced_blocks, so_far
from shiftmetrics.operators.rules import ThresholdRules
from shiftmetrics.schemas import MESSAGE_ID, MESSAGE_ORDER, SAMPLE_SCHEMA, SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.changes import ChangeLog
from shiftmetrics.stores.table import BatchLog
from shiftmetrics.streaming.runner import Schedule, start
from shiftmetrics.workspace import cached, materialize, new_folder_path

# An alert key identifies one rule applied to one series.
_ALERT_KEY = ("rule_id", *SERIES_KEY)
# A backlog is scanned for breaches in periods of this many seconds. Only periods with or right after one are sorted.
_PERIOD_SECONDS = 6 * HOUR
_LOG_COLUMNS = ("rule_id", *MESSAGE_ID, *SERIES_KEY, "ts", "valor", "state")


class AlertLog:
    """A log with one row per raised or cleared alert, plus the state needed to update it incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        buffer_schema = (
            f"rule_id bigint, {SAMPLE_SCHEMA}, hits int, breach boolean, amount bigint"
        )
        streak_schema = "rule_id bigint, nodo string, indicador string, amount bigint"
        progress_schema = "msg_partition bigint, reached bigint"
        self._changes = BatchLog(
            spark, f"{path}/changes", f"rule_id bigint, {SAMPLE_SCHEMA}, state string"
        )
        self._held = ChangeLog(
            spark,
            f"{path}/held",
            buffer_schema,
            _sum_state_deltas,
            sort_by=["msg_time"],
        )
        self._streaks = ChangeLog(
            spark,
            f"{path}/streaks",
            streak_schema,
            _sum_state_deltas,
            sort_by=_ALERT_KEY,
        )
        self._progress = ChangeLog(
            spark,
            f"{path}/progress",
            progress_schema,
            _get_max_offsets,
            sort_by=["msg_partition"],
        )

    def start(
        self,
        metric_stream: DataFrame,
        specs: Specs,
        rules: ThresholdRules,
        schedule: Schedule,
        partitions: Collection[int],
        max_wait: int | None = None,
    ) -> StreamingQuery:
        """Consume the metric topic. List all its ``partitions`` so the watermark waits for those with no messages yet.

        An idle partition stalls the log. With ``max_wait``, the watermark does not wait for a partition that lags the
        leading one by more than that many seconds, and that partition's samples are evaluated on arrival.
        """

        def process_batch(messages: DataFrame, batch: str) -> None:
            buffered = self._held.read(before=batch).drop("amount")
            with cached(messages):
                is_ready = F.unix_micros("msg_time") < self._advance(
                    messages, batch, partitions, max_wait
                )
                incoming = materialize(
                    rules.check(specs.with_group(parse_samples(messages))).select(
                        *buffered.columns
                    )
                )
            changes, streak_deltas = _evaluate_alerts(
                incoming.union(buffered).filter(is_ready),
                self._streaks.read(before=batch),
            )
            self._changes.write_batch(changes, batch)
            self._streaks.write_batch(streak_deltas, batch)
            released = buffered.filter(is_ready).withColumn("amount", F.lit(-1))
            self._held.write_batch(
                incoming.filter(~is_ready)
                .withColumn("amount", F.lit(1))
                .union(released),
                batch,
            )

        return start(metric_stream, process_batch, schedule)

    def logged(self) -> DataFrame:
        """Return finalized state changes, each with the sample that triggered it. Use these for notifications."""
        return self._changes.read().select(*_LOG_COLUMNS)

    def rows(self) -> DataFrame:
        """Return ``logged`` plus the provisional changes that buffered samples will cause unless earlier ones arrive."""
        # A batch writes its progress first and its buffered samples last.
        incomplete_batch = min(
            self._progress.folders().keys() - self._held.folders().keys(), default=None
        )
        pending, _ = _evaluate_alerts(
            self._held.read().drop("amount"),
            self._streaks.read(before=incomplete_batch),
        )
        committed = self._changes.read().filter(
            ~F.col("batch").eqNullSafe(incomplete_batch)
        )
        return committed.select(*_LOG_COLUMNS).union(pending.select(*_LOG_COLUMNS))

    def _advance(
        self,
        messages: DataFrame,
        batch: str,
        partitions: Collection[int],
        max_wait: int | None,
    ) -> int:
        """Record the latest message time read from each partition and return the watermark in epoch microseconds."""
        self._progress.write_batch(
            _get_max_offsets(messages.withColumn("reached", F.unix_micros("msg_time"))),
            batch,
        )
        partition_times = (
            dict.fromkeys(partitions, 0) | dict(self._progress.read().collect())
        ).values()
        min_time = min(partition_times, default=0)
        max_time = max(partition_times, default=0)
        return (
            min_time
            if max_wait is None
            else max(min_time, max_time - max_wait * 1_000_000)
        )


def _get_max_offsets(progress: DataFrame) -> DataFrame:
    return progress.groupBy("msg_partition").agg(F.max("reached").alias("reached"))


def _sum_state_deltas(entries: DataFrame) -> DataFrame:
    """Sum ``amount`` over otherwise identical entries. Ended streaks and released samples net to zero and are dropped."""
    return (
        entries.groupBy(*entries.drop("amount").columns)
        .agg(F.sum("amount").alias("amount"))
        .filter("amount != 0")
    )


def _evaluate_alerts(
    checked_samples: DataFrame, streaks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the alert state changes and streak deltas (``amount``) for the samples, starting from ``streaks``."""
    by_period = checked_samples.withColumn(
        "period", steps_since_epoch("msg_time", _PERIOD_SECONDS)
    )
    candidates = assign_balanced_blocks(
        _find_breach_periods(by_period, streaks).attach(by_period, "inner"),
        _ALERT_KEY,
        MESSAGE_ORDER,
    )
    row_number = F.row_number().over(_block_window())
    numbered = candidates.withColumns(
        {"number": row_number, "calm_number": F.when(~F.col("breach"), row_number)}
    )
    blocks = materialize(_compute_boundary_streaks(numbered))
    streak_deltas = blocks.groupBy(*_ALERT_KEY).agg(
        F.expr("max_by(leaving - opening, block) AS amount")
    )
    return _find_state_changes(numbered, blocks), streak_deltas.filter("amount != 0")


def _find_breach_periods(checked_samples: DataFrame, streaks: DataFrame) -> Lookup:
    """Return each alert key's ``opening`` streak and periods with or right after a breach. Only these can change state."""
    periods = (
        checked_samples.groupBy(*_ALERT_KEY, "period")
        .agg(F.bool_or("breach").alias("holds"))
        .join(streaks.hint("merge"), list(_ALERT_KEY), "left")
        .withColumn(
            "follows",
            F.lag("holds").over(Window.partitionBy(*_ALERT_KEY).orderBy("period")),
        )
        .filter("holds OR coalesce(follows, amount > 0)")
        .selectExpr(*_ALERT_KEY, "period", "coalesce(amount, 0) AS opening")
    )
    return Lookup.of(periods, *_ALERT_KEY, "period", salts=1)


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_ALERT_KEY, "block").orderBy(*MESSAGE_ORDER)


def _compute_boundary_streaks(numbered: DataFrame) -> DataFrame:
    """Compute the streak at the start (``entering``) and end (``leaving``) of each block."""
    alert_window = Window.partitionBy(*_ALERT_KEY).orderBy("block")
    last_non_breach = F.max(F.col("end") - F.col("size") + F.col("calm")).over(
        so_far(alert_window)
    )
    return (
        numbered.groupBy(*_ALERT_KEY, "opening", "block")
        .agg(F.count("*").alias("size"), F.max("calm_number").alias("calm"))
        .withColumn("end", F.sum("size").over(so_far(alert_window)))
        .withColumn(
            "leaving", F.col("end") - F.coalesce(last_non_breach, -F.col("opening"))
        )
        .withColumn(
            "entering", F.coalesce(F.lag("leaving").over(alert_window), "opening")
        )
    )


def _find_state_changes(numbered: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return samples that raise an alert by reaching ``hits`` consecutive breaches, or clear it by ending that streak."""
    last_non_breach = F.coalesce(
        F.max("calm_number").over(before(_block_window())), -F.col("entering")
    )
    streak = F.col("streak_before")
    hits = F.col("hits")
    breach = F.col("breach")
    state = F.when(breach & (streak + 1 == hits), "raised").when(
        ~breach & (streak >= hits), "cleared"
    )
    return (
        numbered.join(
            blocks.select(*_ALERT_KEY, "block", "entering").hint("merge"),
            [*_ALERT_KEY, "block"],
        )
        .withColumn("streak_before", F.col("number") - 1 - last_non_breach)
        .withColumn("state", state)
        .filter("state IS NOT NULL")
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric topic through the alert rules and return one row per raised or cleared alert."""
    data = DataFolder(spark, data_dir)
    log = AlertLog(spark, new_folder_path(spark, "alerts"))
    specs = data.specs()
    rules = ThresholdRules(data.read("threshold_rules"))
    partitions = [
        partition
        for (partition,) in data.read("metric_messages")
        .select("msg_partition")
        .distinct()
        .collect()
    ]
    log.start(
        data.stream("metric_messages"),
        specs,
        rules,
        Schedule.drain_afresh(spark),
        partitions,
    ).awaitTermination()
    return log.rows()
