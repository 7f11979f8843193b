"""Detect each series' sampling interval and its changes over time, and measure sample completeness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import (
    DAY,
    add_seconds,
    seconds_between,
    steps_since_epoch,
)
from shiftmetrics.operators.lines import arrived_within, parse_samples
from shiftmetrics.operators.ordered import runs, so_far
from shiftmetrics.operators.series import SERIES_BLOCK_SECONDS, pack_timestamps
from shiftmetrics.schemas import SERIES_KEY
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize

_PERIOD_COLUMNS = ("from_ts", "to_ts", "interval_seconds", "usual_seconds")


def find_cadences(samples: DataFrame, min_stable_gaps: int = 6) -> DataFrame:
    """Return one row per series and constant-interval period, with the ``share`` of expected samples that ``arrived``.

    A new period starts when ``min_stable_gaps`` consecutive equal gaps differ from the current interval, so missing
    samples and short bursts don't start one. A series that never stabilises has a single period using its most
    frequent gap, ``usual_seconds``. Each gap adds ``gap / interval`` to ``expected``, rounded, with a minimum of one.
    """
    gaps = _compute_sample_gaps(samples)
    # Replicate each period into every block it overlaps, so gaps can be matched to it without a range join.
    first_block, last_block = (
        steps_since_epoch(bound, SERIES_BLOCK_SECONDS) for bound in ("from_ts", "to_ts")
    )
    blocks = F.explode(F.sequence(first_block, last_block)).alias("block")
    period_markers = _periods(gaps, min_stable_gaps).select(
        *SERIES_KEY,
        blocks,
        F.col("from_ts").alias("ts"),
        F.struct(*_PERIOD_COLUMNS).alias("period")
    )
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy(
        "ts", F.asc_nulls_first("gap")
    )
    expected_sql = "sum(repeats * greatest(1, (2 * gap + interval_seconds) DIV (2 * interval_seconds))) AS expected"
    return (
        gaps.unionByName(period_markers, allowMissingColumns=True)
        .withColumn(
            "period", F.last("period", ignorenulls=True).over(so_far(block_window))
        )
        .filter("gap IS NOT NULL")
        .select(*SERIES_KEY, "period.*", "gap", "repeats")
        .groupBy(*SERIES_KEY, *_PERIOD_COLUMNS)
        .agg(F.sum("repeats").alias("arrived"), F.expr(expected_sql))
        .withColumn("share", F.col("arrived") / F.col("expected"))
    )


def _compute_sample_gaps(samples: DataFrame) -> DataFrame:
    """Run-length encode the gaps, in seconds, between each series' distinct timestamps.

    Each row represents ``repeats`` consecutive occurrences of ``gap``, starting at ``ts``. A gap that crosses a
    ``block`` boundary always gets its own row.
    """
    change_points_sql = """filter(sequence(0, size(seconds) - 1),
        i -> coalesce(get(seconds, i + 1) - seconds[i] != seconds[i] - get(seconds, i - 1), true)) AS turns"""
    gap_runs_sql = """inline(transform(turns, (i, turn) -> struct(
        timestamp_seconds(seconds[i]) AS ts, get(seconds, i + 1) - seconds[i] AS gap,
        coalesce(get(turns, turn + 1) - i, 1) AS repeats, i = 0 AS opens)))"""
    gap_runs = materialize(
        pack_timestamps(samples)
        .selectExpr("*", change_points_sql)
        .selectExpr(*SERIES_KEY, "block", gap_runs_sql)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    boundary_rows = gap_runs.filter("opens OR gap IS NULL").withColumn(
        "beyond", F.lead("ts").over(series_window)
    )
    cross_block_gaps = (
        boundary_rows.filter("gap IS NULL")
        .withColumn("gap", seconds_between("ts", "beyond"))
        .drop("beyond")
    )
    return gap_runs.union(cross_block_gaps).filter("gap IS NOT NULL").drop("opens")


def _periods(gaps: DataFrame, min_stable_gaps: int) -> DataFrame:
    stable_runs = runs(
        gaps, SERIES_KEY, "gap", least_samples=min_stable_gaps, weight=F.col("repeats")
    )
    stable_runs = stable_runs.selectExpr(*SERIES_KEY, "block", "gap", "first_ts AS ts")
    intervals = materialize(
        runs(stable_runs, SERIES_KEY, "gap").select(
            *SERIES_KEY, "gap", "first_ts", "next_ts"
        )
    )
    ends_at = add_seconds("ts", F.col("gap") * F.col("repeats"))
    series_stats = (
        gaps.groupBy(*SERIES_KEY, "gap")
        .agg(
            F.sum("repeats").alias("uses"),
            F.min("ts").alias("start"),
            F.max(ends_at).alias("end"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.min_by("gap", F.struct(-F.col("uses"), "gap")).alias("usual_seconds"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .join(
            intervals.groupBy(*SERIES_KEY).agg(F.min("first_ts").alias("first_steady")),
            list(SERIES_KEY),
            "left",
        )
    )
    return series_stats.join(
        intervals.hint("merge"), list(SERIES_KEY), "left"
    ).withColumns(
        {
            "from_ts": F.when(
                F.col("first_ts") > F.col("first_steady"), F.col("first_ts")
            ).otherwise(F.col("start")),
            "to_ts": F.coalesce("next_ts", "end"),
            "interval_seconds": F.coalesce("gap", "usual_seconds"),
        }
    )


def series_cadence(
    spark: SparkSession, data_dir: str, tolerance: int = 30 * DAY
) -> DataFrame:
    """Find each series' sampling intervals over time, and the share of expected samples that arrived.

    Covers both local and remote nodes. Samples whose event time and arrival time differ by more than ``tolerance``
    seconds are ignored.
    """
    data = DataFolder(spark, data_dir)
    messages = data.read("metric_messages").union(data.read("remote_messages"))
    return find_cadences(parse_samples(messages).filter(arrived_within(tolerance)))
