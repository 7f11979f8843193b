"""Point-in-time lookups of groups and shifts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import week_hour
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.ordered import assign_balanced_blocks, runs
from shiftmetrics.operators.records import (
    latest_group,
    parse_node_records,
    explode_shift_hours,
)
from shiftmetrics.workspace import materialize

_MAX_SLICES = 100_000


def build_group_periods(spec_messages: DataFrame) -> DataFrame:
    """Build the ``grupo`` history of each ``nodo``, with ``valid_from``, ``valid_to`` (null if current) and ``block``."""
    records = parse_node_records(spec_messages)
    updates = records.groupBy("nodo", F.col("msg_time").alias("ts")).agg(
        latest_group().alias("grupo")
    )
    periods = runs(assign_balanced_blocks(updates, ["nodo"], ["ts"]), ["nodo"], "grupo")
    return periods.selectExpr(
        "nodo", "grupo", "first_ts AS valid_from", "next_ts AS valid_to", "block"
    )


class SpecTimeline:
    """As-of joins against the spec topic, implemented as equi-joins to avoid sorting the input by time.

    Most rows are newer than their node's last group change and use its current group. For older rows, a node's
    history is bucketed into as many equal-width time slices as it has periods. Each row then joins only to the
    periods in its own slice, about two on average, regardless of how often the node changed groups.
    """

    def __init__(self, messages: DataFrame):
        self.messages = messages

    def with_group(
        self, df: DataFrame, known_at: str, default: str | None = None
    ) -> DataFrame:
        """Add ``grupo``: the latest group published for ``nodo`` as of ``known_at``, or ``default`` if there is none."""
        as_of = F.col(known_at)
        is_current = as_of >= F.col("current_since")
        sliced = self._current.attach(df).withColumn(
            "slice", F.when(~is_current, _slice_index(known_at))
        )
        joined = self._past.attach(
            sliced, where=(F.col("valid_from") <= as_of) & (as_of < F.col("valid_to"))
        )
        group = F.when(is_current, F.col("current_group")).otherwise(F.col("grupo"))
        return joined.select(
            *df.columns, F.coalesce(group, F.lit(default)).alias("grupo")
        )

    def per_shift(self, df: DataFrame, at: str, known_at: str) -> DataFrame:
        """Left join each row to every ``turno`` on duty at ``at`` and published as of ``known_at``."""
        is_published = F.col("known_since") <= F.col(known_at)
        joined = self._calendar.attach(
            df.withColumn("week_hour", week_hour(at)), where=is_published
        )
        return joined.select(*df.columns, "turno")

    @cached_property
    def _periods(self) -> DataFrame:
        return materialize(build_group_periods(self.messages))

    @cached_property
    def _current(self) -> Lookup:
        history_micros = F.unix_micros(F.max("valid_from")) - F.unix_micros(
            F.min("valid_from")
        )
        current_groups = self._periods.groupBy("nodo").agg(
            F.max("valid_from").alias("current_since"),
            F.max_by("grupo", "valid_from").alias("current_group"),
            (history_micros / F.least(F.count("*"), F.lit(_MAX_SLICES)) + 1).alias(
                "slice_micros"
            ),
        )
        return Lookup.of(current_groups, "nodo")

    @cached_property
    def _past(self) -> Lookup:
        closed_periods = self._current.attach(
            self._periods.filter(F.col("valid_to").isNotNull())
        )
        slices = F.explode(
            F.sequence(_slice_index("valid_from"), _slice_index("valid_to"))
        ).alias("slice")
        return Lookup.of(
            closed_periods.select("nodo", slices, "grupo", "valid_from", "valid_to"),
            "nodo",
            "slice",
        )

    @cached_property
    def _calendar(self) -> Lookup:
        shift_hours = (
            explode_shift_hours(self.messages)
            .groupBy("week_hour", "turno")
            .agg(F.min("known_since").alias("known_since"))
        )
        return Lookup.of(shift_hours, "week_hour")


def _slice_index(ts_col: str) -> Column:
    return F.floor(F.unix_micros(ts_col) / F.col("slice_micros"))
