"""Label batch and streaming rows consistently with their node's group and the active shifts."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOURS_PER_WEEK, week_hour
from shiftmetrics.operators.lookup import Lookup, estimate_size_in_bytes
from shiftmetrics.operators.records import (
    COVERED_HOURS,
    latest_group,
    parse_spec_fragments,
)
from shiftmetrics.schemas import UNASSIGNED
from shiftmetrics.workspace import materialize_with_metrics


@dataclass(frozen=True)
class Specs:
    """A snapshot of the node groups and shift calendar from the spec topic.

    ``groups`` maps each specified ``nodo`` to its current ``grupo``. ``calendar`` has one row per ``week_hour`` and
    active ``turno``, which avoids range joins; ``wrapped`` flags rows that only carry over from the previous week.
    """

    groups: Lookup
    calendar: Lookup

    @classmethod
    def load(cls, spec_messages: DataFrame) -> "Specs":
        """Materialize both lookup tables and measure their sizes in a single pass over the messages."""
        # Each fragment yields one row for its node ("covered" is null) and one row per hour that its shift covers.
        covered_expr = f"explode(array_append(coalesce({COVERED_HOURS}, array()), CAST(NULL AS INT))) AS covered"
        specs_df = (
            parse_spec_fragments(spec_messages)
            .selectExpr("*", covered_expr)
            .groupBy(
                F.expr("if(covered IS NULL, nodo, NULL) AS nodo"),
                F.expr(f"covered % {HOURS_PER_WEEK} AS week_hour"),
                F.expr("if(covered IS NULL, NULL, nombre) AS turno"),
            )
            .agg(
                latest_group().alias("grupo"),
                F.expr(f"min(covered) >= {HOURS_PER_WEEK} AS wrapped"),
            )
        )
        is_node = "nodo IS NOT NULL"
        is_shift = "turno IS NOT NULL"
        specs_df, sizes = materialize_with_metrics(
            specs_df,
            nodes=estimate_size_in_bytes(specs_df, is_node),
            shifts=estimate_size_in_bytes(specs_df, is_shift),
        )
        return cls(
            Lookup(
                specs_df.filter(is_node).select("nodo", "grupo"),
                ("nodo",),
                sizes["nodes"],
            ),
            Lookup(
                specs_df.filter(is_shift).select("week_hour", "turno", "wrapped"),
                ("week_hour",),
                sizes["shifts"],
            ),
        )

    def without_wrap(self) -> "Specs":
        """Return a copy with shifts truncated at Sunday midnight, matching how older views were labelled."""
        return replace(
            self,
            calendar=replace(
                self.calendar, rows=self.calendar.rows.filter("NOT wrapped")
            ),
        )

    def with_group(self, df: DataFrame, default: str | None = UNASSIGNED) -> DataFrame:
        """Add ``grupo``: the group of each row's ``nodo``, falling back to ``default``."""
        return _with_default(self.groups.attach(df), "grupo", default)

    def per_shift(
        self, df: DataFrame, at: str, default: str | None = UNASSIGNED
    ) -> DataFrame:
        """Emit each row once per ``turno`` active at the time in column ``at``, or once with ``default`` if none is."""
        joined = self.calendar.attach(df.withColumn("week_hour", week_hour(at)))
        return _with_default(joined.drop("week_hour", "wrapped"), "turno", default)

    def label(
        self, df: DataFrame, at: str, default: str | None = UNASSIGNED
    ) -> DataFrame:
        """Apply both ``with_group`` and ``per_shift``."""
        return self.per_shift(self.with_group(df, default), at, default)

    def with_shifts(self, df: DataFrame, at: str) -> DataFrame:
        """Add ``turnos``: a sorted, possibly empty array of the shifts active at the time in column ``at``."""
        return self.with_roster(df.withColumn("week_hour", week_hour(at))).drop(
            "week_hour"
        )

    def with_roster(self, df: DataFrame) -> DataFrame:
        """Add ``turnos``: a sorted, possibly empty array of the shifts active in each row's ``week_hour``."""
        rosters = self.calendar.rows.groupBy("week_hour").agg(
            F.sort_array(F.collect_list("turno")).alias("turnos")
        )
        joined = replace(self.calendar, rows=rosters).attach(df)
        return joined.withColumn("turnos", F.coalesce("turnos", F.array()))


def _with_default(df: DataFrame, column: str, default: str | None) -> DataFrame:
    return df if default is None else df.fillna({column: default})
