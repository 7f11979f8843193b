"""Aggregate a node's series over arbitrary, possibly overlapping periods.

Joining periods directly to readings would duplicate a high-volume node's readings once per period. Instead, each
series block is packed into one row and joined to an array of its node's periods. Binary search locates each period's
bounds, and its statistics combine pre-aggregated *chunks* in the middle with individual readings at both ends. With
this square root decomposition, the cost per period, series and block is O(sqrt(n)) for a block of n readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.series import SERIES_BLOCK_SECONDS, pack_readings
from shiftmetrics.schemas import SERIES_KEY
from shiftmetrics.workspace import materialize

_PERIODS_PER_LIST = 1024
_ARRAY_AGGREGATES = {
    "min": "array_min({})",
    "sum": "aggregate({}, 0D, (total, term) -> total + term)",
    "max": "array_max({})",
}


def aggregate_periods_by_block(
    readings: DataFrame, periods: DataFrame, lead_seconds: int = 0
) -> DataFrame:
    """Compute partial aggregates per period (``nodo``, ``start``, ``end``), ``indicador`` and series block.

    ``lead_avg`` and ``lead_count`` cover the ``lead_seconds`` before the start. Other columns of ``periods`` are
    passed through; group by them and ``indicador`` to merge the partial aggregates. A row flagged ``whole`` is the
    only one in its group and can skip that shuffle.
    """
    blocks = materialize(pack_readings(readings))
    period_lookup = Lookup.of(
        _collect_periods_by_block(periods, blocks, lead_seconds), "nodo", "block"
    )
    bounds_expr = f"""transform(periods, p -> struct(
        p.own, {_count_readings_before("p.lead")} AS lead, {_count_readings_before("p.since")} AS low,
        {_count_readings_before("p.until")} AS high))"""
    partials_expr = f"""transform(filter({bounds_expr}, p -> p.lead < p.high), p -> struct(
        p.own,
        {_fold("min", "p.low", "p.high")} AS min,
        {_mean("p.low", "p.high")} AS avg,
        {_fold("max", "p.low", "p.high")} AS max,
        bigint(p.high - p.low) AS count,
        {_mean("p.lead", "p.low")} AS lead_avg,
        bigint(p.low - p.lead) AS lead_count))"""
    joined = _with_chunk_aggregates(period_lookup.attach(blocks, "inner"))
    return (
        joined.selectExpr(*SERIES_KEY, "whole", f"inline({partials_expr})")
        .select("own.*", "*")
        .drop("own")
    )


def _collect_periods_by_block(
    periods: DataFrame, blocks: DataFrame, lead_seconds: int
) -> DataFrame:
    """Collect the ``periods`` overlapping each ``block`` of a ``nodo``'s readings into arrays of bounded size."""
    extra_cols = [
        column for column in periods.columns if column not in ("nodo", "start", "end")
    ]
    start = _ceil_to_second("start")
    end = _ceil_to_second("end")
    lead_start = start - lead_seconds
    first_block = F.floor(lead_start / SERIES_BLOCK_SECONDS)
    last_block = F.floor((end - 1) / SERIES_BLOCK_SECONDS)
    period = F.struct(
        F.struct(*extra_cols).alias("own"),
        lead_start.alias("lead"),
        start.alias("since"),
        end.alias("until"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("nodo", "block").orderBy("start")
    )
    return (
        periods.filter(start <= end)
        .join(blocks.select("nodo", "block").distinct(), "nodo")
        .filter(F.col("block").between(first_block, last_block))
        .withColumn("list", F.ceil(row_number / _PERIODS_PER_LIST))
        .groupBy("nodo", "block", "list", (first_block == last_block).alias("whole"))
        .agg(F.collect_list(period).alias("periods"))
        .drop("list")
    )


def _with_chunk_aggregates(blocks: DataFrame) -> DataFrame:
    """Add aggregates for each chunk of ``width`` consecutive values, and the descending binary search ``steps``."""
    chunk_expr = "slice(values, place, width)"
    return blocks.selectExpr("*", "int(sqrt(size(values))) AS width").selectExpr(
        "*",
        "transform(sequence(length(bin(size(values))) - 1, 0, -1), bit -> shiftleft(1, bit)) AS steps",
        *(
            f"transform(sequence(1, size(values), width), place -> {template.format(chunk_expr)}) AS chunk_{agg_name}"
            for agg_name, template in _ARRAY_AGGREGATES.items()
        ),
    )


def _count_readings_before(cutoff: str) -> str:
    return f"aggregate(steps, 0, (found, step) -> if(get(seconds, found + step - 1) < {cutoff}, found + step, found))"


def _fold(agg_name: str, low: str, high: str) -> str:
    """Build SQL that applies the aggregate ``agg_name`` to the values in the zero-based range ``[low, high)``."""
    start_chunk = f"int(({low} + width - 1) DIV width)"
    end_chunk = f"int({high} DIV width)"
    slices = f"""concat(
        slice(values, {low} + 1, {start_chunk} * width - {low}),
        slice(chunk_{agg_name}, {start_chunk} + 1, {end_chunk} - {start_chunk}),
        slice(values, {end_chunk} * width + 1, {high} % width))"""
    return _ARRAY_AGGREGATES[agg_name].format(
        f"if({high} - {low} <= width, slice(values, {low} + 1, {high} - {low}), {slices})"
    )


def _mean(low: str, high: str) -> str:
    return f"if({low} < {high}, {_fold('sum', low, high)} / ({high} - {low}), NULL)"


def _ceil_to_second(ts_col: str) -> Column:
    """Convert ``ts_col`` to Unix seconds, rounding up."""
    return F.unix_seconds(ts_col) + (F.pmod(F.unix_micros(ts_col), 1_000_000) > 0).cast(
        "bigint"
    )
