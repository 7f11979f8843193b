"""Pack document pieces into training sequences with as little padding as possible.

Only the length histogram is collected to the driver, at most one row per length. The plan built from it maps the n-th
piece of each length to a sequence and offset. Spark ranks the pieces and joins them to that plan.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.llm.frames import passthrough_struct, array_literal, checkpoint_frame
from shiftmetrics.llm.packing_plan import Pattern, plan_sequences

# A third of all pieces may be full-length, so lengths are salted for ranking. One task sorts each salt bucket (lane).
_LEAST_LANES, _MOST_PIECES_PER_LANE = 8192, 10_000
_SALTS_PER_GROUP = 32
_OUTPUT_COLUMNS = ("sequence_id", "offset")
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` (gapless from 0) and ``offset`` to ``pieces``, which have ``doc_id``, ``piece``, ``length``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. The result doesn't
    depend on how the input is partitioned. Duplicate rows and rows with null ids are placed like any other.
    A length that is null or not between 1 and ``capacity`` raises ``ValueError``.
    """
    df = checkpoint_frame(
        pieces.select(
            passthrough_struct(pieces, _OUTPUT_COLUMNS), F.col("length").cast("long")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )
    placements = df.sparkSession.createDataFrame(
        list(_iter_placements(plan_sequences(histogram, capacity))), _PLACEMENT_SCHEMA
    )
    return (
        _rank_within_length(
            df.withColumn(
                "lane", _salt_column(salt_counts_by_length(histogram, capacity))
            )
        )
        .join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def salt_counts_by_length(histogram: Mapping[int, int], capacity: int) -> list[int]:
    """Return the number of salts for each length from 0, keeping parallelism high and bucket sizes bounded."""
    pieces_per_salt = min(
        1 + sum(histogram.values()) // _LEAST_LANES, _MOST_PIECES_PER_LANE
    )
    return [
        1 + histogram.get(length, 0) // pieces_per_salt
        for length in range(capacity + 1)
    ]


def _salt_column(salt_counts: list[int]) -> Column:
    return F.pmod(
        F.xxhash64("row.doc_id", "row.piece"),
        array_literal(salt_counts)[F.col("length")],
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a 0-based ``rank`` within each length, using a two-level prefix sum over salts and salt groups."""
    salt_sizes = (
        df.groupBy("length", "lane")
        .count()
        .withColumn("bundle", F.expr(f"lane div {_SALTS_PER_GROUP}"))
    )
    group_sizes = salt_sizes.groupBy("length", "bundle").agg(
        F.sum("count").alias("count")
    )
    salt_offsets = (
        salt_sizes.withColumn(
            "in_bundle", _exclusive_running_count("lane", "length", "bundle")
        )
        .join(
            group_sizes.withColumn(
                "before", _exclusive_running_count("bundle", "length")
            ),
            ["length", "bundle"],
        )
        .selectExpr("length", "lane", "before + in_bundle AS before")
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
    )
    return df.join(salt_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + rank_in_salt - 1
    )


def _exclusive_running_count(order_col: str, *partition_cols: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("count")


def _iter_placements(patterns: Iterable[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_SCHEMA`` row for each length of each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.copies.items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * pattern.sequences, first_sequence, per_sequence, offset
            next_rank[length] += per_sequence * pattern.sequences
            offset += per_sequence * length
        first_sequence += pattern.sequences
