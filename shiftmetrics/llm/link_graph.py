"""Compute host trust and distrust scores with personalised PageRank over the link graph.

Trust propagates from trusted seeds along outgoing links (Gyöngyi et al., "TrustRank", VLDB 2004). Distrust propagates
backwards from blocked seeds to the hosts that link to them (Krishnan and Raj, "Anti-Trust Rank", AIRWeb 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.frames import checkpoint_frame, checkpoint_with_metrics


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3
) -> DataFrame:
    """Return the ``trust`` and ``distrust`` scores of every ``host`` reachable from a seed.

    ``edges`` must have ``source`` and ``target`` columns; duplicates, self-loops and nulls are ignored. ``seeds`` must
    have ``host`` and a boolean ``trusted`` column.

    Each seed starts with a rank of 1, and each host splits a ``damping`` fraction of its incoming mass evenly among its
    neighbours. This is PageRank in units of one seed's restart mass, so thresholds are independent of graph size.
    Only rank deltas are propagated, until their sum over all hosts is at most ``tolerance`` in one iteration. The sum
    is used because many small deltas can accumulate at a single host. At convergence, the ranks are underestimated by
    at most ``tolerance * damping / (1 - damping)`` in total.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    propagation_edges = _build_propagation_edges(edges)
    ranks = checkpoint_frame(
        seeds.select("host", "trusted")
        .dropna()
        .distinct()
        .selectExpr("*", "1D AS rank", "1D AS fresh")
    )
    total_delta = 1.0
    while total_delta > tolerance:
        contributions = propagation_edges.join(
            ranks.filter("fresh > 0"), ["host", "trusted"]
        ).select(
            F.col("receiver").alias("host"),
            "trusted",
            (damping * F.col("fresh") / F.col("fan_out")).alias("fresh"),
        )
        combined = ranks.withColumn("fresh", F.lit(0.0)).unionByName(
            contributions.withColumn("rank", F.col("fresh"))
        )
        updated_ranks = combined.groupBy("host", "trusted").agg(
            F.sum("rank").alias("rank"), F.sum("fresh").alias("fresh")
        )
        ranks, metrics = checkpoint_with_metrics(updated_ranks, gain=F.sum("fresh"))
        total_delta = metrics["gain"] or 0.0
    return ranks.groupBy("host").agg(
        F.expr("sum(if(trusted, rank, 0D)) AS trust"),
        F.expr("sum(if(trusted, 0D, rank)) AS distrust"),
    )


def _build_propagation_edges(edges: DataFrame) -> DataFrame:
    """Build forward edges for trust and reverse edges for distrust, each with its sender's out-degree (``fan_out``)."""
    links = edges.select("source", "target").filter("source != target").distinct()
    bidirectional_sql = "stack(2, source, true, target, target, false, source) AS (host, trusted, receiver)"
    propagation_edges = checkpoint_frame(links.selectExpr(bidirectional_sql))
    # Checkpoint before the join so Spark can split partitions skewed by hosts with very high in-degree.
    out_degrees = checkpoint_frame(
        propagation_edges.groupBy("host", "trusted").agg(F.count("*").alias("fan_out"))
    )
    return checkpoint_frame(propagation_edges.join(out_degrees, ["host", "trusted"]))
