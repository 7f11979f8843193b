"""Root cause ranking for incidents, covering the affected node's indicators and peers with similar anomalies.

Causes tend to appear at the onset of an incident, so only the hours around a ticket's opening are searched, and
z-scores are down-weighted by their distance from the opening hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOUR, add_seconds, floor_time
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.learning.surprise import HISTORY_HOURS, compute_level_z_scores
from shiftmetrics.operators.labels import Specs
from shiftmetrics.operators.lookup import Lookup
from shiftmetrics.operators.series import compute_hourly_levels
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.workspace import materialize

# Z-score weights, keyed by the offset in hours from the ticket's opening hour.
ONSET_WEIGHTS = {-2: 0.5, -1: 1.0, 0: 1.0, 1: 0.7, 2: 0.4}


def rank_causes(
    tickets: DataFrame, samples: DataFrame, specs: Specs, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` candidate causes of each ``kind`` per ticket, with the supporting series and hour.

    * An *indicator* of the ticket's node is scored by its maximum weighted absolute z-score; below about 2 is normal.
    * A *peer* (another node in the group) is a candidate if an indicator moved in the same direction on both nodes.
      Its score is the geometric mean of the two nodes' weighted absolute z-scores.
    * A ticket whose node has no scorable samples in the onset window gets a single row of kind *no evidence*.

    Scores are maxima, so every overall top candidate is also a top candidate in some hour. Pre-filtering each hour
    to its top candidates is therefore exact, and avoids joining every ticket to every node of a large group.
    """
    tickets = specs.with_group(
        tickets.select("ticket_id", "nodo", "opened_at"), default=None
    )
    evidence = materialize(
        compute_level_z_scores(_get_levels_around_onset(tickets, samples, specs))
        .filter("surprise IS NOT NULL")
        .selectExpr(
            "nodo",
            "indicador",
            "hour",
            "abs(surprise) AS score",
            "signum(surprise) AS sign",
        )
    )
    node_evidence = Lookup.of(_explode_onset_hours(tickets), "nodo", "hour").attach(
        evidence, "inner"
    )
    indicators = materialize(
        _select_strongest_evidence(
            node_evidence, "indicador", F.col("score") * F.col("weight")
        )
    )

    join_keys = ["grupo", "indicador", "sign", "hour"]
    deviations = specs.with_group(evidence, default=None).filter(
        "grupo IS NOT NULL AND score > 0"
    )
    # Keep one extra row, since the ticket's own node may be in the top N.
    top_nodes = Lookup.of(
        _top_n_per_group(deviations, join_keys, "nodo", top_n + 1).drop("place"),
        *join_keys
    )
    symptoms = indicators.drop("hour", "weight").withColumnsRenamed(
        {"nodo": "patient", "score": "own_score"}
    )
    matches = top_nodes.attach(
        _explode_onset_hours(symptoms), "inner", where=F.col("nodo") != F.col("patient")
    )
    peers = _select_strongest_evidence(
        matches, "nodo", F.sqrt(F.col("own_score") * F.col("score") * F.col("weight"))
    )

    def build_ranking(
        candidates: DataFrame, kind: str, candidate_col: str
    ) -> DataFrame:
        direction = (
            F.when(F.col("sign") > 0, "up")
            .when(F.col("sign") < 0, "down")
            .otherwise("level")
        )
        ranked = _top_n_per_group(candidates, ["ticket_id"], candidate_col, top_n)
        annotated = ranked.withColumns(
            {"kind": F.lit(kind), "fecha": hour_label("hour"), "direction": direction}
        )
        return annotated.select(
            "ticket_id",
            "kind",
            "place",
            "nodo",
            "indicador",
            "fecha",
            "direction",
            "score",
        )

    unmatched = tickets.join(
        indicators.select("ticket_id").distinct(), "ticket_id", "left_anti"
    )
    unmatched = unmatched.selectExpr(
        "ticket_id", "'no evidence' AS kind", "1 AS place", "nodo"
    )
    candidates = build_ranking(indicators, "indicator", "indicador").unionByName(
        build_ranking(peers, "peer", "nodo")
    )
    return candidates.unionByName(unmatched, allowMissingColumns=True)


def _get_levels_around_onset(
    tickets: DataFrame, samples: DataFrame, specs: Specs
) -> DataFrame:
    """Return hourly levels for the tickets' nodes and their peers over the onset window and its lookback period."""
    peer_key = F.coalesce(
        F.concat(F.lit("group "), "grupo"), F.concat(F.lit("node "), "nodo")
    )
    offsets = F.explode(
        F.sequence(F.lit(min(ONSET_WEIGHTS) - HISTORY_HOURS), F.lit(max(ONSET_WEIGHTS)))
    )
    hours = tickets.withColumns({"circle": peer_key, "offset": offsets}).select(
        "circle",
        add_seconds(floor_time("opened_at", HOUR), F.col("offset") * HOUR).alias(
            "hour"
        ),
    )
    levels = specs.with_group(compute_hourly_levels(samples), default=None).withColumn(
        "circle", peer_key
    )
    return (
        Lookup.of(hours.distinct(), "circle", "hour")
        .attach(levels, "left_semi")
        .drop("circle", "grupo")
    )


def _explode_onset_hours(tickets: DataFrame) -> DataFrame:
    opening_hour = floor_time("opened_at", HOUR)
    onset_hours = [
        F.struct(
            add_seconds(opening_hour, offset * HOUR).alias("hour"),
            F.lit(weight).alias("weight"),
        )
        for offset, weight in ONSET_WEIGHTS.items()
    ]
    return tickets.select("*", F.inline(F.array(*onset_hours)))


def _select_strongest_evidence(
    evidence: DataFrame, candidate_col: str, score: Column
) -> DataFrame:
    """Keep the highest-scoring row for each ticket and candidate."""
    others = [
        name
        for name in evidence.columns
        if name not in ("ticket_id", candidate_col, "score")
    ]
    best = evidence.groupBy("ticket_id", candidate_col).agg(
        F.max(F.struct(score.alias("score"), *others)).alias("best")
    )
    return best.select("ticket_id", candidate_col, "best.*")


def _top_n_per_group(
    scored: DataFrame, keys: Sequence[str], tie_breaker: str, top_n: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), tie_breaker)
    )
    return scored.withColumn("place", rank).filter(F.col("place") <= top_n)


def incident_cause_ranking(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """For each ticket, rank the indicators and the peer nodes that most likely caused it."""
    data = DataFolder(spark, data_dir)
    samples = data.samples()
    return rank_causes(data.read("incident_tickets"), samples, data.specs(), top_n)
