"""Evaluate the machine learning jobs on held-out data and injected faults."""

import logging
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import timestamp_literal
from shiftmetrics.functions.indicators import LOAD, MEMORY_USED
from shiftmetrics.functions.time_labels import hour_label
from shiftmetrics.learning import anomalies, detection
from shiftmetrics.learning.causes import incident_cause_ranking
from shiftmetrics.learning.clusters import cluster_profiles, node_profile_clusters
from shiftmetrics.learning.forecast import forecast_load, load_forecast
from shiftmetrics.learning.suggestion import (
    group_suggestion,
    compute_load_signatures,
    suggest_groups,
)
from shiftmetrics.operators.hourly import deduplicate_hourly_load
from shiftmetrics.sources.tables import DataFolder
from tests.builders import (
    at,
    make_df,
    label,
    make_node_record,
    sample,
    make_topic_rows,
    write_data_folder,
)
from tests.compare import assert_same_rows, collect_sorted_rows, select

FORECAST_CUTOFF = datetime(2025, 10, 20, 2)
DETECTION_CUTOFF = datetime(2025, 10, 26, 2)
LEAK, MISMATCH = at(hours=100), at(hours=60)


@pytest.fixture(scope="module")
def planted_folder(tmp_path_factory) -> str:
    """Write a data folder for eight nodes whose CPU usage correlates with load.

    Two faults are injected: n5 has high load but an idle CPU at ``MISMATCH``, and n0, n1 and n7
    leak memory at ``LEAK``.
    """
    rng, messages = random.Random(13), []
    for node in (f"n{index}" for index in range(8)):
        for ts in (at(hours=hour) for hour in range(120)):
            load = rng.uniform(1, 5)
            load, idle = (
                (4.8, 82)
                if (node, ts) == ("n5", MISMATCH)
                else (load, 100 - 15 * load + rng.gauss())
            )
            memory = (
                900 if node in ("n0", "n1", "n7") and ts == LEAK else rng.gauss(400, 10)
            )
            messages += [
                sample(node, load, ts),
                sample(node, idle, ts, "cpu-0.cpu-idle"),
            ]
            messages.append(sample(node, memory, ts, MEMORY_USED))
    return write_data_folder(
        tmp_path_factory.mktemp("planted"),
        metric_messages=make_topic_rows(messages),
        spec_messages=make_topic_rows(
            make_node_record(f"n{index}", "web" if index < 7 else "db")
            for index in range(8)
        ),
        incident_tickets=[
            (1, "n0", at(hours=100, minutes=20), None, None, None),
            (2, None, LEAK, None, None, None),
        ],
    )


def test_clusters_are_compact_and_centroid_distances_are_correct(spark, sample_folder):
    _, profiles, clusters, distances = map(
        np.array, zip(*collect_sorted_rows(node_profile_clusters(spark, sample_folder)))
    )
    centroids = {
        cluster: profiles[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert set(centroids) <= {0, 1, 2, 3}
    assert np.allclose(profiles.mean(axis=1), 1)
    assert np.allclose(
        distances,
        np.linalg.norm(profiles - [centroids[cluster] for cluster in clusters], axis=1),
    )
    assert np.isclose(distances, min_distances).mean() >= 0.95
    assert (distances**2).sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2


@pytest.mark.parametrize("nodes", [1, 3])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, nodes):
    identical_profiles_df = spark.range(nodes).selectExpr(
        "string(id) AS nodo", "array_repeat(1D, 24) AS profile"
    )
    assert (
        collect_sorted_rows(
            cluster_profiles(identical_profiles_df).select("cluster", "distance")
        )
        == [(0, 0.0)] * nodes
    )


def test_suggestions_outperform_majority_class_baseline(spark, sample_folder, caplog):
    caplog.set_level(logging.INFO, "shiftmetrics")
    rows = collect_sorted_rows(group_suggestion(spark, sample_folder))
    group_counts = Counter(group for _, group, _, _ in rows if group is not None)
    error_count = sum(group not in (None, suggested) for _, group, suggested, _ in rows)
    assert group_counts.total() >= 30
    assert error_count <= (group_counts.total() - max(group_counts.values())) * 2 / 3
    assert all(
        suggested in group_counts and 0 <= confidence <= 1
        for _, _, suggested, confidence in rows
    )
    assert f"labelled={group_counts.total()}" in caplog.text


def test_suggestion_does_not_depend_on_nodes_own_label(spark, sample_folder):
    data = DataFolder(spark, sample_folder)
    nodes_df = data.specs().with_group(
        compute_load_signatures(data.samples(indicators=[LOAD])), default=None
    )
    is_target_node = (
        F.col("nodo")
        == nodes_df.filter("grupo IS NOT NULL").agg(F.min("nodo")).first()[0]
    )
    relabelled_df = nodes_df.withColumn(
        "grupo", F.when(is_target_node, "its very own").otherwise(F.col("grupo"))
    )
    assert_same_rows(
        *(
            suggest_groups(df).filter(is_target_node).drop("grupo")
            for df in (nodes_df, relabelled_df)
        )
    )


def test_forecast_outperforms_mean_baseline(spark, sample_folder):
    means = dict(
        select(
            sample_folder,
            f"""SELECT nodo, avg(avg) FROM trusted_rows WHERE indicador = '{LOAD}' AND hour_start < '{FORECAST_CUTOFF}'
                GROUP BY nodo HAVING count(*) >= 72""",
        )
    )
    rows = collect_sorted_rows(load_forecast(spark, sample_folder))
    errors = [
        (predicted - actual, means[node] - actual)
        for node, _, actual, predicted in rows
        if actual is not None
    ]
    forecast_mae, baseline_mae = np.abs(errors).mean(axis=0)
    assert Counter(row[0] for row in rows) == dict.fromkeys(means, 24)
    assert len(errors) >= 200 and forecast_mae <= 0.8 * baseline_mae


def test_forecast_has_no_lookahead_bias(spark, awkward_folder):
    load_df = deduplicate_hourly_load(
        DataFolder(spark, awkward_folder).read("batch_store")
    )
    input_dfs = (
        load_df,
        load_df.filter(F.col("hour") < timestamp_literal(FORECAST_CUTOFF)),
    )
    with_future_data, without_future_data = (
        collect_sorted_rows(forecast_load(df, FORECAST_CUTOFF).drop("actual"))
        for df in input_dfs
    )
    assert with_future_data and all(np.isfinite(row[2]) for row in with_future_data)
    assert_same_rows(with_future_data, without_future_data)


def test_incident_detection_meets_min_auc_and_saved_model_reproduces_scores(
    spark, sample_folder, tmp_path
):
    model_path = str(tmp_path / "model")
    rows = collect_sorted_rows(
        detection.incident_detection(spark, sample_folder, model_path=model_path)
    )
    positive_scores, negative_scores = (
        np.array([row[3] for row in rows if row[2] is has_incident])
        for has_incident in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50 and all(
        0 <= row[3] <= 1 for row in rows
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75

    # Later samples are excluded, so matching scores also rule out leakage from future data.
    end_time = datetime(2025, 10, 27)
    features_df = detection.build_node_hour_features(
        DataFolder(spark, sample_folder)
        .samples()
        .filter(F.col("ts") < timestamp_literal(end_time))
    )
    rescored_df = detection.score_hours(
        features_df.filter(F.col("hour") >= timestamp_literal(DETECTION_CUTOFF)),
        model_path,
    )
    expected = [
        (node, fecha, score)
        for node, fecha, _, score in rows
        if fecha < label(end_time)
    ]
    assert_same_rows(rescored_df.select("nodo", hour_label("hour"), "score"), expected)


def test_hours_are_labelled_by_overlapping_tickets(spark, awkward_folder):
    expected = select(
        awkward_folder,
        f"""SELECT DISTINCT nodo, fecha, EXISTS (
                SELECT 1 FROM tickets WHERE tickets.nodo = readings.nodo AND opened_at < closed_at
                AND opened_at < date_trunc('hour', ts) + INTERVAL 1 HOUR AND closed_at > date_trunc('hour', ts))
            FROM readings WHERE ts >= '{DETECTION_CUTOFF}'""",
    )
    assert_same_rows(
        detection.incident_detection(spark, awkward_folder).drop("score"), expected
    )


def test_anomaly_scores_are_mahalanobis_distances_over_non_null_signals(spark):
    rng = np.random.default_rng(14)
    signal_names = list(anomalies.SIGNALS)
    values = (
        rng.normal(size=(300, len(signal_names))) + rng.normal(size=(300, 1))
    ) / np.sqrt(2)
    is_present = rng.random(values.shape) > 0.2
    rows = [
        (index, "g", *np.where(is_present[index], row, None))
        for index, row in enumerate(values)
    ]
    signals_df = make_df(
        spark,
        rows,
        ", ".join(
            ["id int", "grupo string", *(f"{name} double" for name in signal_names)]
        ),
    )
    correlations_df = anomalies.fit_correlations(signals_df)

    upper_triangle = np.zeros((len(signal_names), len(signal_names)))
    upper_triangle[np.triu_indices(len(signal_names), 1)] = (
        correlations_df.first().correlations
    )
    corr_matrix = upper_triangle + upper_triangle.T + np.eye(len(signal_names))
    expected = [
        (
            index,
            float(
                np.sqrt(
                    row[mask]
                    @ np.linalg.solve(corr_matrix[np.ix_(mask, mask)], row[mask])
                    / mask.sum()
                )
            ),
        )
        for index, (row, mask) in enumerate(zip(values, is_present, strict=True))
    ]
    assert_same_rows(
        anomalies.score_anomalies(signals_df, correlations_df).select("id", "score"),
        expected,
    )


def test_multivariate_outlier_with_in_range_values_scores_highest(
    spark, planted_folder
):
    scores_df = anomalies.node_anomaly_scores(spark, planted_folder)
    assert scores_df.filter("nodo = 'n5'").orderBy(
        F.desc("score")
    ).first().fecha == label(MISMATCH)


def test_injected_root_cause_and_affected_peer_rank_first(spark, planted_folder):
    candidates = collect_sorted_rows(
        incident_cause_ranking(spark, planted_folder).drop("score")
    )
    assert [row for row in candidates if row[2] == 1] == [
        (1, "indicator", 1, "n0", MEMORY_USED, label(LEAK), "up"),
        (1, "peer", 1, "n1", MEMORY_USED, label(LEAK), "up"),
        (2, "no evidence", 1, None, None, None, None),
    ]
    assert all(row[3] != "n7" for row in candidates)


def test_ranking_covers_every_ticket_and_top_rank_is_independent_of_limit(
    spark, sample_folder
):
    low_limit_df, high_limit_df = (
        incident_cause_ranking(spark, sample_folder, top_n).filter("place = 1")
        for top_n in (1, 9)
    )
    assert_same_rows(low_limit_df, high_limit_df)
    assert_same_rows(
        low_limit_df.select("ticket_id").distinct(),
        select(sample_folder, "SELECT ticket_id FROM tickets"),
    )
