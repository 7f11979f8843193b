"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from shiftmetrics.operators.hourly import view_rows
from shiftmetrics.plans.batch.nightly import run_backfill
from shiftmetrics.plans.reports.by_shift import busiest_nodes_per_shift
from shiftmetrics.plans.series.shaping import series_smoothing
from shiftmetrics.plans.serving.lookups import speed_view_lookup
from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.views import BatchView
from tests.builders import at, sample, make_specs, topic
from tests.compare import get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_hourly_view_shuffles_once_and_joins_labels_after_aggregation(
    spark, sample_folder
):
    data = DataFolder(spark, sample_folder)
    plan = get_physical_plan(view_rows(data.samples(), data.specs()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2 and plan.rindex(
        "BroadcastHashJoin"
    ) < plan.index("HashAggregate")
    assert "ReadSchema: struct<msg_value:binary,msg_time:timestamp>" in plan
    assert not re.search("Python|NestedLoop|Cartesian|SortAggregate", plan)


def test_labelling_samples_does_not_shuffle(spark, sample_folder):
    data = DataFolder(spark, sample_folder)
    assert "partitioning" not in get_physical_plan(
        data.specs().label(data.samples(), at="ts")
    )


def test_line_is_parsed_once_when_filtering_on_multiple_fields(spark, sample_folder):
    samples_df = (
        DataFolder(spark, sample_folder)
        .samples()
        .filter("valor > 0 AND nodo != indicador AND ts IS NOT NULL")
    )
    assert get_physical_plan(samples_df).count("regexp_replace") == 1


def test_batch_lookup_prunes_to_one_day_and_pushes_down_both_filters(spark, tmp_path):
    view = BatchView(spark, f"{tmp_path}/view")
    run_backfill(
        topic(spark, [sample("a", 1, at(hours=hour)) for hour in (1, 2)]),
        make_specs(spark),
        view,
    )
    result_df = view.lookup("a", "2025-10-20T01:00")
    assert [path.split("/")[-2] for path in result_df.inputFiles()] == [
        "window_day=2025-10-19"
    ]
    plan = get_physical_plan(result_df)
    assert "EqualTo(nodo,a)" in plan and "EqualTo(fecha,2025-10-20T01:00)" in plan


def test_speed_lookup_does_not_rescan_after_logging_row_count(
    spark, sample_folder, caplog
):
    caplog.set_level("INFO", "shiftmetrics")
    result_df = speed_view_lookup(spark, sample_folder)
    assert (
        f"rows={result_df.count()}" in caplog.text
        and "FileScan" not in get_physical_plan(result_df)
    )


def test_speed_lookup_pushes_down_node_and_range_filters(spark, sample_folder, caplog):
    caplog.set_level("WARNING", "shiftmetrics")
    pushed_filters = get_physical_plan(
        speed_view_lookup(spark, sample_folder)
    ).partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(nodo", "GreaterThanOrEqual(fecha", "LessThan(fecha")
    )


def test_ranking_applies_group_limit_before_shuffle(spark, sample_folder):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(busiest_nodes_per_shift(spark, sample_folder)),
    )


def test_smoothing_scans_topic_once(spark, awkward_folder):
    smoothed_df = series_smoothing(spark, awkward_folder)
    smoothed_df.collect()
    assert (
        get_physical_plan(smoothed_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
