"""Test that handover cost scales with the data for the day handed over, not with the size of the speed view."""

import pytest

from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.plans.serving.handover import run_handover, build_serving_view
from shiftmetrics.plans.serving.upkeep import compact_speed_rows
from shiftmetrics.stores.views import BatchView, SpeedView
from tests.builders import at, sample, make_specs, topic
from tests.compare import get_file_mtimes, collect_sorted_rows


def test_handover_rewrites_only_partitions_with_removed_samples(spark, tmp_path):
    on_time_samples = [sample("a", day, at(days=day, hours=5)) for day in range(3)]
    messages_df = topic(
        spark, [*on_time_samples, sample("a", 8, at(hours=5), delay=10**5)]
    )
    specs = make_specs(spark)
    batch_view = BatchView(spark, f"{tmp_path}/batch")
    first_view = SpeedView(spark, f"{tmp_path}/first")
    labelled_df = specs.label(parse_samples(messages_df), "ts", None).withColumnRenamed(
        "ts", "fecha"
    )
    first_view.write_batch(labelled_df, "early")
    original_mtimes = get_file_mtimes(first_view.path)

    second_view = run_handover(
        messages_df,
        specs,
        batch_view,
        first_view,
        at(days=1, hours=2),
        f"{tmp_path}/second",
    )
    run_handover(
        messages_df,
        specs,
        batch_view,
        second_view,
        at(days=2, hours=2),
        f"{tmp_path}/third",
    )
    third_view = SpeedView(spark, f"{tmp_path}/third")
    for source_view, minute in (
        (second_view, "2025-10-20T05:00"),
        (first_view, "2025-10-22T05:00"),
    ):
        (file,) = third_view.lookup("a", minute).inputFiles()
        assert source_view.path in file
    assert third_view.lookup("a", "2025-10-21T05:00").isEmpty()
    assert get_file_mtimes(first_view.path) == original_mtimes

    third_view.write_batch(labelled_df.filter("valor = 2"), "late")
    serving_df = build_serving_view(batch_view, third_view).select(
        "avg", "batch_count", "speed_count"
    )
    assert sorted(collect_sorted_rows(serving_df)) == [
        (1.0, 1, 0),
        (2.0, 0, 2),
        (4.0, 1, 1),
    ]
    compacted_view = compact_speed_rows(third_view.read(), f"{tmp_path}/alone")
    assert collect_sorted_rows(compacted_view.rows().select("valor")) == [
        (2.0,),
        (2.0,),
        (8.0,),
    ]
    assert all(
        compacted_view.path in file for file in compacted_view.rows().inputFiles()
    )


def test_read_fails_when_shared_partition_is_missing(spark, tmp_path):
    manifest_dir = tmp_path / "view" / "_shared" / "days"
    manifest_dir.mkdir(parents=True)
    (manifest_dir / "part.txt").write_text(
        f"{tmp_path}/earlier/window_day=2025-10-20\n"
    )
    with pytest.raises(FileNotFoundError, match="window_day=2025-10-20"):
        SpeedView(spark, f"{tmp_path}/view").rows()
