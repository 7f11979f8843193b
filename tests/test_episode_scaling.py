"""Test that episode detection processes only breaches and the readings that end them, not every reading per rule."""

import pytest

from shiftmetrics.operators.ordered import runs
from shiftmetrics.operators.rules import ThresholdRules
from shiftmetrics.plans.alerts import thresholds
from shiftmetrics.schemas import THRESHOLD_RULE_SCHEMA
from tests.builders import (
    READING_SCHEMA,
    at,
    make_df,
    sample,
    make_specs,
    make_topic_rows,
    write_data_folder,
)
from tests.compare import assert_same_rows


def test_in_range_readings_are_not_shuffled_and_episodes_span_blocks(
    spark, monkeypatch
):
    input_row_counts = []

    def runs_spy(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return runs(df, *args, **kwargs)

    monkeypatch.setattr(thresholds, "runs", runs_spy)
    # Blocks start at hours 72, 264 and 456, so a full block with no breaches separates the last two episodes.
    breaches = {10: 9.0, 71: 7.0, 72: -1.0, 262: 6.0, 263: 6.0, 456: 8.0, 457: 9.0}
    readings_df = make_df(
        spark,
        [("a", "i", at(hours=hour), breaches.get(hour, 1.0)) for hour in range(1000)],
        READING_SCHEMA,
    )
    rules = ThresholdRules(
        make_df(
            spark,
            [(1, "i", None, 0.0, 5.0, 2), (2, "*", None, None, None, 1)],
            THRESHOLD_RULE_SCHEMA,
        )
    )
    episodes_df = thresholds.find_episodes(readings_df, make_specs(spark), rules)
    assert_same_rows(
        episodes_df.select("rule_id", "first_ts", "samples", "min", "max"),
        [
            (1, at(hours=71), 2, -1.0, 7.0),
            (1, at(hours=262), 2, 6.0, 6.0),
            (1, at(hours=456), 2, 8.0, 9.0),
        ],
    )
    assert max(input_row_counts) < 30


@pytest.mark.parametrize("watched", [3, 50])
def test_each_rule_detects_its_episode_regardless_of_pattern_count(
    spark, tmp_path, watched
):
    messages = make_topic_rows(
        sample("a", 9, at(hours=1), f"disk_{index}.used%") for index in range(60)
    )
    rules = [
        (index, f"disk_{index}.*%", None, None, 5.0, 1) for index in range(watched)
    ]
    folder = write_data_folder(
        tmp_path, metric_messages=messages, threshold_rules=rules
    )
    episodes_df = thresholds.threshold_episodes(spark, folder).select(
        "rule_id", "indicador"
    )
    assert_same_rows(
        episodes_df, [(index, f"disk_{index}.used%") for index in range(watched)]
    )
