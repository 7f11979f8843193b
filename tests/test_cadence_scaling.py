"""Test that cadence detection operates on runs of equal gaps rather than one row per sample."""

from shiftmetrics.operators.lines import parse_samples
from shiftmetrics.plans.series import cadence
from shiftmetrics.workspace import materialize
from tests.builders import at, sample, topic
from tests.compare import collect_sorted_rows


def test_regular_series_materializes_few_rows_per_block(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(cadence, "materialize", materialize_spy)
    messages_df = topic(
        spark,
        [
            sample("a", 1, at(minutes=5 * step), "i")
            for step in range(5001)
            if step != 70
        ],
    )
    actual = collect_sorted_rows(cadence.find_cadences(parse_samples(messages_df)))
    assert actual == [
        ("a", "i", at(), at(minutes=25_000), 300, 300, 4999, 5000, 4999 / 5000)
    ]
    assert max(df.count() for df in materialized_dfs) < 20
