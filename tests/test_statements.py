"""Test that queries match their SQL statements, where defined, and that all queries handle empty input."""

import re

import pytest

from shiftmetrics.catalog import queries
from shiftmetrics.statements import load_statements
from tests.compare import get_physical_plan

QUERIES, STATEMENTS = queries(), load_statements()


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every written or checkpointed DataFrame, since the final result's plan omits them."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return plans


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_folder, name):
    assert len(QUERIES[name](spark, empty_folder).collect()) == (
        168 if name == "shift_week_coverage" else 0
    )
