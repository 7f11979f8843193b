"""End-to-end CLI tests, from raw messages to printed output."""

import json
import shlex
from pathlib import Path

import pytest

from shiftmetrics.catalog import queries
from shiftmetrics.cli import main
from shiftmetrics.functions.indicators import LOAD, MEMORY_FREE, MEMORY_USED
from tests.builders import (
    at,
    make_node_record,
    sample,
    make_shift_record,
    make_topic_rows,
    write_data_folder,
)

METRICS = "--metrics ~/metric_messages.parquet"
SPECS = "--specs ~/spec_messages.parquet"


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to a small test data folder and returns the stdout lines."""
    messages = [
        *(
            sample("a", 1, at(hours=6), indicator)
            for indicator in (LOAD, MEMORY_USED, MEMORY_FREE)
        ),
        sample("b", 1, at(hours=6, seconds=5), "x" * 100),
        sample("b", 3, at(hours=6, minutes=9), "x" * 100, delay=10**5),
        "made-up bad line",
    ]
    spec_records = [
        make_node_record("a", "web"),
        make_shift_record("day", "lunes 6", "lunes 14"),
        make_shift_record("x", "no 1", "no 2"),
    ]
    write_data_folder(
        tmp_path,
        metric_messages=make_topic_rows(messages),
        spec_messages=make_topic_rows(spec_records),
        threshold_rules=[(1, LOAD, None, None, 0.0, 1)],
    )

    def run_cli(line: str) -> list[str]:
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(line)], spark)
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_nightly_job_output_is_queryable(command):
    command(
        f"nightly {METRICS} {SPECS} --view ~/view --run-time 2025-10-21T02:00 --max-ahead 1"
    )
    command(f"merge-late {METRICS} {SPECS} --view ~/view")
    (row,) = map(json.loads, command("lookup-batch b 2025-10-20T06:00 --view ~/view"))
    assert list(row.values()) == [
        "2025-10-20T06:00",
        "day",
        "Sin Asignar",
        "b",
        "x" * 100,
        1.0,
        2.0,
        3.0,
        2,
    ]
    statement = "SELECT sum(`count`) AS n, clock_time(61) AS t FROM batch_view"
    assert command(f"sql '{statement}' --view ~/view") == ['{"n":5,"t":"00:01:01"}']


@pytest.mark.parametrize("job", ["stream", "stream-refreshing"])
def test_streaming_job_writes_to_all_sinks_and_resumes_from_checkpoint(command, job):
    store_args = "--store-format orc --store-option path=~/store"
    stream_command = f"{job} {METRICS} {SPECS} --view ~/view {store_args} --console --checkpoint ~/progress --drain"
    assert sum("x" * 100 in line for line in command(stream_command)) == 2
    assert command(stream_command) == []
    for source_args in ("--view ~/view", store_args):
        row, summary = command(f"lookup-speed b 2025-10-20T06:00 {source_args}")
        assert (
            json.loads(row)["fecha"] == "2025-10-20T06:00:05.000Z"
            and json.loads(row)["grupo"] is None
        )
        assert summary == "from_ms=1760940000000 to_ms=1760940060000 rows=1"


def test_maintenance_commands_can_be_chained(command, spark, tmp_path, caplog):
    command(f"archive {METRICS} --archive ~/archive --quarantine ~/quarantine")
    command(
        "import-view --old-view ~/batch_store.parquet --view ~/view --set-aside ~/unreadable"
    )
    command(f"backfill {METRICS} {SPECS} --view ~/view --days 2025-10-20 2025-10-20")
    command(f"rebuild 2025-10-20 2025-10-20 --archive ~/archive {SPECS} --view ~/view")
    command("compact --view ~/view --output ~/compact --set-aside ~/aside")
    command(f"relabel --view ~/compact {SPECS} --no-wrap --output ~/relabelled")
    command(f"merge-late {METRICS} {SPECS} --view ~/relabelled")
    command(f"stream {METRICS} {SPECS} --view ~/speed --checkpoint ~/progress --drain")
    command("compact-speed --speed-view ~/speed --output ~/tidy")
    command("expire --view ~/relabelled --speed-view ~/tidy --output ~/recent")
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("archive", "quarantine")
    ] == [5, 1]
    assert command(
        "sql 'SELECT sum(`count`) AS n FROM batch_view' --view ~/relabelled"
    ) == ['{"n":5}']
    assert "removed 5 rows, kept 0" in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        *(
            f"stream-{name} {METRICS} {SPECS}"
            for name in ("keyed", "hourly", "latest", "group-load")
        ),
        *(f"stream-{name} {METRICS}" for name in ("memory", "sessions")),
        f"stream-groups {SPECS}",
        f"stream-alerts {METRICS} {SPECS} --rules ~/threshold_rules.parquet --partitions 1",
    ],
    ids=lambda job: job.split()[0],
)
def test_each_streaming_job_writes_output_table(command, tmp_path, job):
    command(f"{job} --table ~/table --checkpoint ~/progress --drain")
    assert list((tmp_path / "table").rglob("*.parquet"))


def test_state_partitions_apply_only_to_streaming_query(command, spark, tmp_path):
    command(
        f"stream-groups {SPECS} --table ~/table --checkpoint ~/progress --drain --state-partitions 2"
    )
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_named_query_accepts_parameters(command):
    assert (
        len(command("run batch_view_daily --data ~ --set run_time=2025-10-21T02:00"))
        == 4
    )


def test_large_result_is_truncated_and_truncation_is_logged(command, caplog):
    sql_command = (
        "sql 'SELECT id FROM range(1500) ORDER BY id DESC' --view ~/batch_store.parquet"
    )
    full_output = command(f"{sql_command} --show 0")
    assert len(full_output) == 1500 and "stopped after" not in caplog.text
    assert (
        command(sql_command) == full_output[:1000]
        and "stopped after 1000 rows" in caplog.text
    )


def test_help_and_docs_list_every_query(command, capsys):
    with pytest.raises(SystemExit):
        command("run --help")
    help_text = capsys.readouterr().out
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert all(name in help_text and f"`{name}`" in docs_text for name in queries())


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("lookup-speed a --view ~", "required: minute"),
        ("lookup-speed a 2025-10-20T24:00 --view ~", "not a minute"),
        ("lookup-speed a 2025-10-20T22:00", "either --view or --store-format"),
        ("lookup-batch a 2025-10-20T22:00 --view ~/mistyped", "nothing is stored"),
        (f"nightly {METRICS} {SPECS} --view ~/view --strict-shifts", "invalid shift"),
        (
            f"nightly {METRICS} {SPECS} --view ~/batch_store.parquet",
            "unpartitioned files",
        ),
        (
            f"stream {METRICS} {SPECS} --view ~ --checkpoint ~/progress",
            "unpartitioned files",
        ),
        (f"nightly {METRICS} {SPECS} --view ~/view --zone Mars", "unknown time zone"),
        (f"stream {METRICS} {SPECS} --checkpoint ~/progress", "at least one of"),
        ("run batch_view_daily --data ~ --set zone=UTC", "no parameter 'zone'"),
        ("run batch_view_daily --data ~ --set run_time=soon", "not a valid run_time"),
    ],
)
def test_invalid_arguments_are_rejected(command, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        command(line)
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
