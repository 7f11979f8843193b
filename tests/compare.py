"""Helpers for comparing a DataFrame with a DuckDB query result or with independently computed rows."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftmetrics.sources.tables import TABLE_SCHEMAS
from shiftmetrics.statements import with_definitions

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the library's shared SQL definitions and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_definitions(statement)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``, which must contain at least one file."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert mtimes, f"no files in {folder}"
    return mtimes


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    return sorted(_collect_rows(df), key=_sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(
            _collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_statement(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the statement's result in DuckDB."""
    with connect(data_dir) as connection:
        result = connection.sql(statement)
        assert df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        assert_same_rows(df, result.fetchall())


def _collect_rows(df: DataFrame) -> list[tuple]:
    columns = df.toArrow().columns
    naive = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in columns
    )
    return list(zip(*(column.to_pylist() for column in naive)))


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error can't change the order."""
    exact_key = ["number" if isinstance(value, float) else repr(value) for value in row]
    float_key = [
        (True, 0.0) if math.isnan(value) else (False, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_key, float_key


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
