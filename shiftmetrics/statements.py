"""Reference SQL that defines each query's expected result, without regard to scalability.

Each statement lives next to the query's code, in a ``.sql`` file named after the query. It is written for DuckDB,
reads views named after the tables in a data directory, and may use the shared definitions in ``definitions.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_DEFINITIONS = _PACKAGE / "definitions.sql"


def with_definitions(select_sql: str) -> str:
    """Prepend the shared definitions to make a SELECT statement self-contained."""
    return f"{_DEFINITIONS.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def load_statements() -> dict[str, str]:
    """Load all reference statements as self-contained SQL, keyed by query name."""
    paths = sorted(path for path in _PACKAGE.rglob("*.sql") if path != _DEFINITIONS)
    return {
        path.stem: with_definitions(path.read_text(encoding="utf-8")) for path in paths
    }
