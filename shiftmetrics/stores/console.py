"""Console sink for inspecting query results and streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(rows: DataFrame) -> int:
    """Print each row as an untruncated JSON line and return the row count. Fetches one partition at a time."""
    json_col = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    row_count = 0
    for (line,) in rows.select(json_col).toLocalIterator():
        print(line)
        row_count += 1
    return row_count


def print_batch(rows: DataFrame, batch: str) -> None:
    """Print a micro-batch's name followed by its rows."""
    print(f"Batch {batch}")
    print_rows(rows)
    print(flush=True)
