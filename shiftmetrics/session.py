"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Results never depend on the session time zone; it only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default, this encoding has row-group statistics, which enable data skipping for time lookups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Metric lines compress so well that file splits far smaller than the default 4 MB justify their own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.enabled": "true",
    # Streams run for months and checkpoint intermediate results in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large enough to cache all of a micro-batch's generated code, so the next one avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Progress bars would interleave with the printed rows.
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session configured with ``SETTINGS`` and any ``overrides``.

    Master, memory and connector packages are left to ``spark-submit``.
    """
    return (
        SparkSession.builder.appName("shiftmetrics")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
