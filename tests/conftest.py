"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from shiftmetrics.session import build_session
from tests.awkward import build_edge_case_tables
from tests.builders import write_data_folder

# Tiny jobs finish before JIT optimization pays off, and spend much of their time spawning a chmod process per file.
SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST and a half-hour offset, which must not affect any result."""
    session = build_session(
        {
            **SMALL_JOB_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to one week of sample data from a small cluster."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    """Return a data folder containing the edge-case tables."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Return a data folder in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def any_folder(request) -> str:
    """Parametrize over the sample data with default settings and the edge-case data with ``as_if_large``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_folder")
