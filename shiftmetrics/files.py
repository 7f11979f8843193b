"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as a catalog records it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a data file, or a directory that directly contains files Spark would read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    file_iter = fs.listFiles(hadoop_path, False) if fs.exists(hadoop_path) else None
    while file_iter is not None and file_iter.hasNext():
        if not file_iter.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths of the entries in ``directory``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return (
        [status.getPath().toString() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


class ScratchDirectory:
    """A uniquely named directory owned by the current run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._target = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._target, True)

    def remove_entries(self, entries: set[tuple[str, str]]) -> None:
        """Delete ``entries``, given as (subdirectory, entry) name pairs, from the immediate subdirectories."""
        subdirs = {subdir for subdir, _ in entries}
        for subdir_status in self._system.listStatus(self._target):
            if (subdir := subdir_status.getPath().getName()) in subdirs:
                for entry_status in self._system.listStatus(subdir_status.getPath()):
                    if (subdir, entry_status.getPath().getName()) in entries:
                        self._system.delete(entry_status.getPath(), True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
