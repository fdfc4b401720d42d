"""File utilities for any Hadoop-compatible file system accessible to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`, or 0 if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if exists(spark, path) else 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    package = spark._jvm.org.apache.spark.sql.execution.streaming.checkpointing
    manager = package.CheckpointFileManager.create(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    manager.mkdirs(hadoop_path.getParent())
    stream = manager.createAtomic(hadoop_path, True)
    stream.write(text.encode())
    stream.close()


class TemporaryFolder:
    """A new, uniquely named folder that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
