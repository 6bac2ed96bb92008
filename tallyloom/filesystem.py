"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

# Resolve the class by its fully qualified name to avoid one JVM lookup per package segment.
PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file to ``new_path``, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"can't rename {path} to {new_path}")


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    """Set a file's modification time, in seconds since the Unix epoch."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.setTimes(hadoop_path, 1000 * epoch_seconds, -1)


class ManagedDirectory:
    """A directory created by the current run. Only these directories can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._file_system.deleteOnExit(self._location)
