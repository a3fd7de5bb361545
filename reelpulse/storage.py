"""Directory and metadata operations on Hadoop-compatible file systems. No data is read here."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    # Resolving the fully qualified class name takes one Py4J call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Lazily yield the entry names in `folder` that match a glob pattern, in descending order."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    for status in reversed(file_system.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    return sorted(iter_names_descending(spark, folder))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents, unless the path already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path) and not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    file_system, source_path = _get_fs_and_path(spark, source)
    if not file_system.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set the modification time, which file stream sources use to order files."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.setTimes(hadoop_path, epoch_millis, -1)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified, percent-encoded URI."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_or_create_value(
    spark: SparkSession, folder: str, first_value: Callable[[], str]
) -> str:
    """Return the value stored as a marker name in `folder`, storing `first_value()` if absent."""
    stored_values = list_names(spark, folder)
    if stored_values:
        return stored_values[0]
    value = first_value()
    _make_marker(spark, f"{folder}/{value}")
    return value


class ManagedFolder:
    """A randomly named directory owned by this run. Only it and its markers are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.token = uuid.uuid4().hex
        self.path = f"{parent.rstrip('/')}/{prefix}{self.token}"
        self._spark = spark
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._markers: list[str] = []

    def mark(self, path: str) -> None:
        """Create a marker file that refers to this directory and is deleted with it."""
        _make_marker(self._spark, path)
        self._markers.append(path)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._location)

    def remove(self, keep_markers: bool = False) -> None:
        """Delete the directory immediately."""
        for marker in [] if keep_markers else self._markers:
            self._file_system.delete(_get_fs_and_path(self._spark, marker)[1], False)
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _make_marker(spark: SparkSession, path: str) -> None:
    """Create a new marker file. It is empty, so readers can never see a partial write."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()
