"""File system helpers for tables on any storage that Spark can write to."""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including the file system scheme."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = get_fs_and_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return []
    if file_system.getUri().getScheme() == "file":
        # List local folders in Python to avoid several JVM round trips per entry.
        return sorted(os.listdir(get_mounted_path(location)))
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    file_system, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def write_bytes(spark: SparkSession, location: str, data: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = get_fs_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(data)
    finally:
        stream.close()


def get_mounted_path(location: str) -> str:
    """Return the absolute local path of a folder mounted on all executors.

    Setting file names, owners and modes requires a POSIX file system such as NFS or Lustre.
    """
    path = re.sub(r"\Afile:/+", "/", location)
    if re.match("[A-Za-z][A-Za-z0-9+.-]*:/", path):
        raise ValueError(
            f"real files need a folder that all executors have mounted: {location}"
        )
    return os.path.abspath(path)
