"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Skip the `_SUCCESS` marker for directories that are only read after their write has completed.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which does not depend on the working directory."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in a directory."""
    fs, path = get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = get_fs_and_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a text file atomically. Raises `FileExistsError` if the path already exists."""
    fs, path = get_fs_and_path(spark, file)
    _, temp_path = get_fs_and_path(spark, f"{file}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(file)


@contextmanager
def draft_in(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory path, then move its entries into `parent` one at a time on success.

    Raises `FileExistsError` if a target path already exists.
    """
    # Readers ignore paths with a leading underscore.
    temp_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    yield temp_dir
    fs, temp_path = get_fs_and_path(spark, temp_dir)
    for name in list_names(spark, temp_dir):
        (_, src), (_, dst) = get_fs_and_path(
            spark, f"{temp_dir}/{name}"
        ), get_fs_and_path(spark, f"{parent}/{name}")
        if fs.exists(dst) or not fs.rename(src, dst):
            raise FileExistsError(f"{parent}/{name}")
    fs.delete(temp_path, False)
