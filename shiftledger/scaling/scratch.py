"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
planner accurate size statistics for downstream joins.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources.files import NO_SUCCESS_MARKER_OPTIONS, get_fs_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="shiftledger-"))
    return spark_context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder, deleted when the enclosing scope exits or, without one, on application exit."""
    folder = f"{_get_scratch_root(spark)}/shiftledger-{uuid.uuid4().hex}"
    file_system, path = get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is None:
        file_system.deleteOnExit(path)
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, so long-running applications do not leak them."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            file_system, path = get_fs_and_path(spark, folder)
            file_system.delete(path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back. `spark` defaults to the DataFrame's session."""
    spark = spark or rows.sparkSession
    folder = f"{scratch_folder(spark)}/rows"
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
