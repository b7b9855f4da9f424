"""Running this package's Python helpers inside Spark tasks, a bounded slice of rows at a time."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextvars import Context
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shiftledger.scaling.scratch import scratch_folder
from shiftledger.sources.files import get_fs_and_path

MEGABYTE = 1 << 20

BatchFunction = Callable[[pa.RecordBatch], list[pa.Array]]

_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def sliced_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array | list],
    returns: str,
    slice_bytes: int = MEGABYTE,
) -> Callable[..., Column]:
    """A column function that gives `function` one Arrow array for each argument, and takes a value for each row.

    A call sees at most `slice_bytes` of input, or a single row. So the helper's working memory does
    not depend on the session's batch size.
    """
    ship_library(spark)
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch, slice_bytes):
                values = function(*rows.flatten())
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )
            _release_memory()

    run.__name__ = getattr(function, "func", function).__name__.lstrip("_")
    udf = arrow_udf(run, result_type)
    return lambda *columns: udf(struct(*columns))


def sliced_map(
    rows: DataFrame, function: BatchFunction, returns: str, slice_bytes: int = MEGABYTE
) -> DataFrame:
    """Give `function` the rows in bounded slices, and take the columns of any number of rows for each slice."""
    ship_library(rows.sparkSession)
    schema = pa.schema(to_arrow_type(DataType.fromDDL(returns)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in iter_slices(batch, slice_bytes):
                yield pa.record_batch(function(some), names=schema.names).cast(schema)
            _release_memory()

    return rows.mapInArrow(run, returns)


def grouped_map(
    rows: DataFrame, key: str, function: BatchFunction, returns: str
) -> DataFrame:
    """Give `function` all rows of one key at a time, and take the columns of any number of rows for each.

    The caller answers for a bound on the size of a group.
    """
    ship_library(rows.sparkSession)
    schema = pa.schema(to_arrow_type(DataType.fromDDL(returns)))

    def run(group: pa.Table) -> pa.Table:
        _release_memory()
        return pa.table(
            function(pa.concat_batches(group.to_batches())), names=schema.names
        ).cast(schema)

    return rows.groupBy(key).applyInArrow(run, returns)


def iter_slices(rows: pa.Array, limit: int = MEGABYTE) -> Iterator[pa.Array]:
    """The rows in order, in parts of at most `limit` bytes or a single row."""
    if len(rows) > 1 and rows.nbytes > limit:
        yield from iter_slices(rows[: len(rows) // 2], limit)
        yield from iter_slices(rows[len(rows) // 2 :], limit)
    elif len(rows):
        yield rows


def ship_library(spark: SparkSession) -> None:
    """Send the library's code to the executors, once for each application, so that they need no copy of it."""
    # Spark refuses a second archive of the same name, which two threads would otherwise both send.
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            spark.sparkContext.addPyFile(_write_archive(spark))
            _shipped_contexts.add(spark.sparkContext)


def _release_memory() -> None:
    """Workers outlive their tasks, and their allocators would keep the peak of every earlier one."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _write_archive(spark: SparkSession) -> str:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, module in _iter_modules(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, module.read_bytes())
    # A blank context puts the folder outside any scratch scope: executors that start later need it too.
    location = f"{Context().run(scratch_folder, spark)}/{_PACKAGE_NAME}-tasks.zip"
    file_system, path = get_fs_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content.getvalue())
    finally:
        stream.close()
    return file_system.makeQualified(path).toString()


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
