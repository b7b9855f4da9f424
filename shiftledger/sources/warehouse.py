"""A Parquet warehouse with atomic multi-table transactions.

A load updates staging, the identity map and the ledger, but plain Parquet has no multi-table
transactions. Jobs therefore write only to new directories and commit by publishing a small manifest of
every table's current directories. Uncommitted writes are invisible to readers, and data files are
immutable. Tables are partitioned by source, month or date, and a job rewrites only the partitions it changes.
The listed directories contain exactly the table's rows, so any Parquet reader can read them directly.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources import files
from shiftledger.sources.tables import INPUT_TABLES, Table, TableFolder

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class ConcurrentChangeError(RuntimeError):
    """Raised when another job commits first. No changes were committed, so the job can be retried."""


@dataclass
class _TableLayout:
    """The storage locations of a table's data.

    Attributes:
        attached: Path to external Parquet data that is read in place.
        superseded: Partitions of the attached data that have since been replaced.
        folders: Data directories for each partition, relative to the warehouse root.
    """

    attached: str | None = None
    superseded: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)


class Snapshot:
    """A view of all tables at one version, with job progress metadata in `marks`."""

    def __init__(self, spark: SparkSession, root: str, version: int) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        manifest = (
            json.loads(files.read_text(spark, _get_manifest_path(root, version)))
            if version
            else {}
        )
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._layouts = {
            name: _TableLayout(**layout)
            for name, layout in manifest.get("tables", {}).items()
        }

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the table's data directories by partition, for readers outside Spark."""
        partition_folders = self._layout(table).folders
        return {
            label: [f"{self.root}/{folder}" for folder in folders]
            for label, folders in partition_folders.items()
        }

    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table or only the given partitions. An optional table that was never written is empty."""
        if partitions is None:
            return self.read_pruned(table, lambda _: True)
        df = self.read_pruned(table, lambda label: table.is_named(label, partitions))
        return (
            df.filter(table.in_partitions(partitions))
            if self.is_attached(table)
            else df
        )

    def read_pruned(self, table: Table, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose labels satisfy `predicate`. Attached data is not pruned."""
        if table.required and table.name not in self._layouts:
            raise LookupError(f"the warehouse at {self.root} has no {table.name} table")
        layout = self._layout(table)
        selected_folders = [
            folder
            for label, folders in layout.folders.items()
            if predicate(label)
            for folder in folders
        ]
        if layout.attached is None:
            return self._load(table, selected_folders)
        df = self.spark.read.schema(table.ddl).parquet(layout.attached)
        if layout.superseded:
            df = df.filter(~table.in_partitions(layout.superseded))
        return (
            df.unionByName(self._load(table, selected_folders))
            if selected_folders
            else df
        )

    def read_alongside(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions present in `df`. See `read_pruned`."""
        labels = table.partitions_of(df) if self._layout(table).folders else []
        return self.read_pruned(table, labels.__contains__)

    def has_files(self, table: Table) -> bool:
        """Return whether the table has any written or attached files."""
        return self._layout(table) != _TableLayout()

    def is_attached(self, table: Table) -> bool:
        """Return whether the table references external data that is read in place."""
        return self._layout(table).attached is not None

    def _layout(self, table: Table) -> _TableLayout:
        return self._layouts.get(table.name, _TableLayout())

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after commit."""

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet data as the table's contents, unless a job has modified the table."""
        layout = self._layouts.get(table.name)
        if layout is None or (
            layout.attached and layout == _TableLayout(layout.attached)
        ):
            self._layouts[table.name] = _TableLayout(
                files.qualify_path(self.spark, path)
            )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the new rows, read back from storage."""
        new_folders = self._write(table, df)
        layout = self._layouts.setdefault(table.name, _TableLayout())
        for label, folder in new_folders.items():
            layout.folders.setdefault(label, []).append(folder)
        return self._load(table, list(new_folders.values()))

    def replace(
        self, table: Table, df: DataFrame, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the new rows, read back from storage.

        If `partitions` is given, only those are overwritten, and any with no rows in `df` become empty.
        """
        if partitions is not None:
            if not partitions:
                return table.empty(self.spark)
            df = table.conform(df).filter(table.in_partitions(partitions))
        new_folders = self._write(table, df)

        layout = _TableLayout() if partitions is None else self._layout(table)
        layout.folders = {
            label: folders
            for label, folders in layout.folders.items()
            if not table.is_named(label, partitions)
        }
        if layout.attached:
            layout.superseded += [
                label
                for label in partitions
                if not table.is_named(label, layout.superseded)
            ]
        layout.folders.update(
            {label: [folder] for label, folder in new_folders.items()}
        )
        self._layouts[table.name] = layout
        return self._load(table, list(new_folders.values()))

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new directory and return the directory of each partition written."""
        folder = f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        df, partition_by = table.conform(df), None
        if table.partition is not None:
            df = df.withColumn(_PARTITION_COLUMN, table.label())
            partition_by = _PARTITION_COLUMN
        if table.gather:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.root}/{folder}", partitionBy=partition_by, compression="zstd"
        )
        return _list_partition_folders(self.spark, self.root, table, folder)

    def manifest(self) -> str:
        """Serialize the current table layouts and `marks` to JSON."""
        tables = {name: asdict(layout) for name, layout in self._layouts.items()}
        return json.dumps(
            {"tables": tables, "marks": self.marks}, indent=1, sort_keys=True
        )


@dataclass(frozen=True)
class Warehouse:
    """Versioned tables under one root directory, on a file system shared by all executors."""

    spark: SparkSession
    root: str

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at `version` (the latest by default) for consistent reads across tables."""
        return Snapshot(
            self.spark,
            self.root,
            self._latest_version() if version is None else version,
        )

    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to the given partitions."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits atomically on exit. Nothing is committed if the block raises."""
        txn = Transaction(self.spark, self.root, self._latest_version())
        old_manifest = txn.manifest()
        yield txn
        new_manifest = txn.manifest()
        if new_manifest != old_manifest:
            try:
                files.publish_text(
                    self.spark,
                    _get_manifest_path(self.root, txn.version + 1),
                    new_manifest,
                )
            except FileExistsError as exc:
                raise ConcurrentChangeError(
                    f"another job changed {self.root} meanwhile"
                ) from exc

    def attach_folder(self, data_dir: str) -> None:
        """Attach the `NAME.parquet` input tables in `data_dir`. The files are read in place and never modified.

        Tables already modified by jobs are skipped, so a newer copy of the HR tables can be attached safely.
        """
        folder = TableFolder(self.spark, data_dir)
        available_tables = [
            table
            for table in INPUT_TABLES
            if files.exists(self.spark, folder.path(table))
        ]
        if not available_tables:
            raise FileNotFoundError(f"{data_dir} holds none of the input tables")
        with self.transaction() as txn:
            for table in available_tables:
                txn.attach(table, folder.path(table))

    def unused_folders(self, table: Table) -> list[str]:
        """List table directories that the latest version does not reference: superseded, or orphaned by a failed job.

        The warehouse never deletes data. Remove these only when no job is running and no older version is being read.
        """
        table_dir = f"{self.root}/{table.name}"
        names = (
            files.list_names(self.spark, table_dir)
            if files.exists(self.spark, table_dir)
            else []
        )
        writes = [
            _list_partition_folders(
                self.spark, self.root, table, f"{table.name}/{name}"
            )
            for name in names
        ]
        all_folders = {
            f"{self.root}/{folder}" for write in writes for folder in write.values()
        }
        return sorted(all_folders.difference(*self.snapshot().folders(table).values()))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, _get_manifest_path(self.root, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _list_partition_folders(
    spark: SparkSession, root: str, table: Table, folder: str
) -> dict[str, str]:
    """Map each partition label to its directory for a single write."""
    if table.partition is None:
        return {_DEFAULT_PARTITION: folder}
    prefix = f"{_PARTITION_COLUMN}="
    names = [
        name
        for name in files.list_names(spark, f"{root}/{folder}")
        if name.startswith(prefix)
    ]
    return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}


def _get_manifest_path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:08d}.json"
