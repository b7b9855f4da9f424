"""Input table schemas and a reader for a directory of Parquet tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from shiftledger.policy import SOURCES, Source

_UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning.

    Attributes:
        ddl: The schema as a DDL string.
        partition: Non-null SQL expression that the warehouse partitions the table by. Each partition can be
            read and overwritten independently. Should have low cardinality, such as source, month or date.
        subpartition: Nullable SQL date expression that subdivides each partition. Subpartitions are
            labelled `PARTITION_SUBPARTITION`, and the parent partition's label selects all of them.
        required: Whether reading a table missing from the warehouse fails instead of returning no rows.
        gather: Whether to rebalance by partition before writing, so that each task does not
            write a small file to many partitions.
    """

    name: str
    ddl: str
    partition: str | None = None
    subpartition: str | None = None
    required: bool = False
    gather: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f.name if f.name in input_columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
        return spark.createDataFrame([], self.schema).limit(0)

    def label(self) -> Column:
        """Return the expression for a row's partition label, which names its output directory."""
        if self.subpartition is None:
            return expr(self.partition)
        return expr(
            f"concat_ws('_', {self.partition}, coalesce(CAST({self.subpartition} AS STRING), '{_UNDATED_PARTITION}'))"
        )

    def in_partitions(self, labels: Sequence[str]) -> Column:
        """Build a filter for the given partitions. Comparing dates is much faster than formatting them as labels."""
        subpartition_labels = [
            label for label in labels if self.subpartition and "_" in label
        ]
        predicate = expr(self.partition).isin(
            [label for label in labels if label not in subpartition_labels]
        )
        dates_by_partition = defaultdict(list)
        for partition, day in (label.split("_", 1) for label in subpartition_labels):
            dates_by_partition[partition].append(day)
        for partition, dates in dates_by_partition.items():
            # A SQL string needs one JVM call in total instead of several per date.
            date_literals = ", ".join(
                f"'{day}'" for day in dates if day != _UNDATED_PARTITION
            )
            date_filter = (
                f"{self.subpartition} IN ({date_literals})"
                if date_literals
                else "false"
            )
            subpartition_filter = f"IF({self.subpartition} IS NULL, {_UNDATED_PARTITION in dates}, {date_filter})"
            predicate |= expr(
                f"{self.partition} = '{partition}' AND {subpartition_filter}"
            )
        return predicate

    def is_named(self, label: str, labels: Sequence[str]) -> bool:
        """Return whether `label` or its parent partition is in `labels`."""
        return label in labels or (
            self.subpartition is not None and label.partition("_")[0] in labels
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the sorted, distinct partition labels of `df`."""
        labels_df = df.select(self.label().alias("value")).distinct()
        return sorted(
            row[0] for row in labels_df.select(col("value").cast("string")).collect()
        )


class TableReader(Protocol):
    """Interface for reading tables from a directory, database or warehouse."""

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


def source_partition(source: Source) -> str:
    """Return a source's partition label in the staging and identity map tables."""
    return source.name if source.name in _DEDICATED_PARTITIONS else _SHARED_PARTITION


_DEDICATED_PARTITIONS = tuple(source.name for source in SOURCES)
_SHARED_PARTITION = "other"
_SOURCE_PARTITION_EXPR = (
    f"IF(data_source IN {_DEDICATED_PARTITIONS}, data_source, '{_SHARED_PARTITION}')"
)

PUNCHES = Table(
    "punches",
    "id bigint, log_date_time timestamp_ntz, person_id bigint, emp_code string, direction string, "
    "data_source string, facility string, errors_desc string",
    partition=_SOURCE_PARTITION_EXPR,
    subpartition="CAST(log_date_time AS DATE)",
    gather=True,
)
# The same table as stored by the loaders, with lineage columns for an uploaded punch's source file and line.
STAGING = replace(PUNCHES, ddl=f"{PUNCHES.ddl}, file_name string, line_no bigint")
EXPORT_LINES = Table(
    "export_lines",
    "file_name string, line_no bigint, facility string, line_text string",
)
LEDGER = Table(
    "ledger",
    "id bigint, employee_id bigint, check_in timestamp_ntz, check_out timestamp_ntz, "
    "worked_hours double, remarks string, description string, facility string",
    partition="trunc(CAST(check_in AS DATE), 'month')",
)
LEDGER_REPAIRS = Table(
    "ledger_repairs",
    "id bigint, ledger_id bigint, repair_action string, new_check_in timestamp_ntz, new_check_out timestamp_ntz, "
    "accepted boolean",
    required=True,
)
LEAVES = Table(
    "leaves",
    "id bigint, private_name string, date_from timestamp_ntz, date_to timestamp_ntz, "
    "employee_id bigint, number_of_days double, holiday_status_id bigint, leave_state string",
    required=True,
)
EMPLOYEES = Table(
    "employees",
    "id bigint, emp_id string, active boolean, resource_id bigint",
    required=True,
)
STAFF_RESOURCES = Table("staff_resources", "id bigint, active boolean", required=True)
DEVICE_USERS = Table(
    "device_users", "emp_seq_id bigint, emp_name string", required=True
)
ID_MAP = Table(
    "id_map",
    "person_id bigint, employee_id bigint, data_source string, emp_code string",
    partition=_SOURCE_PARTITION_EXPR,
)
LEAVE_TYPES = Table("leave_types", "id bigint, type_name string", required=True)
HOLIDAY_YEARS = Table("holiday_years", "id bigint, holiday_year int", required=True)
HOLIDAY_LINES = Table(
    "holiday_lines",
    "year_id bigint, holiday_date date, holiday_name string",
    required=True,
)
ACCOUNTS = Table("accounts", "account_name string", required=True)

INPUT_TABLES = (
    PUNCHES,
    EXPORT_LINES,
    LEDGER,
    LEDGER_REPAIRS,
    LEAVES,
    EMPLOYEES,
    STAFF_RESOURCES,
    DEVICE_USERS,
    ID_MAP,
    LEAVE_TYPES,
    HOLIDAY_YEARS,
    HOLIDAY_LINES,
    ACCOUNTS,
)


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as `NAME.parquet`, either a single file or a directory of files."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table, files_per_batch: int = 10_000) -> DataFrame:
        """Read the table as a stream of existing and newly added files."""
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{self.root}/{{{table.name}.parquet}}"
        return (
            self.spark.readStream.schema(table.ddl)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
        )
