"""Shared parameters and table access helpers for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shiftledger.policy import DATABASE_SOURCE, FILE_SOURCE
from shiftledger.scaling.scratch import scratch_folder
from shiftledger.sources.tables import Table, TableFolder
from shiftledger.sources.warehouse import Warehouse

AS_OF = date(2024, 1, 31)
DATE_RANGE = (date(2024, 1, 1), AS_OF)
RETENTION_CUTOFF = datetime(2024, 1, 1)
RELOADED_FACILITY = "Site B"
ACCOUNT_PATTERN = "%head%office%"
SITE_LABELS = {FILE_SOURCE: "Site A", DATABASE_SOURCE: "Site B"}


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from `data_dir`."""
    return TableFolder(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from `data_dir`, in the order given."""
    return [read(spark, data_dir, table) for table in tables]


def create_temp_warehouse(
    spark: SparkSession, data_dir: str | None = None
) -> Warehouse:
    """Create a warehouse scoped to the Spark application, attaching the tables in `data_dir` if given."""
    warehouse = Warehouse(spark, scratch_folder(spark))
    if data_dir is not None:
        warehouse.attach_folder(data_dir)
    return warehouse
