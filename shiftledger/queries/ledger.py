"""Queries that aggregate the ledger by day or delete ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shiftledger.operators import ledger
from shiftledger.plans import cleanup
from shiftledger.policy import DATABASE_SOURCE
from shiftledger.queries.context import (
    DATE_RANGE,
    RELOADED_FACILITY,
    read,
    read_tables,
    create_temp_warehouse,
)
from shiftledger.reports import ledger_audits
from shiftledger.sources.tables import LEDGER, PUNCHES


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee-days with rows whose worked hours have not been calculated yet."""
    return ledger.get_pending_days(read(spark, data_dir, LEDGER))


def days_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee-days covered by a recalculation of `DATE_RANGE`."""
    return ledger.get_days_in_range(read(spark, data_dir, LEDGER), *DATE_RANGE)


def daily_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first check-in, last check-out and total hours per employee-day."""
    return ledger.summarize_daily_attendance(read(spark, data_dir, LEDGER))


def purge_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ledger row as `kept` or `removed` by the purge of the facility's latest year-month."""
    purge = ledger.purge_latest_month(
        *read_tables(spark, data_dir, LEDGER, PUNCHES),
        DATABASE_SOURCE,
        RELOADED_FACILITY,
    )
    return purge.kept.withColumn("outcome", lit("kept")).union(
        purge.removed.withColumn("outcome", lit("removed"))
    )


def preview_month_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that reloading the facility's month would delete, matched by month number or year-month."""
    return ledger_audits.preview_month_purge(
        *read_tables(spark, data_dir, LEDGER, PUNCHES), RELOADED_FACILITY
    )


def purge_remarked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move ledger rows with remarks to quarantine and return them."""
    return cleanup.purge_remarked_rows(create_temp_warehouse(spark, data_dir)).result()


def dedupe_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate open sessions in the ledger and return the removed rows."""
    return cleanup.dedupe_open_sessions(create_temp_warehouse(spark, data_dir)).result()
