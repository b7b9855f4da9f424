"""Queries that run a streaming job over the input tables and return its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.queries.context import read, create_temp_warehouse
from shiftledger.queries.identity import map_ids_from_directory
from shiftledger.sources.tables import (
    EXPORT_LINES,
    ID_MAP,
    LEAVES,
    LEDGER,
    PUNCHES,
    TableFolder,
)
from shiftledger.streaming import (
    checkouts,
    intake,
    leave_watch,
    ledger_feed,
    sessions,
    summaries,
)
from shiftledger.streaming.sink import run_available_now


def stream_export_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage punches from the stream of export lines, excluding invalid lines."""
    warehouse = create_temp_warehouse(spark)
    run_available_now(
        intake.export_intake(
            TableFolder(spark, data_dir).stream(EXPORT_LINES), warehouse
        )
    )
    return warehouse.read(intake.EXPORT_INTAKE)


def stream_exports_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all export lines into the ledger and return the updated ledger."""
    warehouse = create_temp_warehouse(spark, data_dir)
    run_available_now(
        ledger_feed.exports_to_ledger(
            TableFolder(spark, data_dir).stream(EXPORT_LINES), warehouse
        )
    )
    return warehouse.read(LEDGER)


def stream_dedup_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the punch stream to one row per badge reader event."""
    warehouse = create_temp_warehouse(spark)
    run_available_now(
        intake.dedup_punches(TableFolder(spark, data_dir).stream(PUNCHES), warehouse)
    )
    return warehouse.read(intake.READER_EVENTS)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build employee sessions incrementally from the punch stream."""
    warehouse = create_temp_warehouse(spark)
    id_map = map_ids_from_directory(spark, data_dir)
    run_available_now(
        sessions.build_employee_sessions_writer(
            TableFolder(spark, data_dir).stream(PUNCHES), id_map, warehouse
        )
    )
    employee_sessions = warehouse.read(sessions.EMPLOYEE_SESSIONS)
    return employee_sessions.select(
        "punch_id", "employee_id", "check_in", "check_out", "worked_hours", "facility"
    )


def stream_door_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and exits in the punch stream per facility and 15-minute window."""
    warehouse = create_temp_warehouse(spark)
    run_available_now(
        summaries.door_traffic(TableFolder(spark, data_dir).stream(PUNCHES), warehouse)
    )
    return warehouse.read(summaries.DOOR_TRAFFIC)


def stream_who_is_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each badge's latest on-site status from the punch stream."""
    warehouse = create_temp_warehouse(spark)
    run_available_now(
        summaries.who_is_in(TableFolder(spark, data_dir).stream(PUNCHES), warehouse)
    )
    return warehouse.read(summaries.ROLL_CALL)


def stream_missing_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for check-ins with no check-out within 16 hours."""
    warehouse = create_temp_warehouse(spark)
    run_available_now(
        checkouts.missing_checkouts(
            TableFolder(spark, data_dir).stream(PUNCHES), warehouse
        )
    )
    return warehouse.read(checkouts.CHECKOUT_ALERTS).drop("data_source")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily totals per employee incrementally from appended ledger rows."""
    warehouse = create_temp_warehouse(spark)
    run_available_now(
        summaries.daily_summary(TableFolder(spark, data_dir).stream(LEDGER), warehouse)
    )
    return warehouse.read(summaries.DAILY_SUMMARY).drop("tally")


def stream_punches_during_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the punch and leave streams to find punches made during the employee's approved leave."""
    warehouse = create_temp_warehouse(spark)
    folder = TableFolder(spark, data_dir)
    id_map = read(spark, data_dir, ID_MAP)
    run_available_now(
        leave_watch.build_punches_during_leave_writer(
            folder.stream(PUNCHES), folder.stream(LEAVES), id_map, warehouse
        )
    )
    return warehouse.read(leave_watch.PUNCHES_DURING_LEAVE)
