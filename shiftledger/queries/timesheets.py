"""Queries for employee timesheet and facility staffing reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.plans import publishing
from shiftledger.queries.context import (
    SITE_LABELS,
    read,
    read_tables,
    create_temp_warehouse,
)
from shiftledger.reports import presence, timesheets
from shiftledger.scaling.scratch import scratch_folder
from shiftledger.sources.tables import EMPLOYEES, HOLIDAY_LINES, LEDGER

MUSTER_MONTH = date(2023, 12, 1)


def consolidated_attendance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily report of first check-in, last check-out, hours, sites and validity."""
    return publishing.publish_attendance_report(
        create_temp_warehouse(spark, data_dir), SITE_LABELS
    ).result()


def monthly_timesheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly hours per employee to payroll CSV files and read them back."""
    return publishing.export_timesheets(
        create_temp_warehouse(spark, data_dir), f"{scratch_folder(spark)}/payroll"
    ).result()


def muster_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance status of each active employee on each date in `MUSTER_MONTH`."""
    return timesheets.muster_roll(
        *read_tables(spark, data_dir, EMPLOYEES, LEDGER, HOLIDAY_LINES), MUSTER_MONTH
    )


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive working days with no work or leave."""
    return timesheets.absence_spells(
        *read_tables(spark, data_dir, LEDGER, HOLIDAY_LINES)
    )


def work_on_days_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work done on weekends, public holidays and full leave days."""
    return timesheets.work_on_days_off(read(spark, data_dir, LEDGER))


def punctuality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late arrivals and early departures per employee and month."""
    return timesheets.punctuality_by_month(read(spark, data_dir, LEDGER))


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's weekly overtime and running balance."""
    return timesheets.weekly_overtime(read(spark, data_dir, LEDGER))


def rolling_work_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's hours over trailing 7-day and 28-day windows."""
    return timesheets.rolling_work_hours(read(spark, data_dir, LEDGER))


def net_presence_and_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net on-site time and break time per employee-day."""
    return presence.net_presence_and_breaks(read(spark, data_dir, LEDGER))


def facility_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sessions, headcount and hours by facility and month, with subtotals and a grand total."""
    return presence.facility_hours_rollup(read(spark, data_dir, LEDGER))


def facility_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak concurrent on-site headcount per facility and day."""
    return presence.facility_peak_occupancy(read(spark, data_dir, LEDGER))


def facility_hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and employee-hours per facility and clock hour."""
    return presence.facility_hourly_staffing(read(spark, data_dir, LEDGER))
