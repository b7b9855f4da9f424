"""Holiday and leave queries: ledger posting, its intermediate steps, and leave reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import leave, ledger
from shiftledger.operators.holidays import collect_posted_holiday_dates
from shiftledger.plans import recalculation
from shiftledger.queries.context import (
    ACCOUNT_PATTERN,
    AS_OF,
    read,
    read_tables,
    create_temp_warehouse,
)
from shiftledger.reports import leave as reports
from shiftledger.sources.tables import LEAVE_TYPES, LEAVES, LEDGER, TableFolder

_LEAVE_DAY_COLUMNS = ["leave_id", "leave_date", "employee_id", "day_no", "half_day"]


def holiday_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all holiday credits due in the `AS_OF` year, including those already in the ledger."""
    return recalculation.load_holiday_credits(
        TableFolder(spark, data_dir), AS_OF, ACCOUNT_PATTERN
    )


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger plus the `AS_OF` year's holiday credits, skipping existing keys. Nothing is written."""
    return ledger.insert_ignore(
        read(spark, data_dir, LEDGER), holiday_attendance(spark, data_dir)
    )


def post_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the `AS_OF` year's holidays to the ledger and return the inserted rows."""
    return recalculation.post_holidays(
        create_temp_warehouse(spark, data_dir), AS_OF, ACCOUNT_PATTERN
    ).result()


def select_leave_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the leave requests eligible for posting in the `AS_OF` year."""
    return leave.select_leave_requests(
        *read_tables(spark, data_dir, LEAVES, LEAVE_TYPES), AS_OF
    )


def expand_leave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each eligible request into one row per local date."""
    return leave.explode_leave_dates(
        leave.expand_leave_days(select_leave_requests(spark, data_dir))
    ).select(*_LEAVE_DAY_COLUMNS)


def exclude_non_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's dates, excluding weekends and posted holidays."""
    return leave.explode_leave_dates(_read_working_dates(spark, data_dir)).select(
        *_LEAVE_DAY_COLUMNS
    )


def cap_leave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's array of working dates, capped at the days requested, with one row per 11-year chunk."""
    return leave.cap_leave_days(_read_working_dates(spark, data_dir)).select(
        "leave_id", "days_asked", "dates"
    )


def leave_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per working day covered by each request in the `AS_OF` year."""
    return _read_leave_days(spark, data_dir).select(*_LEAVE_DAY_COLUMNS)


def half_day_leave_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time slot assigned to each half day of leave, if any."""
    return _read_half_day_slots(spark, data_dir).drop("description")


def adjacent_half_day_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build half-day bookings adjacent to worked hours, before conflict resolution."""
    return leave.build_adjacent_half_day_bookings(_read_half_day_slots(spark, data_dir))


def default_half_day_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build half-day bookings in the default slot, before conflict resolution."""
    return leave.build_default_half_day_bookings(_read_half_day_slots(spark, data_dir))


def full_day_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings of the full leave days, before conflicts are settled."""
    return leave.build_full_day_bookings(_read_leave_days(spark, data_dir))


def post_leave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the `AS_OF` year's leave to the ledger and return the inserted rows."""
    return recalculation.post_leave(
        create_temp_warehouse(spark, data_dir), AS_OF
    ).result()


def post_leave_in_request_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post leave in request order, accounting for earlier requests' bookings, and return the inserted rows."""
    return recalculation.post_leave(
        create_temp_warehouse(spark, data_dir), AS_OF, in_request_order=True
    ).result()


def leave_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each leave request is booked and why the remainder is skipped."""
    leaves, leave_types, ledger_df = read_tables(
        spark, data_dir, LEAVES, LEAVE_TYPES, LEDGER
    )
    leave_days = _read_leave_days(spark, data_dir)
    return reports.leave_request_outcomes(
        leaves,
        leave_types,
        leave_days,
        leave.leave_bookings(leave_days, ledger_df),
        AS_OF,
    )


def double_booked_leave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days covered by multiple leave requests from the same employee."""
    return reports.double_booked_leave_days(_read_leave_days(spark, data_dir))


def leave_usage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each employee's leave by type and month, with a running total."""
    return reports.leave_usage_by_type(
        _read_leave_days(spark, data_dir), read(spark, data_dir, LEAVE_TYPES)
    )


def _read_working_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_with_dates = leave.expand_leave_days(
        select_leave_requests(spark, data_dir)
    )
    return leave.exclude_non_working_days(
        requests_with_dates, collect_posted_holiday_dates(read(spark, data_dir, LEDGER))
    )


def _read_leave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return leave.get_leave_working_days(
        *read_tables(spark, data_dir, LEAVES, LEAVE_TYPES, LEDGER), AS_OF
    )


def _read_half_day_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return leave.assign_half_day_slots(
        _read_leave_days(spark, data_dir), read(spark, data_dir, LEDGER)
    )
