"""Tests that extreme synthetic hour values do not break queries or corrupt other employees' totals."""

import pytest

from shiftledger.queries import hours, leave, ledger, streams, timesheets
from tests.support import at, collect_rows, write_tables

# Maps employee ID to (stored hours, expected total). The totals tests put all rows on one Saturday.
STORED_HOURS_CASES = {
    1: ([0.1] * 80, 8),
    2: ([1e10, 1], 1e10 + 1),
    3: ([-1e10, 2.5, 1e10], 2.5),
    4: ([1e300, 1], 1e300),
    5: ([1e300, 3, -1e300], 3),
    6: ([-1.7e308], -1.7e308),
}
TOTAL_COLUMN_BY_JOB = {
    ledger.daily_attendance_summary: "total_hours",
    streams.stream_daily_summary: "total_hours",
    hours.recalculation_impact: "hours_after",
    timesheets.consolidated_attendance_report: "total_hours",
    timesheets.monthly_timesheet_export: "work_hours",
    timesheets.muster_roll: "credited_hours",
    timesheets.work_on_days_off: "work_hours",
    timesheets.weekly_overtime: "credited_hours",
    timesheets.rolling_work_hours: "hours_28d",
}


def _write_input_tables(folder, day):
    stored_hours = [
        (employee_id, value)
        for employee_id, (values, _) in STORED_HOURS_CASES.items()
        for value in values
    ]
    time_range = at(f"{day} 05:00"), at(f"{day} 06:00")
    tables = {
        "ledger": [
            (row_id, employee_id, *time_range, value, None, None, str(employee_id))
            for row_id, (employee_id, value) in enumerate(stored_hours)
        ],
        "employees": [(employee_id, None, True) for employee_id in STORED_HOURS_CASES],
        "leaves": [
            (employee_id, None, *time_range, employee_id, 0.5, 1, "validate")
            for employee_id in STORED_HOURS_CASES
        ],
        "leave_types": [(1,)],
    }
    return write_tables(folder, tables)


@pytest.mark.parametrize("query", TOTAL_COLUMN_BY_JOB)
def test_totals_handle_extreme_finite_hours(spark, tmp_path, query):
    totals_df = query(spark, _write_input_tables(tmp_path, "2023-12-09")).filter(
        f"{TOTAL_COLUMN_BY_JOB[query]} <> 0"
    )
    assert collect_rows(totals_df, "employee_id", TOTAL_COLUMN_BY_JOB[query]) == [
        (employee_id, total) for employee_id, (_, total) in STORED_HOURS_CASES.items()
    ]


def test_facility_totals_handle_extreme_finite_hours(spark, tmp_path):
    totals_df = timesheets.facility_hours_rollup(
        spark, _write_input_tables(tmp_path, "2023-12-09")
    ).filter("grain = 'facility'")
    assert collect_rows(totals_df, "facility", "total_hours") == [
        (str(employee_id), total)
        for employee_id, (_, total) in STORED_HOURS_CASES.items()
    ]


@pytest.mark.parametrize("post", [leave.post_leave, leave.post_leave_in_request_order])
def test_half_day_leave_posting_handles_extreme_finite_hours(spark, tmp_path, post):
    posted_rows = collect_rows(
        post(spark, _write_input_tables(tmp_path, "2024-01-10")),
        "employee_id",
        "check_in",
    )
    assert posted_rows == [
        (employee_id, at("06:00" if employee_id in (3, 5) else "04:30"))
        for employee_id in STORED_HOURS_CASES
    ]
