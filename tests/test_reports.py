"""Edge-case tests for reports with hand-computed results. Local time is UTC+05:30, so 18:30 UTC is local midnight."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from shiftledger.queries import (
    audits,
    hours,
    identity,
    leave,
    ledger,
    sessions,
    timesheets,
)
from tests.support import at, collect_rows, write_tables

FLAG = "Invalid entries"
HOLIDAY = "PUBLIC_HOLIDAY"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
DECEMBER = date(2023, 12, 1)


def jan(day):
    return date(2024, 1, day)


def _make_ledger_row(employee_id, start, end=None, worked=None, site="A", remark=None):
    return employee_id, at(start), at(end), worked, remark, None, site


def _make_punch(time, person=7, way="in", source="MSSQL", site="A", error=None):
    return at(time), person, None, way, source, site, error


def _make_leave_request(employee_id, start, end, days, kind=1, state="validate"):
    return None, at(start), at(end), employee_id, days, kind, state


def _with_ids(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def _make_export_lines(*punch_specs):
    lines = [
        f"2024-01-{day:02d} {time},{pid},,,,door,,,main door In,,"
        for pid, time, days in punch_specs
        for day in days
    ]
    return [
        ("a.csv", line_no, None, line)
        for line_no, line in enumerate(["header", *lines], 1)
    ]


def _expected_december_muster_roll():
    status_by_day = {
        day: ("weekend" if day % 7 in (2, 3) else "absent", 0) for day in range(1, 32)
    }
    status_by_day |= {
        1: ("present", 0),
        2: ("present", 2),
        3: ("weekend", 8),
        4: ("leave", 8),
        25: ("holiday", 8),
    }
    return [(1, date(2023, 12, day), *status_by_day[day]) for day in range(1, 32)]


LEAVE_TYPE_ROWS = [(1, "Annual"), (2, None)]
VISIT_TABLES = {
    "ledger": _with_ids(
        _make_ledger_row(1, "17:00", "18:00"),
        _make_ledger_row(1, "17:15", "19:00"),
        _make_ledger_row(2, "17:45", "18:30"),
        _make_ledger_row(3, "19:00", "19:30"),
        _make_ledger_row(4, "17:00", "19:00", site=None),
        _make_ledger_row(4, "17:00", "19:00", site="LEAVE"),
        _make_ledger_row(4, "18:00", "18:00"),
    )
}

# Maps each query to (input tables, complete expected result).
CASES = {
    timesheets.absence_spells: (
        {
            "holiday_lines": [(9, jan(15))],
            "ledger": _with_ids(
                _make_ledger_row(1, "01-10 18:29"),
                _make_ledger_row(1, "01-13 05:00"),
                _make_ledger_row(1, "01-12 05:00", site=HOLIDAY),
                _make_ledger_row(1, "01-16 18:30", site="LEAVE"),
                _make_ledger_row(1, "01-22 05:00"),
            ),
        },
        [(1, jan(11), jan(16), 3)],
    ),
    audits.broken_references: (
        {
            "employees": [(1, None, False, 5), (2, None, True, None)],
            "id_map": [(7, 1), (7, 9), (8, 9), (8, None)],
            "ledger": _with_ids(_make_ledger_row(2, "04:00")),
        },
        [
            ("employees.resource_id", 2, 1, 1, 1),
            ("holiday_lines.year_id", 0, 0, 0, 0),
            ("id_map.employee_id", 4, 1, 2, 1),
            ("leaves.employee_id", 0, 0, 0, 0),
            ("leaves.holiday_status_id", 0, 0, 0, 0),
            ("ledger.employee_id", 1, 0, 0, 0),
        ],
    ),
    audits.buddy_punch_pairs: (
        {
            "export_lines": _make_export_lines(
                (1, "09:00:04", [1, 1, 2, 3, 4, 5, 6]),
                (2, "09:00:09", [1, 2, 3, 4, 5]),
                (3, "08:59:58", [1, 2, 3, 4, 5]),
                (4, "09:00:04", [1, 2, 3, 4, 4]),
            )
        },
        [(1, 2, 5, 6, 5)],
    ),
    timesheets.consolidated_attendance_report: (
        {
            "employees": [(1, "E1")],
            "id_map": [(7, 1, "MSSQL"), (7, 1, "MSACCESS")],
            "ledger": _with_ids(
                _make_ledger_row(1, "00:00", "03:00", 3),
                _make_ledger_row(1, "23:59", "01-11 01:00", -1, remark=FLAG),
                _make_ledger_row(9, "04:00"),
            ),
        },
        [
            (
                1,
                jan(10),
                "E1",
                "Site A,Site B",
                at("00:00"),
                at("01-11 01:00"),
                2,
                2,
                0,
                True,
            ),
            (9, jan(10), None, None, at("04:00"), None, None, 1, 1, False),
        ],
    ),
    audits.cross_site_punches: (
        {
            "punches": _with_ids(
                _make_punch("23:50", site=" a "),
                _make_punch("23:55"),
                _make_punch("23:56", site=" "),
                _make_punch("01-11 00:05", site="B"),
                _make_punch("01-11 00:15:00.000001"),
                _make_punch("09:00", 8),
                _make_punch("09:00", 8, site="B"),
                _make_punch("09:01", 8, source="MSACCESS"),
            )
        },
        [(7, "MSSQL", jan(11), 1, 600), (8, "MSSQL", jan(10), 1, 0)],
    ),
    ledger.days_in_range: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "2023-12-31 23:59", "01-01 01:00"),
                *(
                    _make_ledger_row(1, start)
                    for start in (
                        "01-01 00:00",
                        "01-31 00:00",
                        "01-31 23:59:59.999999",
                        "02-01 00:00",
                    )
                ),
            )
        },
        [(1, jan(1), 1), (1, jan(31), 2)],
    ),
    leave.double_booked_leave_days: (
        {
            "leave_types": LEAVE_TYPE_ROWS,
            "leaves": _with_ids(
                _make_leave_request(1, "04:30", "01-11 13:30", 2),
                _make_leave_request(1, "18:30", "19:00", 0.5),
                _make_leave_request(1, "04:30", "13:30", 1, state="refuse"),
                *[_make_leave_request(None, "04:30", "13:30", 1)] * 2,
            ),
        },
        [(1, jan(11), [1, 2], 12)],
    ),
    timesheets.facility_hourly_staffing: (
        VISIT_TABLES,
        [
            ("A", at("22:00"), 1, 0.5),
            ("A", at("23:00"), 2, 1.75),
            ("A", at("01-11 00:00"), 2, 1),
        ],
    ),
    timesheets.facility_peak_occupancy: (
        VISIT_TABLES,
        [("A", jan(10), 2, at("23:15")), ("A", jan(11), 1, at("01-11 00:00"))],
    ),
    timesheets.facility_hours_rollup: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "01-31 18:29", worked=1),
                _make_ledger_row(1, "01-31 18:30", worked=2),
                _make_ledger_row(2, "04:00", site=None),
                _make_ledger_row(3, "04:00", worked=8, site="LEAVE"),
            )
        },
        [
            ("facility", "A", None, 2, 1, 3),
            ("facility", None, None, 1, 1, 0),
            ("facility_month", "A", JANUARY, 1, 1, 1),
            ("facility_month", "A", FEBRUARY, 1, 1, 2),
            ("facility_month", None, JANUARY, 1, 1, 0),
            ("total", None, None, 3, 2, 3),
        ],
    ),
    identity.identity_conflicts: (
        {
            "id_map": [
                (7, 2, "MSSQL"),
                (7, 1, "KIOSK"),
                (7, 1, "KIOSK"),
                (8, 1),
                (8, 3),
                (9, 1),
                (9, None),
                (None, 4),
            ],
            "punches": _with_ids(_make_punch(None), _make_punch("09:00", source=None)),
        },
        [(7, [1, 2], False, 2), (8, [1, 3], True, 0)],
    ),
    audits.late_arriving_punches: (
        {
            "punches": _with_ids(
                *map(_make_punch, ("12:00", "11:00", None, "10:30")),
                _make_punch("08:00", source="MSACCESS"),
                _make_punch("08:00", source="mssql"),
            )
        },
        [(4, "MSSQL", at("10:30"), at("12:00"), 1.5)],
    ),
    leave.leave_request_outcomes: (
        {
            "leave_types": LEAVE_TYPE_ROWS,
            "leaves": _with_ids(
                _make_leave_request(1, "04:30", "13:30", 1, kind=9, state="refuse"),
                _make_leave_request(1, "04:30", "13:30", 1, state=None),
                _make_leave_request(1, "2023-12-31 23:59", "01-02 13:30", 1),
                _make_leave_request(None, "04:30", "13:30", 1),
                _make_leave_request(1, "01-13 04:30", "01-14 13:30", 2),
                *[_make_leave_request(1, "04:30", "13:30", 1)] * 2,
                _make_leave_request(1, "04:30", "01-11 13:30", 1.5),
            ),
        },
        [
            (1, "unknown_type", 0, 0, 0),
            (2, "refused", 0, 0, 0),
            (3, "other_year", 0, 0, 0),
            (4, "no_employee", 1, 0, 0),
            (5, "no_working_day", 0, 0, 0),
            (6, "booked", 1, 1, 8),
            (7, "not_booked", 1, 0, 0),
            (8, "partly_booked", 2, 1, 8),
        ],
    ),
    leave.leave_usage_by_type: (
        {
            "leave_types": LEAVE_TYPE_ROWS,
            "leaves": _with_ids(
                _make_leave_request(1, "01-31 04:30", "02-05 13:30", 3),
                _make_leave_request(1, "04:30", "08:30", 0.5),
                _make_leave_request(1, "04:30", "08:30", -0.5, kind=2),
            ),
        },
        [
            (1, 1, JANUARY, "Annual", 2, 1.5, 1.5),
            (1, 1, FEBRUARY, "Annual", 1, 2, 3.5),
            (1, 2, JANUARY, None, 1, 0.5, 0.5),
        ],
    ),
    timesheets.muster_roll: (
        {
            "employees": [(1, None, True), (2, None, None)],
            "holiday_lines": [(None, date(2023, 12, 24)), (None, date(2023, 12, 25))],
            "ledger": _with_ids(
                _make_ledger_row(1, "2023-11-30 18:30"),
                _make_ledger_row(1, "2023-12-02 05:00", worked=2),
                *(
                    _make_ledger_row(1, f"2023-12-{day} 04:30", worked=8, site="LEAVE")
                    for day in ("03", "04", "25")
                ),
                _make_ledger_row(1, "2023-12-31 18:30", worked=1),
            ),
        },
        _expected_december_muster_roll(),
    ),
    timesheets.net_presence_and_breaks: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "04:00", "06:00"),
                _make_ledger_row(1, "05:00", "05:30"),
                _make_ledger_row(1, "06:00", "07:00"),
                _make_ledger_row(1, "08:00", "09:00"),
                _make_ledger_row(1, "18:00", "20:00"),
                _make_ledger_row(1, "18:30", "19:00"),
                _make_ledger_row(1, "12:00", "11:00"),
            )
        },
        [(1, jan(10), 3, 6, 10, 9, 0.5), (1, jan(11), 1, 0.5, 0, 0, 0)],
    ),
    audits.overlapping_ledger_rows: (
        {
            "ledger": _with_ids(
                *[_make_ledger_row(1, "04:00", "06:00")] * 2,
                _make_ledger_row(1, "06:00", "07:00"),
                _make_ledger_row(1, "01-09 20:00", "04:00:00.000001", site="LEAVE"),
                _make_ledger_row(1, "05:00", "05:00"),
                _make_ledger_row(1, "05:00"),
                _make_ledger_row(2, "04:00", "06:00"),
            )
        },
        [(1, 1, 2, 1), (2, 1, 2, 1), (4, 1, 2, 0)],
    ),
    audits.overnight_stays: (
        {
            "punches": _with_ids(
                _make_punch("20:00"),
                _make_punch("21:00", way="denied"),
                _make_punch("01-11 12:00", way="out", site="B"),
                _make_punch("20:00", 8),
                _make_punch("01-11 12:00:00.000001", 8, "out"),
                _make_punch("20:00", 9),
                _make_punch("01-11 02:00", 9, "main door Out", "MSACCESS"),
            )
        },
        [(1, 3, 7, "MSSQL", "A", at("14:30"), at("01-11 06:30"), 16)],
    ),
    ledger.pending_days: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "04:00"),
                _make_ledger_row(1, "05:00", "23:59"),
                _make_ledger_row(1, "06:00", "01-11 00:00"),
                _make_ledger_row(1, "07:00", "01-09 07:00"),
                _make_ledger_row(2, "04:00", worked=0),
            )
        },
        [(1, jan(10), 4, 1, 2)],
    ),
    ledger.preview_month_purge: (
        {
            "punches": _with_ids(
                _make_punch("2023-12-31 23:59"),
                _make_punch("01-01 00:00"),
                _make_punch("02-01 09:00", source="x"),
            ),
            "ledger": _with_ids(
                *(
                    _make_ledger_row(1, start, site="Site B")
                    for start in ("2022-12-01 00:00", "01-31 23:59", "2023-01-10 04:00")
                ),
                _make_ledger_row(1, "04:00", site="site b"),
            ),
        },
        [
            (1, 1, at("2022-12-01 00:00"), None, True, False),
            (2, 1, at("01-31 23:59"), None, False, True),
        ],
    ),
    sessions.punch_days: (
        {
            "punches": _with_ids(
                _make_punch("00:00"),
                _make_punch("23:59"),
                _make_punch(None, None),
                _make_punch("09:00", source="mssql"),
            )
        },
        [("MSSQL", 7, jan(10), 2), ("MSSQL", None, None, 1)],
    ),
    audits.punch_quality_profile: (
        {
            "punches": _with_ids(
                _make_punch("04:59:59", error=" "),
                _make_punch("05:00", None, error="\t"),
                _make_punch("05:00", None),
                _make_punch("06:00", way="main door In"),
                _make_punch(None, source=None, site=None),
            )
        },
        [
            ("MSSQL", "A", jan(10), 4, 2, 1, 1, 1, 1),
            (None, None, None, 1, 0, 0, 1, 0, 0),
        ],
    ),
    timesheets.punctuality_by_month: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "04:30", "13:30"),
                _make_ledger_row(1, "01-11 04:30:30", "01-11 13:00"),
                _make_ledger_row(1, "01-12 05:30"),
                _make_ledger_row(1, "01-12 18:30", "01-12 19:00"),
            )
        },
        [(1, JANUARY, 3, 2, 1, 60.5, 30)],
    ),
    audits.reader_outages: (
        {
            "punches": _with_ids(
                *map(_make_punch, ("08:00", "11:00", "11:59:59", "18:01", "23:00")),
                *map(_make_punch, ("01-11 18:00", "01-13 09:00", "01-13 20:00")),
            )
        },
        [
            ("A", at("08:00"), at("11:00"), 60),
            ("A", at("11:59:59"), at("18:01"), 21661 / 60),
        ],
    ),
    hours.recalculation_impact: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "04:00", "06:00", 9),
                _make_ledger_row(1, "01-11 04:00", worked=1),
                _make_ledger_row(1, "01-11 05:00", "01-11 08:00"),
                _make_ledger_row(
                    1, "2023-12-05 04:30", "2023-12-05 13:30", 8, "LEAVE", "LEAVE"
                ),
            )
        },
        [(1, DECEMBER, 1, 0, 8, 0, 0), (1, JANUARY, 3, 3, 10, 5, 2)],
    ),
    audits.reconcile_ledger_with_punches: (
        {
            "id_map": [(7, 1, "KIOSK"), (7, 2), (7, None)],
            "punches": _with_ids(
                _make_punch("09:30"),
                _make_punch("10:30", way="out"),
                _make_punch("11:30"),
            ),
            "ledger": _with_ids(
                _make_ledger_row(1, "04:00", "05:00"),
                *[_make_ledger_row(1, "06:00")] * 2,
                _make_ledger_row(2, "04:00", "05:00", site="LEAVE"),
                _make_ledger_row(2, "06:00"),
                _make_ledger_row(2, "07:00"),
                _make_ledger_row(3, "04:00"),
            ),
        },
        [(2, jan(10), 1, 1, 1)],
    ),
    timesheets.rolling_work_hours: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "01-01 04:00", worked=1),
                _make_ledger_row(1, "01-07 18:29", worked=2),
                _make_ledger_row(1, "01-07 18:30"),
                _make_ledger_row(1, "01-28 04:00", worked=-4),
                _make_ledger_row(1, "01-29 04:00", worked=8),
            )
        },
        [
            (1, jan(1), 1, 1, 1, 1),
            (1, jan(7), 2, 3, 3, 2),
            (1, jan(8), 0, 2, 3, 2),
            (1, jan(28), -4, -4, -1, 1),
            (1, jan(29), 8, 4, 6, 2),
        ],
    ),
    audits.stored_hours_audit: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "04:00", worked=0),
                _make_ledger_row(1, "04:00", "03:00"),
                _make_ledger_row(1, "04:00", "01-11 04:30", 24.5),
                _make_ledger_row(1, "04:00", "01-11 04:00"),
                _make_ledger_row(1, "04:00", "05:00", 1.001),
                _make_ledger_row(1, "04:00", "05:00:01", 1),
                _make_ledger_row(1, "04:00"),
            )
        },
        [
            (1, 1, "hours_while_open", 0, None),
            (2, 1, "reversed", None, -1),
            (3, 1, "too_long", 24.5, 24.5),
            (4, 1, "missing_hours", None, 24),
            (5, 1, "mismatch", 1.001, 1),
        ],
    ),
    identity.unmapped_persons: (
        {
            "id_map": [(7, None, "MSSQL"), (8, 1, "KIOSK")],
            "punches": _with_ids(
                *map(_make_punch, ("09:00", "10:00", None)),
                _make_punch(None, source=None),
                _make_punch("09:00", 8),
            ),
        },
        [(7, "MSSQL", 3, 1, at("09:00"), at("10:00")), (7, None, 1, 0, None, None)],
    ),
    timesheets.weekly_overtime: (
        {
            "ledger": _with_ids(
                _make_ledger_row(1, "01-07 18:29", worked=35),
                _make_ledger_row(1, "01-02 04:30", worked=8, site="LEAVE"),
                _make_ledger_row(1, "01-07 18:30", worked=40),
                _make_ledger_row(1, "01-29 04:00"),
            )
        },
        [
            (1, jan(1), 43, 3, 3, 0),
            (1, jan(8), 40, 0, 3, 0),
            (1, jan(29), 0, 0, -37, 1),
        ],
    ),
    timesheets.work_on_days_off: (
        {
            "ledger": _with_ids(
                _make_ledger_row(
                    9, "01-09 04:30", site=HOLIDAY, remark="public holidays"
                ),
                _make_ledger_row(1, "04:30", worked=8, site="LEAVE"),
                _make_ledger_row(1, "01-11 04:30", worked=7.9, site="LEAVE"),
                *(
                    _make_ledger_row(1, start, worked=1)
                    for start in ("01-09 05:00", "05:00", "01-11 05:00", "01-12 18:29")
                ),
                _make_ledger_row(1, "01-12 18:30"),
            )
        },
        [
            (1, jan(9), False, True, False, 1, 1),
            (1, jan(10), False, False, True, 1, 1),
            (1, jan(13), True, False, False, 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {
        query: write_tables(tmp_path_factory.mktemp("case"), tables)
        for query, (tables, _) in CASES.items()
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda fn: collect_rows(fn(spark, data_dirs[fn])), query)
            for query in CASES
        }


@pytest.mark.parametrize("query", CASES)
def test_report_returns_expected_rows(query, results):
    assert results[query].result() == CASES[query][1]
