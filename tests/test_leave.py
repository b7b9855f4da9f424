"""Tests for leave and holiday credits with hand-computed results. Times are UTC; 2024-01-09 is a holiday."""

from datetime import date, timedelta

import pytest

from shiftledger import DEFAULT_POLICY, Policy
from shiftledger.operators import leave
from shiftledger.operators.holidays import build_holiday_credits
from shiftledger.sources import tables
from tests.support import at, make_df, collect_rows

AS_OF = date(2024, 1, 31)
HALF_DAY = {"number_of_days": 0.5}
THREE_DAY_SPAN = {"date_to": at("01-12 13:30")}


def _full_day_bookings(*days):
    return [(f"{day} 04:30", f"{day} 13:30", 8) for day in days]


# Each case covers one employee: (leave requests, work sessions, expected bookings).
CASES = {
    "weekend and holiday are skipped": (
        [{"date_from": at("01-05 04:30"), "number_of_days": 3}],
        [],
        _full_day_bookings("01-05", "01-08", "01-10"),
    ),
    "a day and a half books two": (
        [{**THREE_DAY_SPAN, "number_of_days": 1.5}],
        [],
        _full_day_bookings("01-10", "01-11"),
    ),
    "negative days count": (
        [{**THREE_DAY_SPAN, "number_of_days": -2}],
        [],
        _full_day_bookings("01-10", "01-11"),
    ),
    "an endless request is capped": (
        [{"date_to": at("9999-12-31 00:00")}],
        [],
        _full_day_bookings("01-10"),
    ),
    "dates are local": (
        [{"date_from": at("19:00"), "date_to": at("19:00")}],
        [],
        _full_day_bookings("01-11"),
    ),
    "a draft counts": ([{"leave_state": "draft"}], [], _full_day_bookings("01-10")),
    "half day without work": ([HALF_DAY], [], [("04:30", "08:30", 4)]),
    "half day after work": (
        [HALF_DAY],
        [("05:00", "09:00", 4)],
        [("09:00", "13:00", 4)],
    ),
    "half day before work": (
        [HALF_DAY],
        [("09:00", "13:00", 4)],
        [("05:00", "09:00", 4)],
    ),
    "as late as early": ([HALF_DAY], [("07:00", "11:00", 4)], [("03:00", "07:00", 4)]),
    "no slot for the punctual": ([HALF_DAY], [("04:30", "08:00", 3.5)], []),
    "half day on a full day's work": (
        [HALF_DAY],
        [("05:00", "13:00", 8)],
        [("04:30", "08:30", 4)],
    ),
    "equal slots are booked once": (
        [HALF_DAY, HALF_DAY],
        [("05:00", "09:00", 4)],
        [("09:00", "13:00", 4)],
    ),
    "the ledger's row wins": ([{}], [("04:30", "13:30", 9)], []),
    "requests passed over": (
        [
            {"leave_state": "refuse"},
            {"leave_state": None},
            {"holiday_status_id": 9},
            {"date_from": at("2023-12-31 23:00")},
            {"date_to": at("01-08 04:30")},
            {"date_to": None},
            {"number_of_days": 0},
            {"number_of_days": None},
        ],
        [],
        [],
    ),
}


def _book_leave(spark, cases, booking_fn=leave.leave_bookings, policy=DEFAULT_POLICY):
    defaults = {
        "date_from": at("04:30"),
        "date_to": at("13:30"),
        "number_of_days": 1,
        "holiday_status_id": 1,
    }
    requests = []
    ledger_rows = [(0, -1, at("01-09 04:30"), at("01-09 12:30"), 8, "public holidays")]
    for employee_id, (case_requests, work_sessions, *_) in enumerate(cases):
        base_request = {
            **defaults,
            "employee_id": employee_id,
            "leave_state": "validate",
        }
        requests += [
            {**base_request, "id": 100 * employee_id + n, **request}
            for n, request in enumerate(case_requests)
        ]
        ledger_rows += [
            (None, employee_id, at(start), at(end), hours)
            for start, end, hours in work_sessions
        ]
    ledger_df = make_df(spark, tables.LEDGER, ledger_rows)
    leave_types_df = make_df(spark, tables.LEAVE_TYPES, [(1,)])
    days_df = leave.get_leave_working_days(
        make_df(spark, tables.LEAVES, requests),
        leave_types_df,
        ledger_df,
        AS_OF,
        policy,
    )
    return collect_rows(
        booking_fn(days_df, ledger_df, policy),
        "leave_id",
        "check_in",
        "check_out",
        "worked_hours",
    )


@pytest.fixture(scope="module")
def bookings(spark):
    return _book_leave(spark, CASES.values())


@pytest.mark.parametrize("name", CASES)
def test_leave_requests_produce_expected_bookings(name, bookings):
    employee_id = list(CASES).index(name)
    expected = [
        (100 * employee_id, at(start), at(end), hours)
        for start, end, hours in CASES[name][2]
    ]
    assert [row for row in bookings if row[0] // 100 == employee_id] == expected


@pytest.mark.parametrize("folded_rows", [0, 3, leave.MAX_FOLDED_ROWS])
def test_half_days_in_request_order_account_for_earlier_bookings(
    spark, monkeypatch, folded_rows
):
    monkeypatch.setattr(leave, "MAX_FOLDED_ROWS", folded_rows)
    next_day_request = {
        **HALF_DAY,
        "date_from": at("01-11 04:30"),
        "date_to": at("01-11 08:30"),
    }
    same_day_case = ([HALF_DAY] * 4, [("05:00", "06:00", 1)])
    night_shift_case = (
        [HALF_DAY, next_day_request],
        [("16:30", "01-11 00:30", 7), ("01-11 06:00", "01-11 10:00", 4)],
    )
    assert _book_leave(
        spark, [same_day_case, night_shift_case], leave.leave_bookings_in_request_order
    ) == [
        (0, at("06:00"), at("10:00"), 4),
        (1, at("10:00"), at("14:00"), 4),
        (2, at("04:30"), at("08:30"), 4),
        (100, at("01-11 00:30"), at("01-11 04:30"), 4),
        (101, at("01-11 04:30"), at("01-11 08:30"), 4),
    ]


def test_policy_sets_weekend_office_hours_and_credited_hours(spark):
    policy = Policy(
        zone="+04:00",
        office_start=timedelta(hours=8),
        office_end=timedelta(hours=15),
        day_hours=7,
        weekend=(4, 5),
    )
    request = {"date_from": at("01-12 04:00"), "date_to": at("01-14 11:00")}
    assert _book_leave(spark, [([request], [])], policy=policy) == [
        (0, at("01-14 04:00"), at("01-14 11:00"), 7)
    ]


@pytest.mark.parametrize(
    ("accounts", "posted"),
    [(["HEAD Office", "headland office"], 1), (["office head", None], 0)],
)
def test_holiday_credits_require_eligible_employee_and_matching_account(
    spark, accounts, posted
):
    holiday = date(2024, 1, 26)
    employees = [
        (1, "a", True, 1),
        (2, "b", False, 1),
        (3, "c", True, 2),
        (4, "d", True, None),
    ]
    holiday_lines = [
        (1, date(2023, 1, 26)),
        (2, holiday, "b"),
        (2, holiday, "Z"),
        (2, holiday, None),
    ]
    credits_df = build_holiday_credits(
        make_df(spark, tables.EMPLOYEES, employees),
        make_df(spark, tables.STAFF_RESOURCES, [(1, True), (2, False)]),
        make_df(spark, tables.HOLIDAY_LINES, holiday_lines),
        make_df(spark, tables.HOLIDAY_YEARS, [(1, 2023), (2, 2024)]),
        make_df(spark, tables.ACCOUNTS, [(name,) for name in accounts]),
        "%head%office%",
        AS_OF,
    )
    expected_credit = (
        1,
        at("01-26 04:30"),
        at("01-26 12:30"),
        8,
        "public holidays",
        "Z",
        "PUBLIC_HOLIDAY",
    )
    assert collect_rows(credits_df) == [expected_credit] * posted
