"""Test worked hours and invalid-day flags against manually calculated results."""

from datetime import date, timedelta

import pytest

from shiftledger.operators import hours
from shiftledger.queries.hours_sql import LEDGER_WITH_DAY_BY_DAY_HOURS
from shiftledger.sources.tables import LEDGER, TableFolder
from tests.support import assert_same_table, at, make_df, collect_rows, run_sql

MODES = {
    "snapshot": hours.fill_pending_hours,
    "day by day": hours.fill_pending_hours_day_by_day,
    "range": lambda ledger: hours.recompute_range_hours(
        ledger, date(2024, 1, 10), date(2024, 1, 11)
    ),
}
INVALID_REMARK = "Invalid entries"

# Each case holds one employee's input rows, the expected (hours, remarks), and per-mode overrides of that result.
CASES = {
    "apart": ([("04:00", "08:00"), ("09:00", "12:30")], [(4, None), (3.5, None)], {}),
    "touching": ([("04:00", "08:00"), ("08:00", "12:00")], [(4, None), (4, None)], {}),
    "no length": ([("04:00", "04:00")], [(0, None)], {}),
    "overlapping": (
        [("04:00", "08:00"), ("06:00", "10:00")],
        [(None, INVALID_REMARK), (2, INVALID_REMARK)],
        {},
    ),
    "left open": (
        [("04:00", None), ("06:00", "10:00")],
        [(None, INVALID_REMARK), (4, INVALID_REMARK)],
        {},
    ),
    "across midnight": ([("23:30", "01-11 08:00")], [(None, None)], {}),
    "full leave day": ([("04:30", "13:30", 8.0)], [(8, None)], {"range": [(9, None)]}),
    "overlapping with hours": (
        [("04:00", "08:00", 4.0), ("06:00", "10:00", 4.0)],
        [(4, None), (4, None)],
        {"range": [(None, INVALID_REMARK), (2, INVALID_REMARK)]},
    ),
    "a write reaches every row of its check-in": (
        [("04:00", "05:00"), ("04:00", "09:00", 5.0)],
        [(1, None), (1, None)],
        {"range": [(1, INVALID_REMARK), (1, INVALID_REMARK)]},
    ),
    "an out from before the range": (
        [("01-09 20:00", "05:00", 9.0), ("04:00", "08:00", 4.0)],
        [(9, None), (4, None)],
        {"range": [(9, None), (1, INVALID_REMARK)]},
    ),
    "filled before its own out": (
        [("20:00", "23:00"), ("22:00", "01-11 05:00"), ("01-11 04:00", "01-11 08:00")],
        [(None, INVALID_REMARK), (1, INVALID_REMARK), (1, INVALID_REMARK)],
        {"day by day": [(None, INVALID_REMARK), (1, INVALID_REMARK), (4, None)]},
    ),
}


@pytest.fixture(scope="module")
def computed(spark):
    rows = [
        (100 * employee_id + n, employee_id, at(start), at(end), *stored_hours)
        for employee_id, (sessions, _, _) in enumerate(CASES.values())
        for n, (start, end, *stored_hours) in enumerate(sessions)
    ]
    ledger = make_df(spark, LEDGER, rows)
    return {
        mode: collect_rows(
            fill_hours(ledger), "employee_id", "id", "worked_hours", "remarks"
        )
        for mode, fill_hours in MODES.items()
    }


@pytest.mark.parametrize("mode", MODES)
@pytest.mark.parametrize("name", CASES)
def test_computes_expected_hours_and_remarks(name, mode, computed):
    _, expected, overrides = CASES[name]
    employee_id = list(CASES).index(name)
    assert [
        row[2:] for row in computed[mode] if row[0] == employee_id
    ] == overrides.get(mode, expected)


@pytest.mark.parametrize(
    ("folded_outs", "chain_days"), [(hours.MAX_FOLDED_OUTS, [14, 400]), (5, [4, 14])]
)
def test_day_by_day_fills_alternate_rows_in_a_chain_of_overlapping_sessions(
    spark, monkeypatch, folded_outs, chain_days
):
    monkeypatch.setattr(hours, "MAX_FOLDED_OUTS", folded_outs)
    starts = [
        (employee_id, at("06:00") + timedelta(days=n))
        for employee_id, days in enumerate(chain_days)
        for n in range(days)
    ]
    rows = [
        (n, employee_id, start, start + timedelta(hours=25))
        for n, (employee_id, start) in enumerate(starts)
    ]
    actual = collect_rows(
        hours.fill_pending_hours_day_by_day(make_df(spark, LEDGER, rows)),
        "id",
        "worked_hours",
    )
    assert [worked_hours for _, worked_hours in actual] == [None, 1] * (
        sum(chain_days) // 2
    )


def test_iterative_fallback_matches_reference_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(hours, "MAX_FOLDED_OUTS", 0)
    result_df = hours.fill_pending_hours_day_by_day(
        TableFolder(spark, odd_dir).read(LEDGER)
    )
    assert_same_table(
        result_df.toArrow(), run_sql(LEDGER_WITH_DAY_BY_DAY_HOURS, odd_dir)
    )
