"""Hand-computed test cases for repairs, session restoration, overnight closure, ID assignment and published changes."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from shiftledger.plans import loads, mending
from shiftledger.queries import audits, mending_sql
from shiftledger.queries.mending import number_new_rows
from shiftledger.sources.tables import LEDGER, LEDGER_REPAIRS
from tests.support import (
    assert_same_table,
    at,
    collect_rows,
    run_sql,
    seed_warehouse,
    write_tables,
)

AS_OF = date(2024, 1, 31)
INVALID_REMARK = "Invalid entries"
HOLIDAY_TABLES = {
    "employees": [(1, "E1", True, 1)],
    "staff_resources": [(1, True)],
    "holiday_years": [(1, 2024)],
    "holiday_lines": [(1, date(2024, 1, 26), "Holiday")],
    "accounts": [("any",)],
}


def _make_flagged_row(row_id, employee_id, start, end=None, facility=None):
    return row_id, employee_id, at(start), at(end), None, INVALID_REMARK, None, facility


def test_applies_non_conflicting_repairs_and_clears_flags_on_valid_days(warehouse):
    ledger_rows = [
        *(
            _make_flagged_row(10 * employee_id, employee_id, "04:00", "06:00")
            for employee_id in (1, 2, 3, 4)
        ),
        *(
            _make_flagged_row(10 * employee_id + 1, employee_id, "05:00")
            for employee_id in (1, 2, 3, 4)
        ),
        _make_flagged_row(42, 4, "2023-06-01 04:00", "07:00"),
    ]
    repairs = [
        (1, 11, "remove", None, None, True),
        (2, 11, "retime", at("02-01 05:00"), at("02-01 04:00"), True),
        (3, 11, "remove", None, None, None),
        (4, 21, "retime", at("04:00"), at("06:00"), True),
        (6, 30, "retime", at("08:00"), at("09:00"), True),
        (5, 31, "retime", at("08:00"), at("09:00"), True),
        (7, 41, "remove", None, None, True),
        (8, 40, "Remove", None, None, True),
        (9, None, "remove", None, None, True),
    ]
    seed_warehouse(warehouse, ledger=ledger_rows, ledger_repairs=repairs)
    edited_df = mending.repair_invalid_days(
        warehouse, warehouse.read(LEDGER_REPAIRS)
    ).result()
    assert collect_rows(edited_df, "id") == [(11,), (31,), (41,)]
    assert collect_rows(
        warehouse.read(LEDGER), "id", "check_in", "worked_hours", "remarks"
    ) == [
        (10, at("04:00"), None, None),
        (11, at("02-01 05:00"), -1, None),
        (20, at("04:00"), None, INVALID_REMARK),
        (21, at("05:00"), None, INVALID_REMARK),
        (30, at("04:00"), None, None),
        (31, at("08:00"), 1, None),
        (40, at("04:00"), None, INVALID_REMARK),
        (42, at("2023-06-01 04:00"), None, INVALID_REMARK),
    ]


def test_newly_loaded_overnight_session_is_closed_only_once(warehouse):
    punches = [
        (1, at("22:00"), 7, None, "in", "MSSQL", "A"),
        (2, at("01-11 06:00"), 7, None, "out", "MSSQL", "A"),
    ]
    seed_warehouse(
        warehouse, **HOLIDAY_TABLES, punches=punches, device_users=[(7, "E1")]
    )
    for _ in range(2):
        loads.load_staged_punches(warehouse, "B").result()
    assert collect_rows(
        mending.close_overnight_sessions(warehouse).result(), "out_id"
    ) == [(2,)]
    assert mending.close_overnight_sessions(warehouse).result().isEmpty()
    assert collect_rows(warehouse.read(LEDGER), "check_out", "worked_hours") == [
        (at("01-11 00:30"), 8),
        (None, None),
    ]


def test_assigns_unique_ids_to_new_rows(spark, either_dir):
    numbered = number_new_rows(spark, either_dir).toArrow()
    original = numbered.set_column(0, "id", numbered["old_id"]).drop_columns("old_id")
    assert_same_table(
        original, run_sql(mending_sql.LEDGER_BEFORE_ID_ASSIGNMENT, either_dir)
    )
    max_id = run_sql("SELECT max(id) FROM ledger", either_dir)[0][0].as_py()
    ids = dict(
        zip(numbered["id"].to_pylist(), numbered["old_id"].to_pylist(), strict=True)
    )
    assert len(ids) == len(numbered) and all(
        new > max_id if old is None else new == old for new, old in ids.items()
    )


def test_suggested_repair_reopens_reversed_row_and_clears_day_flag(warehouse):
    ledger_rows = [
        _make_flagged_row(1, 1, "04:00", "06:00"),
        _make_flagged_row(2, 1, "08:00", "07:00"),
        _make_flagged_row(3, 2, "04:00", "06:00"),
    ]
    edited_df = mending.apply_suggested_repairs(
        seed_warehouse(warehouse, ledger=ledger_rows)
    ).result()
    assert collect_rows(edited_df, "id", "check_out", "repair_action") == [
        (2, at("07:00"), "reopen")
    ]
    actual = collect_rows(warehouse.read(LEDGER), "id", "check_out", "remarks")
    assert actual == [
        (1, at("06:00"), None),
        (2, None, None),
        (3, at("06:00"), INVALID_REMARK),
    ]


@pytest.mark.parametrize(
    "audit",
    [
        audits.overlapping_ledger_rows,
        audits.audit_sample_sessions,
        audits.suggest_invalid_day_repairs,
    ],
)
def test_audits_that_report_row_ids_raise_on_null_ids(spark, tmp_path, audit):
    data_dir = write_tables(
        tmp_path,
        {
            "ledger": [
                _make_flagged_row(None, 1, "04:00", end) for end in ("06:00", "07:00")
            ]
        },
    )
    with pytest.raises(PySparkException, match="number_new_rows"):
        audit(spark, data_dir).collect()
