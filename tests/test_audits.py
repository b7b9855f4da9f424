"""Test audits that have no reference SQL, and audit code paths that typical data does not exercise."""

from collections import Counter
from datetime import timedelta
from statistics import mean

import pytest

from shiftledger import Policy, TableFolder
from shiftledger.queries import audits, hours_sql, mending
from shiftledger.queries.common_sql import IS_WORK_ROW, LOCAL_MONTH, UTC_OFFSET
from shiftledger.reports.badge_misuse import buddy_punch_pairs
from shiftledger.reports.repairs import suggest_invalid_day_repairs
from shiftledger.scaling.scratch import materialize
from shiftledger.sources.tables import ID_MAP, LEDGER, PUNCHES
from tests.support import at, make_df, collect_rows, collect_sql_rows, write_tables


def test_sample_takes_25_unchanged_rows_from_each_stratum(spark, either_dir):
    population = collect_sql_rows(
        f"""SELECT id, facility, {LOCAL_MONTH} AS month, employee_id, check_in, check_out,
                   count(*) OVER (PARTITION BY facility, month) FROM ledger WHERE {IS_WORK_ROW}""",
        either_dir,
    )
    sample = collect_rows(audits.audit_sample_sessions(spark, either_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[1:3] for row in sample) == {
        row[1:3]: min(25, row[-1]) for row in population
    }


@pytest.mark.parametrize(
    ("session", "tables"),
    [("spark", "data_dir"), ("spark", "odd_dir"), ("slicing_spark", "odd_dir")],
)
def test_repairs_resolve_all_invalid_days(request, tmp_path, session, tables):
    spark = request.getfixturevalue(session)
    input_dir = request.getfixturevalue(tables)
    repairs = materialize(audits.suggest_invalid_day_repairs(spark, input_dir))
    invalid_days = {
        row[:2] for row in collect_sql_rows(hours_sql.INVALID_DAYS, input_dir)
    }
    assert (
        set(collect_rows(repairs, "employee_id", "work_date")) == invalid_days != set()
    )
    assert (
        repairs.drop("work_date").distinct().count()
        == repairs.select("ledger_id").distinct().count()
    )

    before = collect_rows(TableFolder(spark, input_dir).read(LEDGER))
    after = collect_rows(mending.apply_suggested_repairs(spark, input_dir))
    repaired = [row[:-1] for row in after if row[-1] != "remove"]
    assert (
        collect_sql_rows(
            hours_sql.INVALID_DAYS, write_tables(tmp_path, {"ledger": repaired})
        )
        == []
    )
    assert {row[:1] for row in after if row[-1] != "keep"} == set(
        collect_rows(repairs, "ledger_id")
    )
    for old, (*new, action) in zip(before, after, strict=True):
        _assert_edit_is_allowed(old, tuple(new), action, invalid_days)
    key_counts, old_key_counts = (
        Counter(row[1:4] for row in ledger if row[3]) for ledger in (repaired, before)
    )
    assert all(
        count <= max(old_key_counts[key], 1) for key, count in key_counts.items()
    )
    if tables == "data_dir":
        old, new = (
            _count_punch_support(ledger, input_dir) for ledger in (before, repaired)
        )
        assert (
            mean(min(new[day] / old[day], 1) for day in invalid_days if old[day]) >= 0.8
        )


def _assert_edit_is_allowed(old_row, new_row, action, invalid_days):
    row_id, employee_id, check_in, check_out, hours, remarks, *rest = old_row
    assert action == "keep" or any(
        ts and (employee_id, ts.date()) in invalid_days for ts in (check_in, check_out)
    )
    if action in ("reopen", "retime"):
        check_in, check_out = new_row[2:4] if action == "retime" else (check_in, None)
        hours = check_out and (check_out - check_in) / timedelta(hours=1)
    if (
        action != "remove"
        and remarks == "Invalid entries"
        and (employee_id, check_in.date()) in invalid_days
    ):
        remarks = None
    assert new_row == (row_id, employee_id, check_in, check_out, hours, remarks, *rest)


def _count_punch_support(ledger, input_dir):
    """Count the distinct ledger timestamps that match a punch, per employee and date."""
    punches_sql = f"SELECT employee_id, log_date_time - {UTC_OFFSET} FROM punches JOIN id_map USING (person_id)"
    events = {(row[1], ts) for row in ledger for ts in row[2:4] if ts}
    return Counter(
        (employee_id, ts.date())
        for employee_id, ts in events.intersection(
            collect_sql_rows(punches_sql, input_dir)
        )
    )


def test_repairs_use_punches_as_evidence(spark):
    # Every employee punched in at 04:00 and 09:00, and out at 08:00 and 12:00.
    sessions = {
        1: [("04:00", "08:00"), ("04:00", None), ("05:00", "06:00")],
        2: [("04:00", None), ("09:00", "12:00")],
        3: [("04:00", "10:00"), ("09:00", "12:00")],
        4: [("09:00", "12:00"), ("11:00", "15:00")],
        5: [("04:30", "07:00"), ("09:00", None)],
    }
    ledger = [
        (10 * employee_id + n, employee_id, *map(at, times))
        for employee_id, day in sessions.items()
        for n, times in enumerate(day)
    ]
    events = [("04:00", "in"), ("08:00", "out"), ("09:00", "in"), ("12:00", "out")]
    punches = make_df(
        spark,
        PUNCHES,
        [
            (n, at(time), 7, None, direction, "MSSQL")
            for n, (time, direction) in enumerate(events)
        ],
    )
    id_map = make_df(spark, ID_MAP, [(7, employee_id) for employee_id in sessions])

    repairs = suggest_invalid_day_repairs(
        make_df(spark, LEDGER, ledger), punches, id_map, Policy("+00:00")
    )
    assert collect_rows(
        repairs, "ledger_id", "action", "new_check_in", "new_check_out", "evidence"
    ) == [
        (11, "delete", None, None, None),
        (12, "delete", None, None, None),
        (20, "retime", at("04:00"), at("08:00"), "punch"),
        (30, "retime", at("04:00"), at("08:00"), "punch"),
        (41, "retime", at("12:00"), at("15:00"), "neighbour"),
    ]
