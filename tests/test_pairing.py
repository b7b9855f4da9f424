"""Tests for pairing punches into sessions, with hand-computed results."""

import pytest

from shiftledger import Policy
from shiftledger.operators import pairing
from shiftledger.sources.tables import PUNCHES, TableFolder
from tests.support import at, make_df, collect_rows

UTC_POLICY = Policy(zone="+00:00")

# Each case covers one day: (punches in arrival order, expected sessions).
DAY_CASES = {
    "two sessions": (
        "in 09:00, out 13:00, in 14:00, out 18:30",
        [("09:00", "13:00", 4), ("14:00", "18:30", 4.5)],
    ),
    "the last of a run stays": (
        "in 09:00, in 09:30, out 17:00, out 17:30",
        [("09:30", "17:30", 8)],
    ),
    "a leading out goes": ("out 08:00, in 09:00, out 17:00", [("09:00", "17:00", 8)]),
    "a second leading out stays": (
        "out 08:00, out 08:30, in 09:00, out 17:00",
        [("09:00", "08:30", -0.5)],
    ),
    "before five is ignored": ("in 04:59:59.999999, out 12:00", []),
    "five to midnight counts": ("in 05:00, out 23:30", [("05:00", "23:30", 18.5)]),
    "another direction splits a run": (
        "in 09:00, denied 09:15, in 09:30, out 17:00",
        [("09:00", "17:00", 8), ("09:30", None, None)],
    ),
    "a night shift stays open": ("in 22:00, out 01-11 06:00", [("22:00", None, None)]),
    "runs go by arrival": ("in 09:30, in 09:00, out 17:00", [("09:00", "17:00", 8)]),
    "equal times go by arrival": ("in 09:00, out 09:00", [("09:00", "09:00", 0)]),
}


def _make_punches(spark, *days):
    events = [
        (person_id, *punch.split(" ", 1))
        for person_id, day in enumerate(days)
        for punch in day.split(", ")
    ]
    return make_df(
        spark,
        PUNCHES,
        [
            (n, at(time), person_id, None, direction, "MSSQL")
            for n, (person_id, direction, time) in enumerate(events)
        ],
    )


@pytest.fixture(scope="module")
def sessions(spark):
    sessions_df = pairing.build_staged_sessions(
        _make_punches(spark, *(day for day, _ in DAY_CASES.values())), UTC_POLICY
    )
    return collect_rows(
        sessions_df, "person_id", "check_in", "check_out", "worked_hours"
    )


@pytest.mark.parametrize("name", DAY_CASES)
def test_punches_produce_expected_sessions(name, sessions):
    person_id = list(DAY_CASES).index(name)
    expected = [
        (person_id, at(start), at(end), hours)
        for start, end, hours in DAY_CASES[name][1]
    ]
    assert [session for session in sessions if session[0] == person_id] == expected


def test_sessions_are_stored_in_utc(spark):
    sessions_df = pairing.build_staged_sessions(
        _make_punches(spark, "in 05:00, out 13:00")
    )
    assert collect_rows(sessions_df, "check_in", "check_out") == [
        (at("01-09 23:30"), at("07:30"))
    ]


def test_worked_hours_use_elapsed_time_across_dst_transition(spark):
    punches_df = _make_punches(spark, "in 03-31 01:00, out 03-31 04:00")
    sessions_df = pairing.build_staged_sessions(
        punches_df, Policy(zone="Europe/Berlin", punch_hours=(0, 23))
    )
    assert collect_rows(sessions_df, "check_in", "check_out", "worked_hours") == [
        (at("03-31 00:00"), at("03-31 02:00"), 2)
    ]


@pytest.mark.parametrize(
    ("error", "opening_punches"), [(None, [1, 3]), ("  ", [1, 3]), ("\t", [3])]
)
def test_other_source_punch_separates_repeated_punches_unless_it_has_an_error(
    spark, error, opening_punches
):
    punches = [
        (1, at("09:00"), 7, None, "in", "MSSQL", None, "its own errors are retried"),
        (2, at("09:10"), 7, None, "main door In", "MSACCESS", None, error),
        (3, at("09:20"), 7, None, "in", "MSSQL"),
    ]
    assert collect_rows(
        pairing.build_staged_sessions(make_df(spark, PUNCHES, punches)), "punch_id"
    ) == [(n,) for n in opening_punches]


def test_every_punch_is_assigned_an_outcome(spark):
    punches_df = _make_punches(
        spark,
        "in 04:00, out 08:00, in 09:00, in 09:01, out 12:00, x 12:30, out 13:00",
        "in 14:00",
    )
    assert collect_rows(pairing.get_punch_outcomes(punches_df)) == [
        (0, "outside_hours", None, None),
        (1, "leading_out", None, None),
        (2, "repeated", None, None),
        (3, "paired", 1, 4),
        (4, "paired", 1, 3),
        (5, "other_direction", None, None),
        (6, "spare_out", 2, None),
        (7, "open_in", 1, None),
    ]


def test_sessions_are_independent_of_input_order_and_partitioning(spark, odd_dir):
    punches_df = TableFolder(spark, odd_dir).read(PUNCHES)
    reordered_df = punches_df.repartition(7, "facility").sortWithinPartitions(
        "direction"
    )
    assert collect_rows(pairing.build_staged_sessions(reordered_df)) == collect_rows(
        pairing.build_staged_sessions(punches_df)
    )
