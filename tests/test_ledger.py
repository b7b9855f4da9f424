"""Tests for inserting and purging ledger rows."""

import pytest
from pyspark.sql.functions import lit

from shiftledger import DATABASE_SOURCE
from shiftledger.functions.durations import sum_hours
from shiftledger.operators import ledger
from shiftledger.operators.staging import annotate_load_errors
from shiftledger.sources.tables import LEDGER, PUNCHES
from tests.support import at, make_df, collect_rows

SESSION_SCHEMA = "punch_id bigint, employee_id bigint, check_in timestamp_ntz, check_out timestamp_ntz, facility string"


@pytest.fixture
def stored(spark):
    return make_df(
        spark, LEDGER, [(1, 1, at("04:00"), at("08:00")), (2, 1, at("16:00"), None)]
    )


def test_append_rejects_invalid_sessions_individually(spark, stored):
    sessions = [
        (10, 1, at("04:00"), at("08:00"), "held by the ledger"),
        (12, 1, at("09:00"), at("12:00"), "a later punch"),
        *[(11, 1, at("09:00"), at("12:00"), "the earliest punch")] * 2,
        (13, None, at("13:00"), None, "nobody's"),
        *[(14, 1, at("16:00"), None, "open")] * 2,
    ]
    result = ledger.append_sessions(stored, make_df(spark, SESSION_SCHEMA, sessions))
    assert collect_rows(result.ledger, "id", "facility") == [
        (1, None),
        (2, None),
        (None, "open"),
        (None, "open"),
        (None, "the earliest punch"),
    ]
    assert collect_rows(result.rejects, "punch_id", "reason") == [
        (10, "duplicate"),
        (11, "duplicate"),
        (12, "duplicate"),
        (13, "missing_key"),
    ]


def test_null_safe_append_deduplicates_open_sessions(spark, stored):
    sessions_df = make_df(
        spark,
        SESSION_SCHEMA,
        [(10, 1, at("16:00")), (11, 1, at("17:00")), (12, 1, at("17:00"))],
    )
    assert collect_rows(
        ledger.append_sessions(stored, sessions_df, null_safe=True).accepted, "punch_id"
    ) == [(11,)]


def test_insert_ignore_is_idempotent_for_closed_rows(spark, stored):
    incoming_df = make_df(
        spark,
        SESSION_SCHEMA,
        [(10, 1, at("04:00"), at("08:00")), (11, 2, at("04:00"), at("08:00"))],
    )
    updated_df = ledger.insert_ignore(stored, incoming_df)
    assert collect_rows(updated_df, "id", "employee_id") == [(1, 1), (2, 1), (None, 2)]
    assert collect_rows(ledger.insert_ignore(updated_df, incoming_df)) == collect_rows(
        updated_df
    )


def test_load_errors_are_overwritten_only_for_the_given_source(spark):
    sources = ["MSSQL", "MSSQL", "MSACCESS", None]
    punches_df = make_df(
        spark,
        PUNCHES,
        [
            {"id": n, "data_source": s, "errors_desc": "old"}
            for n, s in enumerate(sources)
        ],
    )
    rejects_df = make_df(
        spark, "punch_id bigint, reason string", [(0, "missing_key"), (0, "duplicate")]
    )
    annotated_df = annotate_load_errors(punches_df, rejects_df, DATABASE_SOURCE)
    assert collect_rows(annotated_df, "id", "errors_desc") == [
        (0, "duplicate"),
        (1, None),
        (2, "old"),
        (3, "old"),
    ]


@pytest.mark.parametrize(
    ("staged", "year_aware", "removed"),
    [
        (["2023-12-20 09:00", "09:00"], True, [3]),
        (["2023-12-20 09:00", "09:00"], False, [1, 2]),
        ([None], False, []),
    ],
)
def test_purge_latest_month(spark, staged, year_aware, removed):
    check_ins = [
        ("2022-12-05 04:00", "B"),
        ("2023-12-05 04:00", "B"),
        ("04:00", "B"),
        ("04:00", "b"),
        ("04:00", None),
    ]
    ledger_rows = [
        {"id": n, "check_in": at(time), "facility": site}
        for n, (time, site) in enumerate(check_ins, start=1)
    ]
    punches_df = make_df(
        spark,
        PUNCHES,
        [{"log_date_time": at(time), "data_source": "MSSQL"} for time in staged],
    )

    result = ledger.purge_latest_month(
        make_df(spark, LEDGER, ledger_rows),
        punches_df,
        DATABASE_SOURCE,
        "B",
        year_aware,
    )
    assert collect_rows(result.removed, "id") == [(n,) for n in removed]
    assert collect_rows(result.kept, "id") == [
        (n,) for n in range(1, 6) if n not in removed
    ]


def test_purge_keeps_rows_with_null_empty_or_space_only_remarks(spark):
    remarks = [None, "", "  ", "\t", "LEAVE", "Invalid entries"]
    result = ledger.purge_remarked_rows(
        make_df(spark, LEDGER, [{"id": n, "remarks": r} for n, r in enumerate(remarks)])
    )
    assert (collect_rows(result.kept, "id"), collect_rows(result.removed, "id")) == (
        [(0,), (1,), (2,)],
        [(3,), (4,), (5,)],
    )


def test_redundant_open_rows_are_purged_even_without_ids(spark):
    ledger_rows = [
        (5, 1, at("04:00")),
        (None, 1, at("04:00")),
        *[(None, 1, at("06:00"))] * 3,
    ]
    ledger_rows += [(6, 1, at("08:00")), (None, 1, at("08:00"), at("09:00"))]
    result = ledger.purge_redundant_open_rows(make_df(spark, LEDGER, ledger_rows))
    assert collect_rows(result.kept, "check_in", "id") == [
        (at("04:00"), 5),
        (at("06:00"), None),
        (at("08:00"), None),
    ]
    assert collect_rows(result.removed, "id", "reason", "kept_id") == [
        (6, "closed_since", None),
        (None, "repeated", 5),
        *[(None, "repeated", None)] * 2,
    ]


def test_sum_hours_is_exact_and_does_not_overflow(spark):
    assert spark.range(80).agg(sum_hours(lit(0.1))).first()[0] == 8
    assert spark.range(1000).agg(sum_hours(lit(2e9))).first()[0] == 2e12
