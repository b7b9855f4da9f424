"""Null-safe predicates that classify punches and ledger rows. None evaluates to null."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from shiftledger.policy import (
    HOLIDAY_FACILITY,
    INVALID_REMARK,
    LEAVE_FACILITY,
    SOURCES,
    Source,
)

MAX_SESSION_DURATION = timedelta(hours=24)


def is_from_source(source: Source) -> Column:
    """Match punches or id map rows from the given source system."""
    return col("data_source").eqNullSafe(source.name)


def is_entry() -> Column:
    """Match punches whose direction is their source system's entry label."""
    return reduce(
        or_,
        (is_from_source(s) & col("direction").eqNullSafe(s.in_label) for s in SOURCES),
    )


def is_exit() -> Column:
    """Match punches whose direction is their source system's exit label."""
    return reduce(
        or_,
        (is_from_source(s) & col("direction").eqNullSafe(s.out_label) for s in SOURCES),
    )


def is_from_known_source() -> Column:
    """Match punches or id map rows from either source system."""
    return reduce(or_, (is_from_source(source) for source in SOURCES))


def has_person_and_time() -> Column:
    """Match punches with a non-null person id and timestamp."""
    return col("person_id").isNotNull() & col("log_date_time").isNotNull()


def is_valid_punch() -> Column:
    """Match entry or exit punches with a person id and a timestamp."""
    return has_person_and_time() & (is_entry() | is_exit())


def is_leave_row() -> Column:
    """Match ledger rows that credit leave."""
    return col("facility").eqNullSafe(LEAVE_FACILITY)


def is_holiday_row() -> Column:
    """Match ledger rows that credit a public holiday."""
    return col("facility").eqNullSafe(HOLIDAY_FACILITY)


def is_work_row() -> Column:
    """Match ledger rows that record attendance rather than a leave or holiday credit."""
    return ~is_leave_row() & ~is_holiday_row()


def is_flagged() -> Column:
    """Match ledger rows on days that a recalculation flagged as invalid."""
    return col("remarks").eqNullSafe(INVALID_REMARK)


def is_pending() -> Column:
    """Match ledger rows whose worked hours have not been computed yet."""
    return col("worked_hours").isNull()


def is_open() -> Column:
    """Match sessions or ledger rows without a check-out."""
    return col("check_out").isNull()


def has_positive_duration() -> Column:
    """Match ledger rows whose check-out is after their check-in."""
    return ~is_open() & (col("check_out") > col("check_in"))


def is_complete_session() -> Column:
    """Match work rows with a plausible duration, suitable as training data."""
    within_limit = col("check_out") <= col("check_in") + lit(MAX_SESSION_DURATION)
    return is_work_row() & has_positive_duration() & within_limit
