"""Repair ledger rows: apply supervisor corrections, restore quarantined sessions and close overnight shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from shiftledger.functions.clock import date_of
from shiftledger.functions.durations import hours_between
from shiftledger.functions.kinds import is_flagged, is_open, is_work_row
from shiftledger.operators.hours import (
    with_next_event,
    flag_invalid_days,
    explode_ledger_events,
)
from shiftledger.operators.ledger import EMPLOYEE_DAY_KEY, LEDGER_KEY, filter_new_rows
from shiftledger.scaling.joins import lookup_join, semi_join, anti_join
from shiftledger.scaling.ordered import group_max, ordered_scan, position

REMOVE = "remove"
REOPEN = "reopen"
RETIME = "retime"
CHECK_IN_KEY = ["employee_id", "check_in"]


def get_latest_accepted_repairs(repairs: DataFrame) -> DataFrame:
    """Return each ledger row's latest accepted repair with a known action, as `(id, repair)`."""
    valid_repairs = repairs.filter(
        col("accepted") & col("repair_action").isin(REMOVE, RETIME)
    )
    repair = struct(
        "id", col("repair_action").alias("action"), "new_check_in", "new_check_out"
    )
    return valid_repairs.groupBy(col("ledger_id").alias("id")).agg(
        F.max(repair).alias("repair")
    )


def retimed(edited: DataFrame) -> DataFrame:
    """Return the rows with a retime `repair`, with times and hours updated. A null new time keeps the old value."""
    new_times = {
        name: coalesce(f"repair.new_{name}", name) for name in ("check_in", "check_out")
    }
    updated = edited.filter(col("repair.action") == RETIME).withColumns(new_times)
    return updated.withColumn("worked_hours", hours_between("check_in", "check_out"))


def get_suggested_repairs(suggestions: DataFrame) -> DataFrame:
    """Return `(id, repair)` for each row with a suggestion. The `reopen` action only clears the check-out."""
    is_reopen = col("new_check_out").isNull() & (col("new_check_in") == col("check_in"))
    action = (
        when(col("action") == "delete", REMOVE)
        .when(is_reopen, REOPEN)
        .otherwise(RETIME)
    )
    repair = struct(
        col("ledger_id").alias("id"),
        action.alias("action"),
        "new_check_in",
        "new_check_out",
    )
    return suggestions.select(
        col("ledger_id").alias("id"), repair.alias("repair")
    ).distinct()


def as_suggested(edited: DataFrame) -> DataFrame:
    """Apply each row's suggested `repair`, dropping rows marked for removal. A null check-out leaves the row open."""
    new_times = {name: col(f"repair.new_{name}") for name in ("check_in", "check_out")}
    updated = edited.filter(col("repair.action") != REMOVE).withColumns(new_times)
    return updated.withColumn("worked_hours", hours_between("check_in", "check_out"))


def drop_conflicting_retimes(proposed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop `retimed` rows whose key belongs to another ledger row, and keep the earliest repair per key.

    Open rows never conflict.
    """
    key_counts = ledger.groupBy(*LEDGER_KEY).agg(
        count("*").alias("holders"), F.min("id").alias("holder_id")
    )
    closed_rows = lookup_join(proposed.filter(~is_open()), key_counts, LEDGER_KEY)
    non_conflicting = closed_rows.filter(
        "holders IS NULL OR (holders = 1 AND holder_id = id)"
    ).select(*proposed.columns)
    return proposed.filter(is_open()).unionByName(
        filter_new_rows(ledger.limit(0), non_conflicting, "repair")
    )


def get_employee_days(rows: DataFrame) -> DataFrame:
    """Return the distinct employee-days of the rows, based on check-in date."""
    return rows.select("employee_id", date_of("check_in").alias("work_date")).distinct()


def get_events_for_days(ledger: DataFrame, days: DataFrame) -> DataFrame:
    """Return the ledger events on the given employee-days, regardless of their row's check-in date."""
    return semi_join(
        explode_ledger_events(ledger.select("id", *LEDGER_KEY)), days, EMPLOYEE_DAY_KEY
    )


def clear_invalid_flags(
    ledger: DataFrame, days: DataFrame, events: DataFrame
) -> DataFrame:
    """Clear the invalid flag from rows on those `days` that have a valid event sequence. Never adds a flag."""
    valid_days = anti_join(
        days, flag_invalid_days(with_next_event(events)), EMPLOYEE_DAY_KEY
    ).withColumn("valid", lit(True))
    joined = lookup_join(
        ledger.withColumn("work_date", date_of("check_in")),
        valid_days,
        EMPLOYEE_DAY_KEY,
    )
    remarks = when(col("valid").isNull() | ~is_flagged(), col("remarks"))
    return joined.withColumn("remarks", remarks).select(*ledger.columns)


def get_flagged_sessions(quarantine: DataFrame) -> DataFrame:
    """Return the work rows that were quarantined only because their day was flagged."""
    return quarantine.filter(is_flagged() & is_work_row())


def deduplicate_stays(stays: DataFrame) -> DataFrame:
    """Return `(employee_id, check_in, stay)`, keeping the overnight stay with the lowest `in_id` per key."""
    return stays.groupBy(*CHECK_IN_KEY).agg(
        F.min(struct("in_id", "out_id", "check_out", "worked_hours")).alias("stay")
    )


def close_overnight_rows(ledger: DataFrame, stays: DataFrame) -> DataFrame:
    """Return the ledger rows matching a stay from `deduplicate_stays`, with `out_id` set on those it closes.

    If all rows for an employee and check-in are open, the one with the lowest id gets the stay's check-out
    and hours. Rows without an id are treated as newest.
    """
    ranked = ordered_scan(
        lookup_join(ledger, stays, CHECK_IN_KEY, "inner"),
        CHECK_IN_KEY,
        [col("id").isNull(), "id"],
        place=position(),
        any_closed=group_max(~is_open()),
    )
    stay = when((col("place") == 1) & ~col("any_closed"), col("stay"))
    updated = ranked.withColumns(
        {name: coalesce(stay[name], name) for name in ("check_out", "worked_hours")}
    )
    return updated.select(*ledger.columns, stay["out_id"].alias("out_id"))
