"""Streaming alerts for entry punches with no matching exit."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.functions.clock import date_of, timestamp_literal
from shiftledger.functions.durations import period_index
from shiftledger.functions.kinds import is_entry, is_valid_punch
from shiftledger.scaling.actions import run_concurrently
from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.scratch import materialize
from shiftledger.sources.tables import Table
from shiftledger.sources.warehouse import Transaction, Warehouse
from shiftledger.streaming.sink import build_warehouse_writer

CHECKOUT_ALERTS = Table(
    "checkout_alerts",
    "punch_id bigint, person_id bigint, facility string, log_date_time timestamp_ntz, deadline timestamp_ntz, "
    "data_source string",
    partition="CAST(log_date_time AS DATE)",
    gather=True,
)
# Unmatched entries that are not yet overdue. Holds at most one `wait` interval of data.
PENDING_ENTRIES = Table("checkout_alerts_waiting", CHECKOUT_ALERTS.ddl)
SEEN_EXITS = Table(
    "checkout_alerts_exits",
    "person_id bigint, data_source string, log_date_time timestamp_ntz",
    partition="CAST(log_date_time AS DATE)",
    gather=True,
)
_EVENT_TIME_MARK = "checkout_alerts_clock"
_BADGE_PERIOD_KEYS = ["person_id", "data_source", "period"]


def missing_checkouts(
    punches: DataFrame, warehouse: Warehouse, wait: timedelta = timedelta(hours=16)
) -> DataStreamWriter:
    """Build a writer that maintains `CHECKOUT_ALERTS`: entries with no exit for the same badge within `wait`.

    An alert is raised once the stream's maximum event time passes the deadline, and retracted if a
    matching exit arrives late.
    """
    if wait <= timedelta(0):
        raise ValueError("the waiting time must be positive")
    valid_punches = punches.filter(is_valid_punch()).select(
        col("id").alias("punch_id"),
        "person_id",
        "facility",
        "log_date_time",
        (col("log_date_time") + lit(wait)).alias("deadline"),
        "data_source",
        is_entry().alias("is_in"),
    )
    wait_days = math.ceil(wait / timedelta(days=1))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        max_time_by_date = dict(
            batch_df.groupBy(date_of("log_date_time"))
            .agg(F.max("log_date_time"))
            .collect()
        )
        if not max_time_by_date:
            return
        prev_max_event_time = datetime.fromisoformat(
            txn.marks.get(_EVENT_TIME_MARK, str(max(max_time_by_date.values())))
        )
        max_event_time = max(prev_max_event_time, *max_time_by_date.values())

        # Recompute the dates in the lookback window of a new exit, plus those that may have pending entries.
        entry_dates = _expand_dates(
            [*max_time_by_date, prev_max_event_time.date()], before=wait_days
        )
        entries = (
            txn.read(CHECKOUT_ALERTS, entry_dates)
            .unionByName(txn.read(PENDING_ENTRIES))
            .unionByName(batch_df.filter("is_in").drop("is_in"))
        )
        new_exits = SEEN_EXITS.conform(batch_df.filter(~col("is_in")))
        exits = txn.read(
            SEEN_EXITS, _expand_dates(list(max_time_by_date), after=wait_days)
        ).unionByName(new_exits)
        unmatched_entries = materialize(find_unmatched_entries(entries, exits, wait))

        is_overdue = col("deadline") < timestamp_literal(max_event_time)
        run_concurrently(
            txn.spark,
            lambda: txn.replace(
                CHECKOUT_ALERTS, unmatched_entries.filter(is_overdue), entry_dates
            ),
            lambda: txn.replace(PENDING_ENTRIES, unmatched_entries.filter(~is_overdue)),
            lambda: txn.append(SEEN_EXITS, new_exits),
        )
        txn.marks[_EVENT_TIME_MARK] = str(max_event_time)

    return build_warehouse_writer(
        valid_punches, warehouse, CHECKOUT_ALERTS.name, process_batch
    )


def find_unmatched_entries(
    entries: DataFrame, exits: DataFrame, wait: timedelta
) -> DataFrame:
    """Return entries with no exit for the same badge between the entry time and `wait` later, inclusive.

    Timestamps are bucketed into periods of length `wait`. Only the last exit in the entry's period and the
    first exit in the next need checking, so each period's exits are aggregated to two timestamps.
    """
    event_time = col("log_date_time")
    exploded_exits = exits.select(
        "*", explode(array(lit(0), lit(1))).alias("periods_back")
    )
    exit_bounds = (
        exploded_exits.withColumn(
            "period", period_index(event_time, wait) - col("periods_back")
        )
        .groupBy(*_BADGE_PERIOD_KEYS)
        .agg(
            F.max(when(col("periods_back") == 0, event_time)).alias("last_own"),
            F.min(when(col("periods_back") == 1, event_time)).alias("first_next"),
        )
    )
    has_exit = (col("last_own") >= event_time) | (
        col("first_next") <= event_time + lit(wait)
    )
    joined = lookup_join(
        entries.withColumn("period", period_index(event_time, wait)),
        exit_bounds,
        _BADGE_PERIOD_KEYS,
    )
    return joined.filter(~coalesce(has_exit, lit(False))).select(*entries.columns)


def _expand_dates(dates: list[date], before: int = 0, after: int = 0) -> list[str]:
    return sorted(
        {
            str(day + timedelta(days=offset))
            for day in dates
            for offset in range(-before, after + 1)
        }
    )
