"""Purge, insert, deduplication and daily aggregation operators for the attendance ledger."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from shiftledger.functions.clock import at_time, date_of, month_start
from shiftledger.functions.durations import sum_hours
from shiftledger.functions.kinds import is_flagged, is_from_source, is_open, is_pending
from shiftledger.functions.text import is_blank
from shiftledger.policy import Source
from shiftledger.scaling.joins import lookup_join, anti_join
from shiftledger.scaling.ordered import with_global_row_number, ordered_scan, position
from shiftledger.scaling.scratch import materialize
from shiftledger.scaling.sieve import sieve
from shiftledger.sources.tables import LEDGER

LEDGER_KEY = ["employee_id", "check_in", "check_out"]
EMPLOYEE_DAY_KEY = ["employee_id", "work_date"]


class PurgeResult(NamedTuple):
    """The kept and removed rows of a purge, which together make up the input ledger."""

    kept: DataFrame
    removed: DataFrame


class AppendResult(NamedTuple):
    """The updated ledger, the accepted sessions, and the rejected sessions with their `reason`."""

    ledger: DataFrame
    accepted: DataFrame
    refused: DataFrame

    @property
    def rejects(self) -> DataFrame:
        """Return `(punch_id, employee_id, reason)` for each rejected session."""
        return self.refused.select("punch_id", "employee_id", "reason")


def in_date_range(timestamp_col: str, start: date, end: date) -> Column:
    """Check whether a timestamp falls on a date from `start` to `end`, inclusive.

    Spark does not push `timestamp_ntz` predicates down to Parquet, so this filter provides no data skipping.
    """
    return (col(timestamp_col) >= at_time(lit(start))) & (
        col(timestamp_col) < at_time(lit(end), timedelta(days=1))
    )


def on_dates(timestamp_col: str, dates: list[date]) -> Column:
    """Check whether a timestamp falls on one of the given dates."""
    # Building the list in SQL takes one JVM call instead of several per date.
    dates_sql = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"CAST({timestamp_col} AS DATE) IN ({dates_sql})" if dates else "false")


def required_id() -> Column:
    """Return the `id` column for results that reference ledger rows. Evaluation fails on a null id."""
    return coalesce(
        "id", raise_error("a ledger row has no id yet: run number_new_rows first")
    ).alias("id")


def collect_staged_months(punches: DataFrame, source: Source) -> list[date]:
    """Collect the start date of each month in which the source has punches."""
    months = (
        punches.filter(is_from_source(source))
        .select(month_start("log_date_time").alias("month"))
        .dropna()
        .distinct()
    )
    return [row.month for row in months.collect()]


def is_latest_month(label: str, months: list[date], year_aware: bool) -> bool:
    """Check whether the ledger month identified by `label` is the latest of `months`.

    Unless `year_aware`, only month numbers are compared: December sorts after the following January
    and matches December of any year.
    """
    suffixes = [str(month) if year_aware else f"{month:-%m-%d}" for month in months]
    return bool(suffixes) and label.endswith(max(suffixes))


def in_latest_month(months: list[date], year_aware: bool) -> Column:
    """Check whether a ledger row's check-in falls in the latest month, as defined by `is_latest_month`."""
    if not months:
        return lit(False)
    if year_aware:
        return month_start("check_in") == lit(max(months))
    return F.month("check_in") == max(month.month for month in months)


def purge_latest_month(
    ledger: DataFrame,
    punches: DataFrame,
    source: Source,
    facility: str,
    year_aware: bool = True,
) -> PurgeResult:
    """Purge a facility's rows for the latest staged month so that it can be reloaded."""
    return purge_facility(
        ledger,
        facility,
        in_latest_month(collect_staged_months(punches, source), year_aware),
    )


def purge_facility(ledger: DataFrame, facility: str, in_period: Column) -> PurgeResult:
    """Purge a facility's rows for the given period."""
    should_purge = col("facility").eqNullSafe(facility) & in_period
    return PurgeResult(ledger.filter(~should_purge), ledger.filter(should_purge))


def purge_remarked_rows(ledger: DataFrame) -> PurgeResult:
    """Purge every row with a remark: holidays, leave, flagged sessions and manual notes."""
    return PurgeResult(
        ledger.filter(is_blank("remarks")), ledger.filter(~is_blank("remarks"))
    )


def filter_new_rows(
    ledger: DataFrame, rows: DataFrame, priority: str | None = None
) -> DataFrame:
    """Return the rows whose key is not yet in the ledger, treating null check-outs as equal.

    Rows are deduplicated by key, keeping the lowest `priority`. Ledger keys and incoming rows go through
    a single aggregation, so partial aggregation also collapses heavily duplicated keys before the shuffle.
    """
    value_columns = sorted(
        (name for name in rows.columns if name not in LEDGER_KEY),
        key=lambda name: name != priority,
    )
    candidates = rows.select(*LEDGER_KEY, struct(*value_columns).alias("offer"))
    deduplicated = (
        candidates.unionByName(ledger.select(*LEDGER_KEY), allowMissingColumns=True)
        .groupBy(*LEDGER_KEY)
        .agg(
            F.min("offer").alias("winner"),
            bool_or(col("offer").isNull()).alias("taken"),
        )
    )
    return (
        deduplicated.filter(~col("taken"))
        .select(*LEDGER_KEY, "winner.*")
        .select(*rows.columns)
    )


def drop_conflicting_rows(
    ledger: DataFrame, rows: DataFrame, priority: str | None = None
) -> DataFrame:
    """Drop incoming rows that would violate a unique index on the ledger key. Open rows never conflict."""
    return rows.filter(is_open()).unionByName(
        filter_new_rows(ledger, rows.filter(~is_open()), priority)
    )


def insert_ignore(
    ledger: DataFrame, rows: DataFrame, priority: str | None = None
) -> DataFrame:
    """Append rows to the ledger, skipping key conflicts as defined by `drop_conflicting_rows`."""
    return ledger.unionByName(
        LEDGER.conform(drop_conflicting_rows(ledger, rows, priority))
    )


def append_sessions(
    ledger: DataFrame, sessions: DataFrame, null_safe: bool = False
) -> AppendResult:
    """Append employee sessions to the ledger, rejecting invalid ones without failing the load.

    The reject reason is `missing_key` if the employee is null, and `duplicate` if the ledger or a session
    from an earlier punch has the same key. Open sessions are only deduplicated when `null_safe` is set.
    `sessions` is read twice, so pass a materialized DataFrame.
    """
    # Ledger rows have a null `punch_id`, so they sort first within each key.
    combined = sessions.unionByName(
        ledger.select(*LEDGER_KEY), allowMissingColumns=True
    )
    ranked = ordered_scan(
        combined, LEDGER_KEY, ["punch_id"], claim_no=position()
    ).filter(col("punch_id").isNotNull())
    is_duplicate = (col("claim_no") > 1) & (~is_open() | null_safe)
    reason = when(col("employee_id").isNull(), "missing_key").when(
        is_duplicate, "duplicate"
    )

    classified = materialize(ranked.withColumn("reason", reason).drop("claim_no"))
    accepted = classified.filter(col("reason").isNull()).drop("reason")
    return AppendResult(
        ledger.unionByName(LEDGER.conform(accepted)),
        accepted,
        classified.dropna(subset="reason"),
    )


def delete_matching_rows(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """Delete one ledger row per input row: the newest with the same key and facility, regardless of its hours."""
    join_keys = [*LEDGER_KEY, "facility"]
    delete_counts = rows.groupBy(*join_keys).agg(count("*").alias("withdrawn"))
    newest_first = [col("id").isNotNull(), bitwise_not("id")]
    ranked = ordered_scan(
        lookup_join(ledger, delete_counts, join_keys, "inner"),
        join_keys,
        newest_first,
        place=position(),
    )
    return anti_join(ledger, rows, join_keys).unionByName(
        ranked.filter("place > withdrawn").select(*ledger.columns)
    )


def number_new_rows(ledger: DataFrame, after_id: int) -> DataFrame:
    """Assign sequential ids following `after_id` to rows without one, in check-in order."""
    unnumbered = ledger.filter(col("id").isNull())
    numbered = with_global_row_number(
        unnumbered, ["check_in", "employee_id", "check_out"], "place"
    )
    return ledger.filter(col("id").isNotNull()).unionByName(
        numbered.withColumn("id", col("place") + after_id).drop("place")
    )


def purge_redundant_open_rows(ledger: DataFrame) -> PurgeResult:
    """Purge open rows with the same employee and check-in as a closed row or an older open row.

    Removed rows get `reason` and `kept_id` columns. Newly loaded rows have no id and are treated as newest.
    """
    check_in_key = ["employee_id", "check_in"]
    closed_rows = ledger.filter(~is_open())
    open_rows = materialize(ledger.filter(is_open()))
    candidates = sieve(open_rows, check_in_key)(closed_rows).possible
    oldest_closed = candidates.groupBy(*check_in_key).agg(
        F.min("id").alias("closer_id"), lit(True).alias("is_closed")
    )
    oldest_open = open_rows.groupBy(*check_in_key).agg(
        F.min(struct(col("id").isNull(), "id", struct(*ledger.columns).alias("row")))[
            "row"
        ].alias("oldest")
    )
    groups = materialize(oldest_open.join(oldest_closed, check_in_key, "left"))

    kept_open_rows = groups.filter(col("is_closed").isNull()).select("oldest.*")
    reasons = groups.select(
        *check_in_key,
        when(col("is_closed"), "closed_since").otherwise("repeated").alias("reason"),
        when(col("is_closed"), col("closer_id"))
        .otherwise(col("oldest.id"))
        .alias("kept_id"),
    )
    return PurgeResult(
        closed_rows.unionByName(kept_open_rows),
        lookup_join(open_rows.exceptAll(kept_open_rows), reasons, check_in_key),
    )


def get_pending_days(ledger: DataFrame) -> DataFrame:
    """Return employee-days with rows that are missing hours, usually because they are open or cross midnight."""
    return _group_by_employee_day(ledger.filter(is_pending())).agg(
        count("*").alias("pending_rows"),
        count_if(is_open()).alias("open_rows"),
        count_if(date_of("check_out") != date_of("check_in")).alias("crossing_rows"),
    )


def get_days_in_range(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Return the employee-days a range recalculation covers: those with a check-in from `start` to `end`."""
    return _group_by_employee_day(
        ledger.filter(in_date_range("check_in", start, end))
    ).agg(count("*").alias("row_count"))


def summarize_daily_attendance(ledger: DataFrame) -> DataFrame:
    """Aggregate first check-in, last check-out, hours and status per employee and UTC day, across all row types."""
    return _group_by_employee_day(ledger).agg(
        F.min("check_in").alias("first_in"),
        F.max("check_out").alias("last_out"),
        sum_hours("worked_hours").alias("total_hours"),
        count("*").alias("row_count"),
        count_if(is_pending()).alias("pending_rows"),
        bool_or(is_flagged()).alias("invalid"),
    )


def summarize_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate session counts, hours, first check-in and last check-out per employee and UTC day."""
    return _group_by_employee_day(sessions).agg(
        count("*").alias("session_count"),
        count_if(is_open()).alias("open_sessions"),
        sum_hours("worked_hours").alias("total_hours"),
        F.min("check_in").alias("first_in"),
        F.max("check_out").alias("last_out"),
    )


def _group_by_employee_day(rows: DataFrame) -> GroupedData:
    return rows.groupBy("employee_id", date_of("check_in").alias("work_date"))
