"""Suggest ledger edits that fix invalid days, based on punch data.

A day is valid when none of its rows are reversed or overlapping. Rows that span midnight link days
into a *segment*, identified by `stretch_start`. Each segment containing an invalid day is repaired
as a unit, and no edit extends beyond it. A row that neither starts nor ends on an invalid day is
locked: it is never edited and takes precedence over all other rows. Among the editable rows, fully
punched rows (both check-in and check-out match a punch) have the highest priority:

1. A row contained in a fully punched row is deleted. A lower-priority row that starts inside one
   has its check-in moved to that row's check-out.
2. Rows with the same check-in are deduplicated, keeping the one with the most punch support.
3. A row that is open, reversed or overlaps the next row ends at the first exit punch after its
   check-in. If there is none, it ends at the next row's check-in, stays open if it is the last row
   of the day, or is otherwise deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from shiftledger.functions.clock import date_of, to_utc
from shiftledger.functions.durations import zero_if_null
from shiftledger.functions.kinds import (
    has_positive_duration,
    is_complete_session,
    is_entry,
    is_open,
    is_valid_punch,
)
from shiftledger.operators.hours import (
    with_next_event,
    flag_invalid_days,
    explode_ledger_events,
)
from shiftledger.operators.identity import get_identity_links, resolve_employees
from shiftledger.operators.ledger import EMPLOYEE_DAY_KEY, LEDGER_KEY, required_id
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.ordered import (
    ScanFn,
    apply_by_group_size,
    lead_value,
    max_before,
)
from shiftledger.scaling.scratch import materialize

_SEGMENT_KEYS = ["employee_id", "stretch_start"]


def suggest_invalid_day_repairs(
    ledger: DataFrame,
    punches: DataFrame,
    id_map: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the ledger rows to `delete` or `retime` for each invalid `work_date`.

    Only rows that start or end on an invalid day are edited. If both days are invalid, the edit is listed for each.
    `evidence` shows whether a new check-out comes from a `punch` or a time is derived from a `neighbour` row.
    Fails if a row to edit has no id yet.
    """
    segment_days = materialize(_get_invalid_segment_days(ledger))
    punch_events = resolve_employees(
        punches.filter(is_valid_punch()), get_identity_links(id_map)
    ).select(
        "employee_id",
        to_utc("log_date_time", policy).alias("moment"),
        is_entry().alias("is_in"),
    )
    dated_events = punch_events.withColumn("work_date", date_of("moment"))
    punch_events = materialize(
        lookup_join(dated_events, segment_days, EMPLOYEE_DAY_KEY, "inner")
        .select(*_SEGMENT_KEYS, "moment", "is_in")
        .distinct()
    )
    segment_rows = materialize(_with_punch_support(ledger, segment_days, punch_events))

    exits = punch_events.filter(~col("is_in")).select(
        *_SEGMENT_KEYS, col("moment").alias("check_in")
    )
    timeline = segment_rows.unionByName(exits, allowMissingColumns=True)
    repaired = segment_rows.join(
        apply_by_group_size(timeline, _SEGMENT_KEYS, _repair_timeline), "row_no", "left"
    )

    is_deleted = col("new_check_in").isNull()
    is_unchanged = (col("new_check_in") == col("check_in")) & col(
        "new_check_out"
    ).eqNullSafe(col("check_out"))
    return repaired.filter(is_deleted | ~is_unchanged).select(
        "employee_id",
        explode("invalid_dates").alias("work_date"),
        required_id().alias("ledger_id"),
        when(is_deleted, "delete").otherwise("retime").alias("action"),
        "check_in",
        "check_out",
        "new_check_in",
        "new_check_out",
        "evidence",
    )


def _get_invalid_segment_days(ledger: DataFrame) -> DataFrame:
    """Return each event date in a segment that needs repair, with the segment's next (or else last) `invalid_date`."""
    invalid_days = flag_invalid_days(
        with_next_event(explode_ledger_events(ledger))
    ).select(*EMPLOYEE_DAY_KEY, col("work_date").alias("invalid_date"))
    last_date = date_of(greatest("check_in", "check_out"))
    event_days = (
        explode_ledger_events(ledger)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.max(last_date).alias("reaches"))
        .join(invalid_days, EMPLOYEE_DAY_KEY, "left")
    )
    date_window = Window.partitionBy("employee_id").orderBy("work_date")
    continues_segment = F.max("reaches").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("work_date")
    segment_days = event_days.withColumn(
        "opens", when(~coalesce(continues_segment, lit(False)), col("work_date"))
    ).withColumn("stretch_start", F.max("opens").over(date_window))
    segment_window = Window.partitionBy(*_SEGMENT_KEYS)
    next_invalid_date = F.min("invalid_date").over(
        segment_window.orderBy(desc("work_date"))
    )
    invalid_date = coalesce(
        next_invalid_date, F.max("invalid_date").over(segment_window)
    )
    return segment_days.select(
        *EMPLOYEE_DAY_KEY, "stretch_start", invalid_date.alias("invalid_date")
    ).dropna()


def _with_punch_support(
    ledger: DataFrame, segment_days: DataFrame, punch_events: DataFrame
) -> DataFrame:
    """Return the segments' ledger rows with `row_no`, `invalid_dates` and `support`.

    `invalid_dates` lists the invalid days on which a row starts or ends. `support` counts how many
    of its check-in and check-out match a punch (0 to 2).
    """
    invalid_work_date = when(col("work_date") == col("invalid_date"), col("work_date"))
    end_dates = segment_days.select(
        "employee_id",
        col("work_date").alias("end_date"),
        invalid_work_date.alias("invalid_end"),
    )
    entries = punch_events.filter("is_in").selectExpr(
        "employee_id", "moment AS check_in", "1 AS came"
    )
    exits = punch_events.filter("NOT is_in").selectExpr(
        "employee_id", "moment AS check_out", "1 AS went"
    )
    segment_rows = lookup_join(
        ledger.withColumn("work_date", date_of("check_in")),
        segment_days,
        EMPLOYEE_DAY_KEY,
        "inner",
    )
    segment_rows = lookup_join(
        segment_rows.withColumn("end_date", date_of("check_out")),
        end_dates,
        ["employee_id", "end_date"],
    )
    segment_rows = lookup_join(
        lookup_join(segment_rows, entries, ["employee_id", "check_in"]),
        exits,
        ["employee_id", "check_out"],
    )
    return segment_rows.select(
        monotonically_increasing_id().alias("row_no"),
        "id",
        *LEDGER_KEY,
        "work_date",
        "stretch_start",
        "invalid_date",
        array_distinct(array_compact(array(invalid_work_date, "invalid_end"))).alias(
            "invalid_dates"
        ),
        (
            zero_if_null("came")
            + zero_if_null(when(is_complete_session(), col("went")))
        ).alias("support"),
    )


def _repair_timeline(timeline: DataFrame, scan: ScanFn) -> DataFrame:
    """Return the retained rows with their new times.

    In `timeline`, an exit punch is represented as a `check_in` with a null `row_no`.
    """
    return _assign_check_outs(
        _deduplicate_by_check_in(
            _resolve_overlaps_with_punched_rows(timeline, scan), scan
        ),
        scan,
    )


def _is_ledger_row() -> Column:
    return col("row_no").isNotNull()


def _is_locked_row() -> Column:
    return _is_ledger_row() & (size("invalid_dates") == 0)


def _timeline_sort_order() -> list[Column | str]:
    """Return chronological sort keys. Ties put exit punches first, then ledger rows by descending priority."""
    longest_first = col("check_in") - col("check_out")
    return [
        "check_in",
        _is_ledger_row(),
        ~_is_locked_row(),
        -col("support"),
        ~has_positive_duration(),
        longest_first,
        "id",
        "row_no",
    ]


def _resolve_overlaps_with_punched_rows(timeline: DataFrame, scan: ScanFn) -> DataFrame:
    is_fully_punched = col("support") == 2
    punched_end, locked_end = (
        when(has_priority, col("check_out"))
        for has_priority in (is_fully_punched, _is_locked_row())
    )
    coverage_measures = {
        "covered_until": max_before(greatest(punched_end, locked_end)),
        "fixed_until": max_before(locked_end),
    }
    with_coverage = scan(
        timeline, _SEGMENT_KEYS, _timeline_sort_order(), **coverage_measures
    )
    starts_in_coverage = (
        _is_ledger_row()
        & ~_is_locked_row()
        & coalesce(col("check_in") < col("covered_until"), lit(False))
    )
    ends_after_coverage = ~is_open() & (col("check_out") > col("covered_until"))
    min_check_in = when(is_fully_punched, col("fixed_until")).otherwise(
        col("covered_until")
    )
    new_check_in = greatest("check_in", when(starts_in_coverage, min_check_in))
    return (
        with_coverage.filter(~starts_in_coverage | ends_after_coverage)
        .withColumn("check_in", new_check_in)
        .drop(*coverage_measures)
    )


def _deduplicate_by_check_in(timeline: DataFrame, scan: ScanFn) -> DataFrame:
    with_previous_start = scan(
        timeline,
        _SEGMENT_KEYS,
        _timeline_sort_order(),
        start_before=max_before(when(_is_ledger_row(), col("check_in"))),
    )
    return with_previous_start.filter(
        ~col("check_in").eqNullSafe(col("start_before"))
    ).drop("start_before")


def _assign_check_outs(timeline: DataFrame, scan: ScanFn) -> DataFrame:
    check_in = col("check_in")
    check_out = col("check_out")
    next_start = col("next_start")
    exit_struct = struct(when(~_is_ledger_row(), check_in).alias("exit"))
    ledger_rows = scan(
        timeline, _SEGMENT_KEYS, _timeline_sort_order(), next=lead_value(exit_struct)
    ).filter(_is_ledger_row())
    ledger_rows = scan(
        ledger_rows,
        _SEGMENT_KEYS,
        _timeline_sort_order(),
        next_start=lead_value(check_in),
    )

    is_last_of_day = ~date_of(next_start).eqNullSafe(date_of(check_in))
    has_valid_check_out = check_out.between(check_in, coalesce(next_start, check_out))
    can_stay_open = (
        is_open() & is_last_of_day & (col("work_date") != col("invalid_date"))
    )
    check_out_source = (
        when(has_valid_check_out | can_stay_open, "own")
        .when(col("next.exit").isNotNull(), "punch")
        .when(has_positive_duration(), "neighbour")
        .when(is_last_of_day, "open")
    )
    new_check_out = (
        when(col("ending") == "own", check_out)
        .when(col("ending") == "punch", col("next.exit"))
        .when(col("ending") == "neighbour", next_start)
    )
    return (
        ledger_rows.withColumn("ending", check_out_source)
        .filter(col("ending").isNotNull())
        .select(
            "row_no",
            check_in.alias("new_check_in"),
            new_check_out.alias("new_check_out"),
            when(col("ending") == "punch", "punch")
            .when(col("ending") != "open", "neighbour")
            .alias("evidence"),
        )
    )
