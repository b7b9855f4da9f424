"""Compute worked hours from each employee's sequence of IN and OUT events.

A ledger row produces an IN at its check-in and an OUT at its check-out, each on its own UTC date.
Hours are measured from an IN to the OUT directly after it, which may belong to another row.
Consecutive INs or OUTs indicate overlapping or unclosed rows, and flag the day as invalid.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from shiftledger.functions.clock import date_of
from shiftledger.functions.durations import hours_between
from shiftledger.functions.kinds import is_open, is_pending
from shiftledger.operators.ledger import EMPLOYEE_DAY_KEY, LEDGER_KEY, in_date_range
from shiftledger.policy import INVALID_REMARK
from shiftledger.scaling.joins import lookup_join, semi_join, anti_join
from shiftledger.scaling.ordered import (
    WindowMeasure,
    ScanFn,
    GroupSplitter,
    lead_value,
    group_max,
    make_group_splitter,
    max_before,
    ordered_scan,
    position,
)
from shiftledger.scaling.scratch import materialize
from shiftledger.scaling.sieve import sieve

# Maximum number of cross-date dependencies per employee to resolve in a single array.
MAX_FOLDED_OUTS = 1_000

_CHECK_IN_KEY = ["employee_id", "check_in"]


def explode_ledger_events(ledger: DataFrame) -> DataFrame:
    """Explode the ledger into one row per event, adding `log_time`, `is_in` and the event's `work_date`."""
    return (
        ledger.select(
            "*", posexplode(array("check_in", "check_out")).alias("end", "log_time")
        )
        .filter(col("log_time").isNotNull())
        .withColumns({"is_in": col("end") == 0, "work_date": date_of("log_time")})
        .drop("end")
    )


def get_events_in_range(ledger: DataFrame, start: date, end: date) -> DataFrame:
    """Return events dated from `start` to `end`, including OUTs of rows that check in outside the range."""
    rows_in_range = ledger.filter(
        in_date_range("check_in", start, end) | in_date_range("check_out", start, end)
    )
    return explode_ledger_events(rows_in_range).filter(
        in_date_range("log_time", start, end)
    )


def number_attendance_events(events: DataFrame) -> DataFrame:
    """Number each employee-day's events in the order used to compute hours, dropping days without an IN."""
    numbered = ordered_scan(
        events,
        EMPLOYEE_DAY_KEY,
        [*_event_order(), "id"],
        event_no=position(),
        day_has_in=group_max(col("is_in")),
    )
    return numbered.filter("day_has_in").select(
        "employee_id",
        col("work_date").alias("event_date"),
        "event_no",
        "log_time",
        when(col("is_in"), "IN").otherwise("OUT").alias("direction"),
        col("id").alias("ledger_id"),
    )


def with_next_event(events: DataFrame) -> DataFrame:
    """Add `event_no`, plus `next_is_in` and `next_time` from the next event in the same employee-day."""
    return ordered_scan(
        events, EMPLOYEE_DAY_KEY, _event_order(), **_next_event_measures()
    )


def flag_invalid_days(transitions: DataFrame) -> DataFrame:
    """Return employee-days that have an IN and a repeated direction, with counts of the repeats."""
    is_in = col("is_in")
    is_repeat = _repeats_direction()
    days = transitions.groupBy(*EMPLOYEE_DAY_KEY).agg(
        count_if(is_repeat & is_in).alias("repeated_ins"),
        count_if(is_repeat & ~is_in).alias("repeated_outs"),
        F.min(when(is_repeat, col("next_time"))).alias("first_fault"),
        bool_or(is_in).alias("has_in"),
    )
    return days.filter(col("has_in") & col("first_fault").isNotNull()).drop("has_in")


def compute_pair_hours(transitions: DataFrame) -> DataFrame:
    """Return an update with the hours of each consecutive IN/OUT pair, for rows that check in at that IN."""
    return _select_hour_updates(transitions.filter(_closes_pair()))


def void_repeated_hours(transitions: DataFrame) -> DataFrame:
    """Return a null-hours update per repeated direction, for rows that check in at the earlier event."""
    return _select_hour_updates(transitions.filter(_repeats_direction()))


def apply_ledger_updates(
    ledger: DataFrame, hour_updates: DataFrame, invalid_days: DataFrame
) -> DataFrame:
    """Update hours by check-in and flag invalid days. The last update wins, even if it is null."""
    # `work_date` is derived from the check-in, but grouping by it reuses the events' partitioning.
    latest_updates = hour_updates.groupBy("work_date", *_CHECK_IN_KEY).agg(
        max_by("hours", "event_no").alias("new_hours"), lit(True).alias("written")
    )
    flags = invalid_days.select(*EMPLOYEE_DAY_KEY, lit(INVALID_REMARK).alias("flag"))
    dated = ledger.withColumn("work_date", date_of("check_in"))
    joined = lookup_join(
        lookup_join(dated, latest_updates.drop("work_date"), _CHECK_IN_KEY),
        flags,
        EMPLOYEE_DAY_KEY,
    )
    return joined.withColumns(
        {
            "worked_hours": when(col("written"), col("new_hours")).otherwise(
                col("worked_hours")
            ),
            "remarks": coalesce("flag", "remarks"),
        }
    ).select(*ledger.columns)


def find_skewed_days(ledger: DataFrame) -> GroupSplitter:
    """Return a splitter for employee-days too large for one task. Jobs can build it early and pass it as `split`."""
    return make_group_splitter(explode_ledger_events(ledger), EMPLOYEE_DAY_KEY)


def fill_pending_hours(ledger: DataFrame) -> DataFrame:
    """Compute missing hours from the pending rows' events, processing each date independently."""
    return fill_hours_up_to(
        ledger,
        _get_pending_events(ledger).filter(~col("is_in")),
        find_skewed_days(ledger),
    )


def fill_pending_hours_day_by_day(ledger: DataFrame) -> DataFrame:
    """Like `fill_pending_hours`, but in date order: a row filled on its check-in date emits no OUT on a later date."""
    split = find_skewed_days(ledger)
    return fill_hours_up_to(
        ledger, get_pending_outs_by_date(get_pending_keys(ledger), split), split
    )


def recompute_range_hours(
    ledger: DataFrame, start: date, end: date, split: GroupSplitter | None = None
) -> DataFrame:
    """Recompute hours for all rows from `start` to `end`, setting them to null where a direction repeats."""
    events = get_events_in_range(ledger, start, end).withColumn("counts", lit(True))
    split = split or make_group_splitter(events, EMPLOYEE_DAY_KEY)
    updated = split(
        events,
        partial(_apply_updates_without_join, _closes_pair() | _repeats_direction()),
    )
    return updated.select(*ledger.columns).unionByName(
        ledger.filter(~in_date_range("check_in", start, end))
    )


def get_pending_keys(ledger: DataFrame) -> DataFrame:
    """Materialize and return the keys of rows with missing hours."""
    return materialize(ledger.filter(is_pending()).select(*LEDGER_KEY))


def get_pending_outs_by_date(
    pending_keys: DataFrame, split: GroupSplitter
) -> DataFrame:
    """Return OUT events for the output of `get_pending_keys`, excluding rows filled on an earlier date."""
    events = explode_ledger_events(pending_keys).withColumn(
        "later_out", col("work_date") > date_of("check_in")
    )
    later_outs = anti_join(
        events.filter("later_out"),
        _find_check_ins_filled_earlier(events, split),
        _CHECK_IN_KEY,
    )
    return (
        events.filter("NOT is_in AND NOT later_out")
        .unionByName(later_outs)
        .drop("later_out")
    )


def fill_hours_up_to(
    ledger: DataFrame, outs: DataFrame, split: GroupSplitter
) -> DataFrame:
    """Fill hours by pairing the pending rows' INs with the given OUT events, shuffling the ledger only once."""
    ins = ledger.withColumns(
        {
            "log_time": col("check_in"),
            "is_in": lit(True),
            "work_date": date_of("check_in"),
            "counts": is_pending(),
        }
    )
    events = ins.unionByName(
        outs.withColumn("counts", lit(True)), allowMissingColumns=True
    )
    return split(events, partial(_apply_updates_without_join, _closes_pair())).select(
        *ledger.columns
    )


def _event_order() -> list[Column | str]:
    """Return the event sort keys. Ties go to the earlier row, so back-to-back and zero-length rows stay valid."""
    return ["log_time", "check_in", is_open(), "check_out", ~col("is_in")]


def _next_event_measures() -> dict[str, WindowMeasure]:
    return {
        "event_no": position(),
        "next_is_in": lead_value(col("is_in")),
        "next_time": lead_value(col("log_time")),
    }


def _get_pending_events(ledger: DataFrame) -> DataFrame:
    return explode_ledger_events(ledger.filter(is_pending()).select(*LEDGER_KEY))


def _closes_pair() -> Column:
    return col("is_in") & ~col("next_is_in")


def _repeats_direction() -> Column:
    return col("is_in") == col("next_is_in")


def _pair_hours() -> Column:
    return when(_closes_pair(), hours_between("log_time", "next_time")).alias("hours")


def _select_hour_updates(transitions: DataFrame) -> DataFrame:
    return transitions.select(
        *EMPLOYEE_DAY_KEY, "event_no", col("log_time").alias("check_in"), _pair_hours()
    )


def _apply_updates_without_join(
    writes: Column, events: DataFrame, scan: ScanFn
) -> DataFrame:
    """Apply updates like `apply_ledger_updates`, but without a join.

    Each IN event includes its ledger row's columns, so the row is already in its employee-day partition.
    Events with `counts` false only pass their row through. They sort first, so they never follow a counted event.
    """
    is_counted = col("counts")
    transitions = scan(
        events,
        EMPLOYEE_DAY_KEY,
        [is_counted, *_event_order()],
        **_next_event_measures(),
    )
    windowed = scan(
        transitions.withColumn(
            "write",
            when(is_counted & writes, struct("log_time", "event_no", _pair_hours())),
        ),
        EMPLOYEE_DAY_KEY,
        # Sort each timestamp's last update first, so it is visible to all rows with that timestamp.
        ["log_time", col("write").isNull(), -col("event_no")],
        write_before=max_before(col("write")),
        has_fault=group_max(is_counted & _repeats_direction()),
        has_in=group_max(is_counted & col("is_in")),
    )
    latest = greatest("write", "write_before")
    hours = when(latest["log_time"] == col("check_in"), latest["hours"]).otherwise(
        col("worked_hours")
    )
    remarks = when(col("has_fault") & col("has_in"), INVALID_REMARK).otherwise(
        col("remarks")
    )
    return windowed.filter("is_in").withColumns(
        {"worked_hours": hours, "remarks": remarks}
    )


def _find_check_ins_filled_earlier(
    events: DataFrame, split: GroupSplitter
) -> DataFrame:
    """Return the check-ins of overnight rows that are filled on their check-in date by another row's OUT.

    A check-in is filled if any OUT is emitted between it and the day's next IN. A row that started on
    an earlier date emits its OUT only if it is still unfilled. These are the only dependencies between
    dates, so only this small subset is resolved sequentially.
    """
    overnight = events.filter("later_out").withColumnRenamed("check_in", "closes")
    latest_in = max_before(when(col("is_in"), col("log_time")))
    candidates = sieve(
        overnight.withColumn("work_date", date_of("closes")), EMPLOYEE_DAY_KEY
    )(events).possible
    scanned = split(
        candidates,
        lambda df, scan: scan(df, EMPLOYEE_DAY_KEY, _event_order(), closes=latest_in),
    )
    closing_outs = semi_join(
        scanned.filter(~col("is_in")), overnight, ["employee_id", "closes"]
    )
    # `check_in` identifies the row that must stay unfilled for the OUT to be emitted; null if it is always emitted.
    depends_on = when(col("later_out"), col("check_in")).alias("check_in")
    outs = materialize(
        closing_outs.select("employee_id", "closes", depends_on).distinct()
    )

    skewed_keys = (
        outs.groupBy("employee_id").count().filter(col("count") > MAX_FOLDED_OUTS)
    )
    if skewed_keys.isEmpty():
        return materialize(_resolve_filled_by_fold(outs))
    regular = anti_join(outs, skewed_keys, ["employee_id"])
    skewed = semi_join(outs, skewed_keys, ["employee_id"])
    return materialize(
        _resolve_filled_by_fold(regular).unionByName(
            _resolve_filled_iteratively(materialize(skewed))
        )
    )


def _resolve_filled_by_fold(outs: DataFrame) -> DataFrame:
    """Return the filled check-ins by folding over each employee's OUTs in check-in order."""

    def accumulate_filled(acc: Column, out: Column) -> Column:
        already_filled = array_contains(acc, out["check_in"])
        return when(already_filled, acc).otherwise(array_append(acc, out["closes"]))

    sorted_outs = sort_array(collect_list(struct("closes", "check_in")))
    filled = aggregate(
        sorted_outs, array().cast("array<timestamp_ntz>"), accumulate_filled
    )
    return outs.groupBy("employee_id").agg(explode(filled).alias("check_in"))


def _resolve_filled_iteratively(outs: DataFrame) -> DataFrame:
    """Return the filled check-ins using iterative joins, which scale to any number of OUTs.

    Each iteration resolves one more level of every dependency chain.
    """

    def get_closed_check_ins(emitted_outs: DataFrame) -> DataFrame:
        return emitted_outs.select("employee_id", col("closes").alias("check_in"))

    # Each result is alternately a subset or superset of the previous one, so an unchanged count means convergence.
    emitted_outs, count, previous_count = outs, outs.count(), 0
    while count != previous_count:
        emitted_outs = materialize(
            anti_join(outs, get_closed_check_ins(emitted_outs), _CHECK_IN_KEY)
        )
        count, previous_count = emitted_outs.count(), count
    return get_closed_check_ins(emitted_outs)
