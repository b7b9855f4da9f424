"""Time-on-site and headcount reports that count an employee's overlapping intervals once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from shiftledger.functions.clock import date_of, month_start, to_local
from shiftledger.functions.durations import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    from_ticks,
    micros_between,
    micros_to_hours,
    zero_if_null,
    sum_micros,
    sum_duration_totals,
    to_duration_total,
    duration_total_to_hours,
    to_ticks,
)
from shiftledger.functions.kinds import has_positive_duration, is_work_row
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.reports.timesheets import LOCAL_DAY_KEYS, with_local_date
from shiftledger.scaling.ordered import max_before, ordered_scan, running_sum
from shiftledger.scaling.ranges import CHUNK_STEPS, explode_into_chunks
from shiftledger.scaling.scratch import materialize


def net_presence_and_breaks(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY, **extra_aggs: Column
) -> DataFrame:
    """Compute presence and breaks per employee and local date, merging overlapping or adjacent intervals.

    `extra_aggs` adds aggregates over the day's `check_in`, `check_out` and `facility` in the same pass.
    """
    sessions = with_local_date(
        ledger.filter(is_work_row() & has_positive_duration()), policy
    )
    with_previous_end = _with_previous_max_end(
        sessions.select(*LOCAL_DAY_KEYS, "check_in", "check_out", "facility"),
        LOCAL_DAY_KEYS,
    )
    gap_micros = greatest(micros_between("covered_until", "check_in"), lit(0))
    net_micros = greatest(
        micros_between(greatest("check_in", "covered_until"), "check_out"), lit(0)
    )
    return with_previous_end.groupBy(*LOCAL_DAY_KEYS).agg(
        (count_if(gap_micros > 0) + 1).alias("stays"),
        micros_to_hours(sum_micros(net_micros)).alias("presence_hours"),
        micros_to_hours(sum_micros(gap_micros)).alias("break_hours"),
        micros_to_hours(F.max(gap_micros)).alias("longest_break_hours"),
        micros_to_hours(
            sum_micros(micros_between("check_in", "check_out") - net_micros)
        ).alias("overlap_hours"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def facility_hours_rollup(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up sessions, employees and hours by facility and local month, by facility, and overall."""
    # Pre-aggregate per employee so the rollup's 3x row expansion applies to the aggregates, not the raw sessions.
    employee_months = (
        ledger.filter(is_work_row())
        .groupBy(
            "facility",
            month_start(to_local("check_in", policy)).alias("month_start"),
            "employee_id",
        )
        .agg(
            count("*").alias("sessions"),
            sum_duration_totals(to_duration_total("worked_hours")).alias("worked"),
        )
    )
    grain = (
        when(grouping("facility") == 1, "total")
        .when(grouping("month_start") == 1, "facility")
        .otherwise("facility_month")
    )
    totals = employee_months.rollup("facility", "month_start").agg(
        grain.alias("grain"),
        F.sum("sessions").alias("session_count"),
        count_distinct("employee_id").alias("employee_count"),
        zero_if_null(duration_total_to_hours(sum_duration_totals("worked"))).alias(
            "total_hours"
        ),
    )
    return totals.select(
        "grain",
        "facility",
        "month_start",
        "session_count",
        "employee_count",
        "total_hours",
    )


def facility_peak_occupancy(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the peak concurrent headcount per facility and local date, and when it was first reached."""
    facility_day_keys = ["facility", "period_start"]
    events = posexplode(array("check_out", "check_in")).alias("arrives", "moment")
    occupancy_deltas = materialize(
        _split_intervals(_merge_facility_intervals(ledger, policy), MICROS_PER_DAY)
        .select(*facility_day_keys, events)
        .groupBy(*facility_day_keys, "moment")
        .agg(F.sum(2 * col("arrives") - 1).alias("change"))
    )
    occupancy = ordered_scan(
        occupancy_deltas,
        facility_day_keys,
        ["moment"],
        present=running_sum(col("change")),
    )
    peaks = occupancy.groupBy(*facility_day_keys).agg(
        F.min(struct((-col("present")).alias("depth"), "moment")).alias("peak")
    )
    return peaks.select(
        "facility",
        date_of(from_ticks("period_start")).alias("local_date"),
        (-col("peak.depth")).alias("peak_employees"),
        from_ticks("peak.moment").alias("peak_time"),
    )


def facility_hourly_staffing(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the headcount and employee-hours per facility and local clock hour."""
    # Count only each employee's first interval in the hour to avoid a distinct count.
    is_first_in_hour = zero_if_null("covered_until") <= col("period_start")
    hours = micros_to_hours(sum_micros(col("check_out") - col("check_in")))
    return (
        _split_intervals(_merge_facility_intervals(ledger, policy), MICROS_PER_HOUR)
        .groupBy("facility", "period_start")
        .agg(
            count_if(is_first_in_hour).alias("employee_count"),
            hours.alias("employee_hours"),
        )
        .select(
            "facility",
            from_ticks("period_start").alias("hour_start"),
            "employee_count",
            "employee_hours",
        )
    )


def _merge_facility_intervals(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return non-overlapping presence intervals per employee and facility, in local ticks."""
    group_keys = ["facility", "employee_id"]
    intervals = ledger.filter(
        is_work_row() & has_positive_duration() & col("facility").isNotNull()
    ).select(
        *group_keys,
        *(
            to_ticks(to_local(column, policy)).alias(column)
            for column in ("check_in", "check_out")
        ),
    )
    trimmed = _with_previous_max_end(intervals, group_keys).withColumn(
        "check_in", greatest("check_in", "covered_until")
    )
    return trimmed.filter(has_positive_duration())


def _with_previous_max_end(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `covered_until`, the max `check_out` of the group's preceding rows. Only later time is non-overlapping."""
    return ordered_scan(
        intervals,
        keys,
        ["check_in", "check_out"],
        covered_until=max_before(col("check_out")),
    )


def _split_intervals(intervals: DataFrame, step: int) -> DataFrame:
    """Split intervals at each multiple of `step` ticks and add each segment's `period_start`."""
    aligned_start = col("check_in") - col("check_in") % step
    last_tick = col("check_out") - 1
    chunk_start = aligned_start + col("steps_before") * step
    period_starts = sequence(
        chunk_start, least(chunk_start + (CHUNK_STEPS - 1) * step, last_tick), lit(step)
    )
    chunks = explode_into_chunks(
        intervals, call_function("div", last_tick - aligned_start, lit(step)) + 1
    )
    return chunks.withColumn("period_start", explode(period_starts)).withColumns(
        {
            "check_in": greatest("check_in", "period_start"),
            "check_out": least("check_out", col("period_start") + step),
        }
    )
