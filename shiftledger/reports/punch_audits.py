"""Audits of raw punches: data quality issues, late arrivals, and sessions missed by per-day pairing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from shiftledger.functions.clock import at_time, date_of, is_weekend
from shiftledger.functions.durations import (
    MICROS_PER_MINUTE,
    hours_between,
    micros_between,
    period_index,
)
from shiftledger.functions.kinds import (
    is_entry,
    is_exit,
    is_from_known_source,
    is_valid_punch,
)
from shiftledger.functions.text import is_blank
from shiftledger.operators.pairing import (
    in_punch_hours,
    with_worked_hours,
    sessions_to_utc,
)
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.scaling.ordered import max_before, sliced_scan


def punch_quality_profile(
    punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count punches by data quality issue per source, facility and date. A punch can have multiple issues."""
    events = punches.groupBy(
        "data_source", "facility", "log_date_time", "person_id", "direction"
    ).agg(
        count("*").alias("copies"),
        count_if(~is_blank("errors_desc")).alias("with_error"),
    )
    issue_conditions = {
        "no_person": col("person_id").isNull(),
        "outside_hours": ~in_punch_hours(policy),
        "other_direction": ~is_entry() & ~is_exit(),
    }
    return events.groupBy(
        "data_source", "facility", date_of("log_date_time").alias("punch_date")
    ).agg(
        F.sum("copies").alias("punch_count"),
        *(
            F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
            for name, condition in issue_conditions.items()
        ),
        F.sum("with_error").alias("with_error"),
        F.sum(col("copies") - 1).alias("resent"),
    )


def late_arriving_punches(
    punches: DataFrame, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find punches more than `tolerance` behind the latest event time already received from their source."""
    events = punches.filter(
        is_from_known_source() & col("log_date_time").isNotNull()
    ).select(col("id").alias("punch_id"), "data_source", "log_date_time")
    return (
        sliced_scan(
            events,
            ["data_source"],
            ["punch_id"],
            latest_seen=max_before(col("log_date_time")),
        )
        .filter(col("latest_seen") > col("log_date_time") + lit(tolerance))
        .withColumn("delay_hours", hours_between("log_date_time", "latest_seen"))
    )


def reader_outages(
    punches: DataFrame,
    min_gap: timedelta = timedelta(minutes=60),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find gaps between a facility's punches that cover at least `min_gap` of a weekday's office hours.

    Such a gap cannot fit inside a time bucket of that width, so each bucket is pre-aggregated to its
    earliest and latest punch. Each daily window partition then has few rows, regardless of facility size.
    """
    if min_gap <= timedelta(0):
        raise ValueError("the shortest outage must be positive")
    day = date_of("log_date_time")
    time_buckets = (
        punches.filter(
            col("facility").isNotNull()
            & col("log_date_time").isNotNull()
            & ~is_weekend(day, policy)
        )
        .groupBy(
            "facility",
            day.alias("day"),
            period_index("log_date_time", min_gap).alias("period"),
        )
        .agg(
            F.min("log_date_time").alias("gap_end"),
            F.max("log_date_time").alias("latest"),
        )
    )
    gap_start = lag("latest").over(
        Window.partitionBy("facility", "day").orderBy("period")
    )
    outage_start = greatest("gap_start", at_time("day", policy.office_start))
    outage_end = least("gap_end", at_time("day", policy.office_end))
    office_minutes = micros_between(outage_start, outage_end) / MICROS_PER_MINUTE
    return (
        time_buckets.withColumn("gap_start", gap_start)
        .filter(
            col("gap_start").isNotNull() & (outage_end >= outage_start + lit(min_gap))
        )
        .select(
            "facility", "gap_start", "gap_end", office_minutes.alias("office_minutes")
        )
    )


def overnight_stays(
    punches: DataFrame,
    max_duration: timedelta = timedelta(hours=16),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find night shifts, where a badge's entry is directly followed by an exit on the next local date.

    Only a date's last punch can be directly followed by one on another date, so each date is
    pre-aggregated to its first and last punch before sorting.
    """
    badge_keys = ["person_id", "data_source"]
    punch_struct = struct(
        col("log_date_time").alias("time"), "id", is_entry().alias("is_in"), "facility"
    )
    daily_bounds = (
        punches.filter(is_valid_punch())
        .groupBy(*badge_keys, date_of("log_date_time").alias("day"))
        .agg(F.min(punch_struct).alias("first"), F.max(punch_struct).alias("last"))
    )
    with_next = daily_bounds.withColumn(
        "next", lead("first").over(Window.partitionBy(*badge_keys).orderBy("day"))
    )
    sessions = with_next.filter(
        col("last.is_in")
        & ~col("next.is_in")
        & (date_of("next.time") == col("day") + 1)
        & (col("next.time") <= col("last.time") + lit(max_duration))
    ).select(
        col("last.id").alias("in_id"),
        col("next.id").alias("out_id"),
        *badge_keys,
        "last.facility",
        col("last.time").alias("check_in"),
        col("next.time").alias("check_out"),
    )
    return with_worked_hours(sessions_to_utc(sessions, policy))
