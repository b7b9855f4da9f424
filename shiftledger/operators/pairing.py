"""Pair punches into sessions per person and local day.

The steps: filter to punch hours, keep the last of consecutive same-direction punches, drop a leading
OUT, number the INs and OUTs separately, and pair matching numbers. Pairing is by position, not by time,
so a day with a missing IN can produce a session that ends before it starts; audits rely on seeing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, hour, inline, lit, struct, when

from shiftledger.functions.clock import date_of, to_utc
from shiftledger.functions.durations import hours_between
from shiftledger.functions.kinds import has_person_and_time, is_from_source
from shiftledger.functions.text import is_blank
from shiftledger.operators.staging import clear_load_errors
from shiftledger.policy import (
    DATABASE_SOURCE,
    DEFAULT_POLICY,
    FILE_SOURCE,
    Policy,
    Source,
)
from shiftledger.scaling.ordered import (
    ScanFn,
    apply_by_group_size,
    lead_value,
    group_min,
    ordered_scan,
    running_sum,
)

PERSON_DAY_KEY = ["person_id", "punch_date"]

_ARRIVAL_ORDER = ["id"]
_TIME_ORDER = ["log_date_time", "id"]


def in_punch_hours(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether a punch falls within the policy's local punch hours. Null if it has no timestamp."""
    return hour("log_date_time").between(*policy.punch_hours)


def filter_punch_hours(
    punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Keep punches in the policy's local punch hours."""
    return punches.filter(in_punch_hours(policy))


def filter_clean_punches(punches: DataFrame) -> DataFrame:
    """Keep punches with no error from a previous load."""
    return punches.filter(is_blank("errors_desc"))


def prepare_day_punches(
    punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to punches eligible for pairing, select the required columns and add `punch_date`."""
    return filter_punch_hours(punches.filter(has_person_and_time()), policy).select(
        "id",
        "person_id",
        date_of("log_date_time").alias("punch_date"),
        "log_date_time",
        "direction",
        "data_source",
        "facility",
    )


def prepare_staged_day_punches(
    punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run `prepare_day_punches`, retrying failed punches from the database source and excluding other failures."""
    return prepare_day_punches(
        filter_clean_punches(clear_load_errors(punches, DATABASE_SOURCE)), policy
    )


def collapse_repeated_punches(
    day_punches: DataFrame, scan: ScanFn = ordered_scan
) -> DataFrame:
    """Deduplicate consecutive same-direction punches, keeping the last to arrive, and add the `opens_day` flag.

    Directions are compared as raw strings across all sources, so any other punch in between splits a run.
    """
    return _mark_repeats(day_punches, scan).filter(~col("repeated")).drop("repeated")


def drop_leading_out(collapsed: DataFrame, source: Source) -> DataFrame:
    """Drop an OUT that is the first punch of the day, since it ends the previous day's shift."""
    return collapsed.filter(~_is_leading_out(source))


def number_punches(
    day_punches: DataFrame, source: Source, scan: ScanFn = ordered_scan
) -> DataFrame:
    """Keep the source's INs and OUTs, adding `is_in` and a `session_no` that numbers each direction by time."""
    is_in = col("is_in")
    door_punches = day_punches.filter(_is_door_punch(source)).withColumn(
        "is_in", col("direction") == source.in_label
    )
    with_counts = scan(
        door_punches,
        PERSON_DAY_KEY,
        _TIME_ORDER,
        ins=running_sum(is_in),
        outs=running_sum(~is_in),
    )
    return with_counts.withColumn(
        "session_no", when(is_in, col("ins")).otherwise(col("outs"))
    ).drop("ins", "outs")


def pair_punches(numbered: DataFrame) -> DataFrame:
    """Build one local-time session per IN, closed by the OUT with the same number. Unmatched OUTs are dropped."""
    return (
        _pair_by_session_no(numbered)
        .filter(col("in_id").isNotNull())
        .select(
            col("in_id").alias("punch_id"),
            *PERSON_DAY_KEY,
            "check_in",
            "check_out",
            "facility",
        )
    )


def with_worked_hours(sessions: DataFrame) -> DataFrame:
    """Add `worked_hours`: unrounded, negative for a reversed session and null for an open one."""
    return sessions.withColumn("worked_hours", hours_between("check_in", "check_out"))


def sessions_to_utc(sessions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Convert `check_in` and `check_out` from the badge readers' local time to UTC, as stored in the ledger."""
    return sessions.withColumns(
        {name: to_utc(name, policy) for name in ("check_in", "check_out")}
    )


def numbered_survivors(
    day_punches: DataFrame, scan: ScanFn, source: Source
) -> DataFrame:
    """Deduplicate, filter and number punches for `pair_punches`. The argument order suits `apply_by_group_size`."""
    return number_punches(
        drop_leading_out(collapse_repeated_punches(day_punches, scan), source),
        source,
        scan,
    )


def build_local_sessions(day_punches: DataFrame, source: Source) -> DataFrame:
    """Run the full pairing pipeline. Non-skewed person-days need only one shuffle in total."""

    def build_sessions(df: DataFrame, scan: ScanFn) -> DataFrame:
        return pair_punches(numbered_survivors(df, scan, source))

    return apply_by_group_size(
        day_punches, PERSON_DAY_KEY, build_sessions, shuffle_first=True
    )


def build_sessions_with_hours(
    day_punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the database source's sessions for any set of complete person-days from `prepare_staged_day_punches`."""
    return with_worked_hours(
        sessions_to_utc(build_local_sessions(day_punches, DATABASE_SOURCE), policy)
    )


def build_staged_sessions(
    punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the database source's sessions in UTC, with worked hours."""
    return build_sessions_with_hours(
        prepare_staged_day_punches(punches, policy), policy
    )


def build_file_sessions(
    punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the file source's sessions in UTC. Worked hours are filled in by the next recalculation."""
    return sessions_to_utc(
        build_local_sessions(prepare_day_punches(punches, policy), FILE_SOURCE), policy
    )


def get_punch_outcomes(
    punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each database-source punch's outcome in `build_staged_sessions` and the id of its paired punch."""
    source = DATABASE_SOURCE

    def classify_punches(df: DataFrame, scan: ScanFn) -> DataFrame:
        drop_reason = when(col("repeated"), "repeated").when(
            _is_leading_out(source), "leading_out"
        )
        marked = (
            _mark_repeats(df, scan)
            .filter(_is_door_punch(source))
            .withColumn("outcome", drop_reason)
        )
        numbered = number_punches(marked.filter(col("outcome").isNull()), source, scan)
        return _get_paired_outcomes(_pair_by_session_no(numbered)).unionByName(
            _get_unpaired_outcomes(marked), allowMissingColumns=True
        )

    ignore_reason = (
        when(~has_person_and_time(), "incomplete")
        .when(~in_punch_hours(policy), "outside_hours")
        .when(~_is_door_punch(source), "other_direction")
    )
    ignored = _get_unpaired_outcomes(
        punches.filter(is_from_source(source)).withColumn("outcome", ignore_reason)
    )
    classified = apply_by_group_size(
        prepare_staged_day_punches(punches, policy), PERSON_DAY_KEY, classify_punches
    )
    return classified.unionByName(ignored, allowMissingColumns=True)


def _is_door_punch(source: Source) -> Column:
    return is_from_source(source) & coalesce("direction", lit("")).isin(
        source.in_label, source.out_label
    )


def _is_leading_out(source: Source) -> Column:
    return col("opens_day") & col("direction").eqNullSafe(source.out_label)


def _mark_repeats(day_punches: DataFrame, scan: ScanFn) -> DataFrame:
    """Add `repeated` (by arrival order) and `opens_day` (by event time). The orders differ for late-arriving punches."""
    direction = coalesce("direction", lit(""))
    earliest = group_min(struct(*_TIME_ORDER))
    scanned = scan(
        day_punches,
        PERSON_DAY_KEY,
        _ARRIVAL_ORDER,
        next_direction=lead_value(direction),
        earliest=earliest,
    )
    return scanned.select(
        *day_punches.columns,
        (direction == coalesce("next_direction", lit(""))).alias("repeated"),
        (col("id") == col("earliest.id")).alias("opens_day"),
    )


def _pair_by_session_no(numbered: DataFrame) -> DataFrame:
    """Pivot each session's IN and OUT into one row. Aggregating avoids the second scan a self-join would need."""
    is_in = col("is_in")
    return numbered.groupBy(*PERSON_DAY_KEY, "session_no").agg(
        F.max(when(is_in, col("id"))).alias("in_id"),
        F.max(when(is_in, col("log_date_time"))).alias("check_in"),
        F.max(when(is_in, col("facility"))).alias("facility"),
        F.max(when(~is_in, col("id"))).alias("out_id"),
        F.max(when(~is_in, col("log_date_time"))).alias("check_out"),
    )


def _get_paired_outcomes(pairs: DataFrame) -> DataFrame:
    def build_outcome(id_col: str, partner_col: str, unmatched_outcome: str) -> Column:
        outcome = when(col(partner_col).isNull(), unmatched_outcome).otherwise("paired")
        return struct(
            col(id_col).alias("punch_id"),
            outcome.alias("outcome"),
            "session_no",
            col(partner_col).alias("partner_id"),
        )

    outcomes = array(
        build_outcome("in_id", "out_id", "open_in"),
        build_outcome("out_id", "in_id", "spare_out"),
    )
    return pairs.select(inline(outcomes)).filter(col("punch_id").isNotNull())


def _get_unpaired_outcomes(punches: DataFrame) -> DataFrame:
    return punches.filter(col("outcome").isNotNull()).select(
        col("id").alias("punch_id"), "outcome"
    )
