"""Convert leave requests into one ledger row per working day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_diff,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shiftledger.functions.clock import (
    at_time,
    date_of,
    is_working_day,
    time_of_day,
    to_local,
    to_utc,
)
from shiftledger.functions.durations import zero_if_null, sum_hours
from shiftledger.operators.holidays import (
    collect_distinct_dates,
    collect_posted_holiday_dates,
)
from shiftledger.operators.ledger import (
    LEDGER_KEY,
    summarize_daily_attendance,
    in_date_range,
    filter_new_rows,
    on_dates,
)
from shiftledger.policy import DEFAULT_POLICY, LEAVE_FACILITY, LEAVE_REMARK, Policy
from shiftledger.scaling.actions import run_concurrently
from shiftledger.scaling.joins import lookup_join, semi_join, anti_join
from shiftledger.scaling.ranges import CHUNK_STEPS, explode_into_chunks
from shiftledger.scaling.scratch import materialize

# The two relevant `leave_state` values; the others are intermediate approval stages or a cancellation.
REFUSED = "refuse"
APPROVED = "validate"

# Maximum rows per employee (leave days plus potentially conflicting ledger rows) for the array-based fold.
MAX_FOLDED_ROWS = 2_000

_LEAVE_DAY_KEY = ["employee_id", "leave_date"]
_WORK_SUMMARY_COLUMNS = ["first_in", "last_out", "total_hours"]
_BOOKINGS_SCHEMA = (
    "array<struct<leave_id: bigint, slot: struct<check_in: timestamp_ntz, check_out: timestamp_ntz>, "
    "hours: double, description: string>>"
)


def is_not_refused() -> Column:
    """Check that a request has a state other than refused; draft and cancelled requests pass. Never null."""
    return coalesce(col("leave_state") != REFUSED, lit(False))


def starts_in_year(as_of: date) -> Column:
    """Check whether a request's UTC start falls in the year of `as_of`. Never null."""
    in_year = in_date_range(
        "date_from", date(as_of.year, 1, 1), date(as_of.year, 12, 31)
    )
    return col("date_from").isNotNull() & in_year


def select_leave_requests(
    leaves: DataFrame,
    leave_types: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Select non-refused requests of a known type starting in the `as_of` year, with their local date range."""
    known_types = leave_types.select(col("id").alias("holiday_status_id"))
    return (
        leaves.filter(is_not_refused() & starts_in_year(as_of))
        .join(known_types, "holiday_status_id", "left_semi")
        .select(
            col("id").alias("leave_id"),
            "employee_id",
            col("holiday_status_id").alias("leave_type_id"),
            col("private_name").alias("description"),
            date_of(to_local("date_from", policy)).alias("first_date"),
            date_of(to_local("date_to", policy)).alias("last_date"),
            F.abs("number_of_days").alias("days_asked"),
        )
    )


def expand_leave_days(requests: DataFrame) -> DataFrame:
    """Add a `dates` array covering each request's date range. Reversed and open-ended requests are dropped.

    The dates stay in an array until `explode_leave_dates`, so numbering and capping them needs no shuffle.
    Requests longer than eleven years are split into chunks, each with its offset in `dates_before`.
    """
    day_count = date_diff("last_date", "first_date") + 1
    chunk_start = date_add("first_date", "steps_before")
    dates = sequence(
        chunk_start, least(date_add(chunk_start, CHUNK_STEPS - 1), "last_date")
    )
    chunks = explode_into_chunks(requests.filter(day_count > 0), day_count)
    return chunks.withColumns({"dates": dates, "dates_before": col("steps_before")})


def exclude_non_working_days(
    requests: DataFrame, holidays: Sequence[date], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Exclude weekends and holidays from the `dates` array and `dates_before` count added by `expand_leave_days`."""
    weekend = {int(weekday) for weekday in policy.weekend}
    holidays_sql = ", ".join(
        f"DATE '{day}'" for day in sorted(set(holidays)) if day.weekday() not in weekend
    )
    is_prior_sql = "day -> day >= first_date AND day < first_date + steps_before"
    offset_sql = f"steps_before DIV 7 * {7 - len(weekend)} - size(filter(CAST(array({holidays_sql}) AS ARRAY<DATE>), {is_prior_sql}))"
    dates = F.filter("dates", lambda day: is_working_day(day, holidays, policy))
    return requests.withColumns(
        {"dates": dates, "dates_before": expr(f"IF(steps_before > 0, {offset_sql}, 0)")}
    )


def cap_leave_days(requests: DataFrame) -> DataFrame:
    """Truncate each request's `dates` to the number of days requested, rounding partial days up."""
    remaining_days = greatest(col("days_asked") - col("dates_before"), lit(0))
    required_chunks = requests.filter((col("steps_before") == 0) | (remaining_days > 0))
    return required_chunks.withColumn(
        "dates",
        F.slice("dates", 1, ceil(least(remaining_days, size("dates"))).cast("int")),
    )


def explode_leave_dates(requests: DataFrame) -> DataFrame:
    """Explode `dates` into `leave_date` and `day_no`. Set `half_day` if the request totals less than one day."""
    # With an inner explode, Spark would infer a filter on the array and recompute the array to evaluate it.
    days = requests.select("*", posexplode_outer("dates").alias("offset", "leave_date"))
    return days.filter(col("leave_date").isNotNull()).select(
        "leave_id",
        "leave_date",
        "employee_id",
        (col("dates_before") + col("offset") + 1).cast("long").alias("day_no"),
        (col("days_asked") < 1).alias("half_day"),
        "leave_type_id",
        "description",
    )


def get_leave_working_days(
    leaves: DataFrame,
    leave_types: DataFrame,
    ledger: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the working days covered by each request of the `as_of` year, using the holidays in the ledger."""
    holidays = collect_posted_holiday_dates(ledger)
    requests = select_leave_requests(leaves, leave_types, as_of, policy)
    # Every week has a working day or a holiday, which bounds the range to expand for end dates like 9999-12-31.
    max_weeks = coalesce("days_asked", lit(0)) + len(holidays) + 1
    exceeds_limit = date_diff("last_date", "first_date") > max_weeks * 7
    capped_end = when(
        exceeds_limit, date_add("first_date", (max_weeks * 7).cast("int"))
    )
    expanded = expand_leave_days(
        requests.withColumn("last_date", coalesce(capped_end, "last_date"))
    )
    return explode_leave_dates(
        cap_leave_days(exclude_non_working_days(expanded, holidays, policy))
    )


def filter_days_with_employee(leave_days: DataFrame) -> DataFrame:
    """Keep leave days with a non-null `employee_id`."""
    return leave_days.filter(col("employee_id").isNotNull())


def build_full_day_bookings(
    leave_days: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """A booking over the whole office day for each full leave day, whatever was worked on it."""
    check_in = _office_start(col("leave_date"), policy)
    full_days = filter_days_with_employee(leave_days).filter(~col("half_day"))
    slots = full_days.withColumns(
        {"check_in": check_in, "check_out": check_in + lit(_full_day_duration(policy))}
    )
    return _to_bookings(slots, policy.day_hours)


def assign_half_day_slots(
    leave_days: DataFrame, ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign a `placement`, `check_in` and `check_out` to each half day.

    On a partially worked day, the slot goes on the side with the larger gap in office hours:
    `after_work` or `before_work`. The placement is `none` unless there is a gap on both sides. On any
    other day it is `default`, at the start of office hours.
    """
    return _place_half_days(_get_half_days_with_work(leave_days, ledger), policy)


def build_adjacent_half_day_bookings(
    slots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build bookings for half days placed directly before or after the hours worked."""
    return build_half_day_bookings(slots.filter(col("placement") != "default"), policy)


def build_default_half_day_bookings(
    slots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build bookings for half days in the default slot."""
    return build_half_day_bookings(slots.filter(col("placement") == "default"), policy)


def build_half_day_bookings(
    slots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build bookings for all half days with an assigned slot."""
    return _to_bookings(slots.filter(col("placement") != "none"), policy.half_day_hours)


def leave_bookings(
    leave_days: DataFrame, ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build new leave rows against a single ledger snapshot, keeping the earliest request for each slot."""
    days = materialize(
        filter_days_with_employee(leave_days).select(
            "leave_id", *_LEAVE_DAY_KEY, "half_day", "description"
        )
    )
    half_day_bookings = build_half_day_bookings(
        _place_half_days(_with_work_summary(days.filter("half_day"), ledger), policy),
        policy,
    )
    return filter_new_rows(
        _filter_by_leave_duration(ledger, policy),
        build_full_day_bookings(days, policy).unionByName(half_day_bookings),
        "leave_id",
    )


def leave_bookings_in_request_order(
    leave_days: DataFrame, ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build new leave rows in request order, so each request accounts for the bookings of earlier ones.

    Most employees' requests are folded in a single pass. Employees with more than `MAX_FOLDED_ROWS` rows
    are processed with joins instead, so no task has to hold all of their rows in memory.
    """
    existing_keys, full_days, half_days = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(
            _filter_by_leave_duration(ledger, policy).select(*LEDGER_KEY)
        ),
        lambda: materialize(
            filter_days_with_employee(leave_days).filter(~col("half_day"))
        ),
        lambda: materialize(_get_half_days_with_work(leave_days, ledger)),
    )
    all_days = full_days.unionByName(
        half_days.withColumn("half_day", lit(True)), allowMissingColumns=True
    )
    day_struct = struct(
        "leave_id", "leave_date", "half_day", "description", *_WORK_SUMMARY_COLUMNS
    ).alias("turn")
    existing_slots = existing_keys.select(
        "employee_id", struct("check_in", "check_out").alias("slot")
    )
    rows = all_days.select("employee_id", day_struct).unionByName(
        existing_slots, allowMissingColumns=True
    )

    skewed_employees = (
        rows.groupBy("employee_id").count().filter(col("count") > MAX_FOLDED_ROWS)
    )
    if skewed_employees.isEmpty():
        return _book_by_fold(rows, policy)
    inputs = existing_keys, build_full_day_bookings(full_days, policy), half_days
    skewed_inputs = [
        materialize(semi_join(df, skewed_employees, ["employee_id"])) for df in inputs
    ]
    regular_rows = anti_join(rows, skewed_employees, ["employee_id"])
    return _book_by_fold(regular_rows, policy).unionByName(
        _book_iteratively(skewed_inputs, policy)
    )


def _book_by_fold(rows: DataFrame, policy: Policy) -> DataFrame:
    """Fold each employee's leave days (`turn` rows) in request order, skipping existing keys (`slot` rows)."""

    def book_day(acc: Column, day: Column) -> Column:
        same_day_bookings = F.filter(
            acc,
            lambda booking: date_of(booking["slot"]["check_in"]) == day["leave_date"],
        )
        total_hours = aggregate(
            same_day_bookings["hours"],
            zero_if_null(day["total_hours"]),
            lambda total, x: total + x,
        )
        work_summary = struct(
            least(
                day["first_in"], array_min(same_day_bookings["slot"]["check_in"])
            ).alias("first_in"),
            greatest(
                day["last_out"], array_max(same_day_bookings["slot"]["check_out"])
            ).alias("last_out"),
            total_hours.alias("total_hours"),
        )
        # Wrap the summary in an array so it is evaluated once, not at every reference in the placement expression.
        half_day_starts = transform(
            array(work_summary),
            lambda w: _slot_start(_placement(w, policy), day["leave_date"], w, policy),
        )
        starts = when(day["half_day"], half_day_starts).otherwise(
            array(_office_start(day["leave_date"], policy))
        )
        hours = when(day["half_day"], float(policy.half_day_hours)).otherwise(
            float(policy.day_hours)
        )
        duration = when(
            day["half_day"], timedelta(hours=policy.half_day_hours)
        ).otherwise(_full_day_duration(policy))
        slots = transform(starts, lambda start: struct(start, start + duration))
        candidates = transform(
            slots, lambda slot: struct(day["leave_id"], slot, hours, day["description"])
        )

        def is_available(candidate: Column) -> Column:
            is_taken = array_contains("taken", candidate["slot"]) | array_contains(
                acc["slot"], candidate["slot"]
            )
            return candidate["slot"]["check_in"].isNotNull() & ~is_taken

        return concat(acc, F.filter(candidates.cast(_BOOKINGS_SCHEMA), is_available))

    employees = rows.groupBy("employee_id").agg(
        sort_array(collect_list("turn")).alias("turns"),
        collect_list("slot").alias("taken"),
    )
    bookings = employees.select(
        "employee_id",
        inline(aggregate("turns", array().cast(_BOOKINGS_SCHEMA), book_day)),
    )
    return _to_bookings(bookings.select("*", "slot.*"), col("hours"))


def _book_iteratively(inputs: Sequence[DataFrame], policy: Policy) -> DataFrame:
    """Compute the same result as `_book_by_fold` with joins, for any number of rows per employee.

    `inputs` holds the existing keys, the full-day bookings and the half days. Each iteration places all
    half days against the previous iteration's bookings, until an employee's bookings converge.
    A request depends only on earlier ones, so the fixed point equals the sequential result.
    """

    def build_bookings(
        existing_keys: DataFrame, full_day_bookings: DataFrame, half_days: DataFrame
    ) -> DataFrame:
        half_day_bookings = build_half_day_bookings(
            _place_half_days(half_days, policy), policy
        )
        return materialize(
            filter_new_rows(
                existing_keys,
                full_day_bookings.unionByName(half_day_bookings),
                "leave_id",
            )
        )

    def get_employee_ids(df: DataFrame) -> DataFrame:
        return materialize(df.select("employee_id").distinct())

    bookings = build_bookings(*inputs)
    converged, pending_employees = bookings.limit(0), get_employee_ids(
        _get_earlier_bookings(inputs[-1], bookings)
    )
    while not pending_employees.isEmpty():
        converged = converged.unionByName(
            bookings.join(pending_employees, "employee_id", "left_anti")
        )
        previous = bookings.join(pending_employees, "employee_id", "left_semi")
        existing_keys, full_day_bookings, half_days = (
            df.join(pending_employees, "employee_id", "left_semi") for df in inputs
        )
        bookings = build_bookings(
            existing_keys,
            full_day_bookings,
            _add_bookings_to_work_summary(
                half_days, _get_earlier_bookings(half_days, previous)
            ),
        )
        booking_counts = (
            previous.unionByName(bookings).groupBy("leave_id", *LEDGER_KEY).count()
        )
        pending_employees = get_employee_ids(booking_counts.filter(col("count") == 1))
    return converged.unionByName(bookings)


def _full_day_duration(policy: Policy) -> timedelta:
    return policy.office_end - policy.office_start


def _filter_by_leave_duration(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Keep rows lasting exactly a full or half day. Others cannot match a booking's key, so need not be shuffled."""
    duration = col("check_out") - col("check_in")
    return ledger.filter(
        duration.isin(
            lit(_full_day_duration(policy)), lit(timedelta(hours=policy.half_day_hours))
        )
    )


def _to_bookings(slots: DataFrame, hours: Column | float) -> DataFrame:
    return slots.select(
        "leave_id",
        *LEDGER_KEY,
        lit(hours).cast("double").alias("worked_hours"),
        lit(LEAVE_REMARK).alias("remarks"),
        "description",
        lit(LEAVE_FACILITY).alias("facility"),
    )


def _get_half_days_with_work(leave_days: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the half days with their work summary.

    Half days are few, and materializing them gives Spark the size statistics to filter the ledger at scan time.
    """
    half_days = (
        filter_days_with_employee(leave_days)
        .filter("half_day")
        .select("leave_id", *_LEAVE_DAY_KEY, "description")
    )
    return _with_work_summary(materialize(half_days), ledger)


def _with_work_summary(half_days: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join the employee's daily work summary onto each materialized half day."""
    ledger_on_dates = ledger.filter(
        on_dates("check_in", collect_distinct_dates(half_days.select("leave_date")))
    )
    matching_rows = semi_join(
        ledger_on_dates.withColumn("leave_date", date_of("check_in")),
        half_days,
        _LEAVE_DAY_KEY,
    )
    work_summary = summarize_daily_attendance(matching_rows).select(
        "employee_id", col("work_date").alias("leave_date"), *_WORK_SUMMARY_COLUMNS
    )
    return lookup_join(half_days, work_summary, _LEAVE_DAY_KEY)


def _office_start(day: Column, policy: Policy) -> Column:
    return to_utc(at_time(day, policy.office_start), policy)


def _placement(work_summary: Column, policy: Policy) -> Column:
    """Determine a half day's placement from that day's work summary struct."""
    zero = lit(timedelta(0))
    hours = zero_if_null(work_summary["total_hours"])
    gap_before = time_of_day(to_local(work_summary["first_in"], policy)) - lit(
        policy.office_start
    )
    gap_after = lit(policy.office_end) - time_of_day(
        to_local(work_summary["last_out"], policy)
    )
    return (
        when((hours <= 0) | (hours >= policy.day_hours), "default")
        .when(
            (gap_before > zero) & (gap_after > zero),
            when(gap_before < gap_after, "after_work").otherwise("before_work"),
        )
        .otherwise("none")
    )


def _slot_start(
    placement: Column, day: Column, work_summary: Column, policy: Policy
) -> Column:
    """Return the check-in time for a placement, or null for `none`.

    A map lookup references the placement expression only once, which keeps the query plan small.
    """
    starts = {
        "default": _office_start(day, policy),
        "after_work": work_summary["last_out"],
        "before_work": work_summary["first_in"]
        - lit(timedelta(hours=policy.half_day_hours)),
    }
    return map_from_arrays(lit(list(starts)), array(*starts.values()))[placement]


def _place_half_days(half_days: DataFrame, policy: Policy) -> DataFrame:
    work_summary = struct(*_WORK_SUMMARY_COLUMNS)
    duration = lit(timedelta(hours=policy.half_day_hours))
    with_placement = half_days.withColumn("placement", _placement(work_summary, policy))
    with_check_in = with_placement.withColumn(
        "check_in",
        _slot_start(col("placement"), col("leave_date"), work_summary, policy),
    )
    return with_check_in.withColumn("check_out", col("check_in") + duration).drop(
        *_WORK_SUMMARY_COLUMNS
    )


def _get_earlier_bookings(half_days: DataFrame, bookings: DataFrame) -> DataFrame:
    """For each half day, return the few bookings made by earlier requests for the same employee and date."""
    booking_summaries = bookings.select(
        "employee_id",
        date_of("check_in").alias("leave_date"),
        col("leave_id").alias("booked_by"),
        col("check_in").alias("first_in"),
        col("check_out").alias("last_out"),
        col("worked_hours").alias("total_hours"),
    )
    earlier_bookings = (
        half_days.drop(*_WORK_SUMMARY_COLUMNS)
        .join(booking_summaries, _LEAVE_DAY_KEY)
        .filter(col("booked_by") < col("leave_id"))
    )
    return earlier_bookings.drop("booked_by")


def _add_bookings_to_work_summary(
    half_days: DataFrame, earlier_bookings: DataFrame
) -> DataFrame:
    return (
        half_days.unionByName(earlier_bookings)
        .groupBy("leave_id", *_LEAVE_DAY_KEY, "description")
        .agg(
            F.min("first_in").alias("first_in"),
            F.max("last_out").alias("last_out"),
            sum_hours("total_hours").alias("total_hours"),
        )
    )
