"""Daily, weekly and monthly timesheet reports per employee."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lit,
    sequence,
    size,
    unix_date,
    when,
)

from shiftledger.functions.clock import (
    at_time,
    date_of,
    is_weekend,
    is_working_day,
    month_start,
    to_local,
    week_start,
)
from shiftledger.functions.durations import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    zero_if_null,
    sum_hours,
    sum_micros,
    sum_duration_totals,
    to_duration_total,
    duration_total_to_hours,
)
from shiftledger.functions.kinds import (
    is_flagged,
    is_holiday_row,
    is_leave_row,
    is_pending,
    is_work_row,
)
from shiftledger.operators.holidays import (
    collect_calendar_holiday_dates,
    collect_distinct_dates,
)
from shiftledger.operators.identity import get_employee_facilities
from shiftledger.operators.ledger import summarize_daily_attendance
from shiftledger.policy import DEFAULT_POLICY, HOLIDAY_REMARK, Policy, Source

LOCAL_DAY_KEYS = ["employee_id", "local_date"]


def with_local_date(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add `local_date`, attributing each row entirely to the local date of its check-in."""
    return ledger.withColumn("local_date", date_of(to_local("check_in", policy)))


def consolidated_attendance_report(
    ledger: DataFrame,
    employees: DataFrame,
    id_map: DataFrame,
    site_labels: Mapping[Source, str],
) -> DataFrame:
    """Return the daily attendance summary with each employee's code and sites. Unknown employees are retained."""
    return summarize_daily_attendance(ledger).join(
        get_employee_facilities(employees, id_map, site_labels), "employee_id", "left"
    )


def monthly_timesheet(
    ledger: DataFrame, employees: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sum work, leave and holiday hours per employee and local month, and count pending or flagged rows."""

    def sum_hours_where(condition: Column) -> Column:
        return zero_if_null(sum_hours(when(condition, col("worked_hours"))))

    # A month's dates fit in a 64-bit bitmask, so distinct days can be counted without a second shuffle.
    date_bit = when(is_work_row(), expr("shiftleft(1L, day(local_date))"))
    monthly_totals = (
        with_local_date(ledger, policy)
        .groupBy("employee_id", month_start("local_date").alias("month_start"))
        .agg(
            bit_count(zero_if_null(bit_or(date_bit)))
            .cast("long")
            .alias("days_present"),
            sum_hours_where(is_work_row()).alias("work_hours"),
            sum_hours_where(is_leave_row()).alias("leave_hours"),
            sum_hours_where(is_holiday_row()).alias("holiday_hours"),
            count_if(is_pending() | is_flagged()).alias("unsettled_rows"),
        )
    )
    return monthly_totals.join(
        employees.select(col("id").alias("employee_id"), "emp_id"),
        "employee_id",
        "left",
    )


def muster_roll(
    employees: DataFrame,
    ledger: DataFrame,
    holiday_lines: DataFrame,
    month: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each active employee's status on every date of a month, including dates with no ledger row."""
    first_date = lit(month.replace(day=1))
    last_date = last_day(first_date)
    daily_attendance = (
        with_local_date(ledger, policy)
        .filter(col("local_date").between(first_date, last_date))
        .groupBy(*LOCAL_DAY_KEYS)
        .agg(
            bool_or(is_work_row()).alias("worked"),
            bool_or(is_leave_row()).alias("on_leave"),
            sum_hours("worked_hours").alias("hours"),
        )
    )
    date_spine = employees.filter("active").select(
        col("id").alias("employee_id"),
        explode(sequence(first_date, last_date)).alias("local_date"),
    )
    status = (
        when(col("worked"), "present")
        .when(is_weekend("local_date", policy), "weekend")
        .when(
            col("local_date").isin(collect_calendar_holiday_dates(holiday_lines)),
            "holiday",
        )
        .when(col("on_leave"), "leave")
        .otherwise("absent")
    )
    return date_spine.join(daily_attendance, LOCAL_DAY_KEYS, "left").select(
        *LOCAL_DAY_KEYS,
        status.alias("day_status"),
        zero_if_null("hours").alias("credited_hours"),
    )


def absence_spells(
    ledger: DataFrame,
    holiday_lines: DataFrame,
    min_days: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find absences of at least `min_days` consecutive working days between two days with work or leave."""
    holidays = collect_calendar_holiday_dates(holiday_lines)
    recorded_days = (
        with_local_date(ledger.filter(~is_holiday_row()), policy)
        .filter(is_working_day("local_date", holidays, policy))
        .select(*LOCAL_DAY_KEYS)
        .distinct()
    )
    previous_date = lag("local_date").over(
        Window.partitionBy("employee_id").orderBy("local_date")
    )
    gap_dates = sequence(col("date_before") + 1, col("local_date") - 1)
    return (
        recorded_days.withColumn("date_before", previous_date)
        .filter(date_diff("local_date", "date_before") > max(min_days, 1))
        .withColumn(
            "missed",
            F.filter(gap_dates, lambda day: is_working_day(day, holidays, policy)),
        )
        .select(
            "employee_id",
            array_min("missed").alias("first_date"),
            array_max("missed").alias("last_date"),
            size("missed").cast("long").alias("working_days"),
        )
        .filter(col("working_days") >= max(min_days, 1))
    )


def work_on_days_off(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Local days with work on a weekend, on anybody's public holiday or on a full leave day."""
    dated_ledger = with_local_date(ledger, policy)
    holidays = collect_distinct_dates(
        dated_ledger.filter(col("remarks") == HOLIDAY_REMARK).select("local_date")
    )
    daily_totals = dated_ledger.groupBy(*LOCAL_DAY_KEYS).agg(
        is_weekend("local_date", policy).alias("weekend"),
        col("local_date").isin(holidays).alias("holiday"),
        bool_or(
            is_leave_row() & (zero_if_null("worked_hours") >= policy.day_hours)
        ).alias("on_leave"),
        count_if(is_work_row()).alias("work_rows"),
        zero_if_null(sum_hours(when(is_work_row(), col("worked_hours")))).alias(
            "work_hours"
        ),
    )
    return daily_totals.filter(
        (col("work_rows") > 0) & (col("weekend") | col("holiday") | col("on_leave"))
    )


def punctuality_by_month(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize monthly late arrivals and early departures relative to office hours, excluding weekends."""
    daily_attendance = (
        with_local_date(ledger.filter(is_work_row()), policy)
        .filter(~is_weekend("local_date", policy))
        .groupBy(*LOCAL_DAY_KEYS)
        .agg(
            to_local(F.min("check_in"), policy).alias("arrived"),
            to_local(F.max("check_out"), policy).alias("left"),
        )
    )
    late_micros = greatest(
        micros_between(at_time("local_date", policy.office_start), "arrived"), lit(0)
    )
    early_micros = greatest(
        micros_between("left", at_time("local_date", policy.office_end)), lit(0)
    )
    return daily_attendance.groupBy(
        "employee_id", month_start("local_date").alias("month_start")
    ).agg(
        count("*").alias("days_worked"),
        count_if(late_micros > 0).alias("late_days"),
        count_if(early_micros > 0).alias("early_days"),
        (sum_micros(late_micros).cast("double") / MICROS_PER_MINUTE).alias(
            "late_minutes"
        ),
        (sum_micros(early_micros).cast("double") / MICROS_PER_MINUTE).alias(
            "early_minutes"
        ),
    )


def weekly_overtime(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compare credited and required hours for each local week with ledger rows, and add a running balance."""
    weekly_totals = ledger.groupBy(
        "employee_id", week_start(to_local("check_in", policy)).alias("week_start")
    ).agg(
        sum_duration_totals(to_duration_total(zero_if_null("worked_hours"))).alias(
            "credited"
        ),
        count_if(is_pending()).alias("pending_rows"),
    )
    required_micros = round(policy.week_hours * MICROS_PER_HOUR)
    surplus = col("credited").withField(
        "micros", zero_if_null("credited.micros") - required_micros
    )
    cumulative_window = Window.partitionBy("employee_id").orderBy("week_start")
    return weekly_totals.select(
        "employee_id",
        "week_start",
        duration_total_to_hours("credited").alias("credited_hours"),
        greatest(duration_total_to_hours(surplus), lit(0.0)).alias("overtime_hours"),
        duration_total_to_hours(sum_duration_totals(surplus, cumulative_window)).alias(
            "balance_hours"
        ),
        "pending_rows",
    )


def rolling_work_hours(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the hours for each local day worked, with rolling totals over the trailing 7 and 28 calendar days."""
    daily_totals = (
        with_local_date(ledger.filter(is_work_row()), policy)
        .groupBy(*LOCAL_DAY_KEYS)
        .agg(
            sum_duration_totals(to_duration_total(zero_if_null("worked_hours"))).alias(
                "worked"
            )
        )
    )
    date_window = Window.partitionBy("employee_id").orderBy(unix_date("local_date"))
    window_7d = date_window.rangeBetween(-6, 0)
    window_28d = date_window.rangeBetween(-27, 0)
    return daily_totals.select(
        *LOCAL_DAY_KEYS,
        duration_total_to_hours("worked").alias("day_hours"),
        duration_total_to_hours(sum_duration_totals("worked", window_7d)).alias(
            "hours_7d"
        ),
        duration_total_to_hours(sum_duration_totals("worked", window_28d)).alias(
            "hours_28d"
        ),
        count("*").over(window_7d).alias("days_7d"),
    )


def compare_monthly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts and hours between two versions of the ledger, by employee and UTC month."""
    is_after = col("is_after")
    hours = col("worked_hours")
    combined = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    return combined.groupBy(
        "employee_id", month_start("check_in").alias("month_start")
    ).agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        zero_if_null(sum_hours(when(~is_after, hours))).alias("hours_before"),
        zero_if_null(sum_hours(when(is_after, hours))).alias("hours_after"),
        count_if(is_after & is_flagged()).alias("flagged_after"),
    )
