"""Reports on leave requests. `leave_days` is the output of `operators.leave.get_leave_working_days`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    when,
)

from shiftledger.functions.clock import month_start
from shiftledger.operators.leave import (
    is_not_refused,
    starts_in_year,
    filter_days_with_employee,
)
from shiftledger.policy import DEFAULT_POLICY, Policy


def leave_request_outcomes(
    leaves: DataFrame,
    leave_types: DataFrame,
    leave_days: DataFrame,
    bookings: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each request's totals in `bookings` and the first reason, if any, that it is not fully booked."""
    known_types = leave_types.select(
        col("id").alias("holiday_status_id"), lit(True).alias("known_type")
    )
    working_day_counts = leave_days.groupBy("leave_id").agg(
        count("*").alias("working_days")
    )
    booking_totals = bookings.groupBy("leave_id").agg(
        count("*").alias("booked_rows"), F.sum("worked_hours").alias("booked_hours")
    )
    metric_cols = ["working_days", "booked_rows", "booked_hours"]
    outcome = (
        when(col("known_type").isNull(), "unknown_type")
        .when(~is_not_refused(), "refused")
        .when(~starts_in_year(as_of), "other_year")
        .when(col("employee_id").isNull(), "no_employee")
        .when(col("working_days") == 0, "no_working_day")
        .when(col("booked_rows") == 0, "not_booked")
        .when(col("booked_rows") < col("working_days"), "partly_booked")
        .otherwise("booked")
    )
    return (
        leaves.withColumnRenamed("id", "leave_id")
        .join(known_types, "holiday_status_id", "left")
        .join(working_day_counts, "leave_id", "left")
        .join(booking_totals, "leave_id", "left")
        .fillna(0, metric_cols)
        .select("leave_id", outcome.alias("outcome"), *metric_cols)
    )


def double_booked_leave_days(
    leave_days: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find employee-days covered by multiple requests, with the request ids and rounded total hours claimed."""
    hours = when(col("half_day"), policy.half_day_hours).otherwise(policy.day_hours)
    daily_claims = (
        filter_days_with_employee(leave_days)
        .groupBy("employee_id", "leave_date")
        .agg(
            sort_array(collect_list("leave_id")).alias("leave_ids"),
            F.round(F.sum(hours)).cast("long").alias("claimed_hours"),
        )
    )
    return daily_claims.filter(size("leave_ids") > 1)


def leave_usage_by_type(leave_days: DataFrame, leave_types: DataFrame) -> DataFrame:
    """Count requests and leave days per employee, leave type and month, with a running total of days."""
    usage_keys = ["employee_id", "leave_type_id"]
    monthly_usage = (
        filter_days_with_employee(leave_days)
        .groupBy(*usage_keys, month_start("leave_date").alias("month_start"))
        .agg(
            count_distinct("leave_id").alias("requests"),
            F.sum(when(col("half_day"), 0.5).otherwise(1.0)).alias("leave_days"),
        )
    )
    running_total = F.sum("leave_days").over(
        Window.partitionBy(*usage_keys).orderBy("month_start")
    )
    return (
        monthly_usage.withColumn("days_so_far", running_total)
        .join(leave_types.withColumnRenamed("id", "leave_type_id"), "leave_type_id")
        .select(
            *usage_keys,
            "month_start",
            "type_name",
            "requests",
            "leave_days",
            "days_so_far",
        )
    )
