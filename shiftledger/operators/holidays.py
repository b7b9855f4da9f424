"""Crediting public holidays."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from shiftledger.functions.clock import at_time, date_of, to_utc
from shiftledger.operators.ledger import LEDGER_KEY
from shiftledger.policy import DEFAULT_POLICY, HOLIDAY_FACILITY, HOLIDAY_REMARK, Policy
from shiftledger.scaling.joins import anti_join


def build_holiday_credits(
    employees: DataFrame,
    resources: DataFrame,
    holiday_lines: DataFrame,
    holiday_years: DataFrame,
    accounts: DataFrame,
    account_pattern: str,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a full-day credit per holiday for each active employee with an active resource.

    Holidays come from the calendars for the year of `as_of`, even if dated outside that year. The result
    is empty unless an account name matches `account_pattern`, a case-insensitive LIKE pattern.
    """
    holidays = (
        get_holidays_for_year(holiday_lines, holiday_years, as_of)
        .filter(accounts.filter(col("account_name").ilike(account_pattern)).exists())
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("description"))
    )
    active_resources = resources.filter("active").select(col("id").alias("resource_id"))
    eligible = employees.filter("active").join(
        active_resources, "resource_id", "left_semi"
    )

    # A year's holidays fit in one small array, which can be exploded per employee without a shuffle.
    holiday_array = holidays.agg(
        collect_list(struct("holiday_date", "description"))
    ).scalar()
    check_in = holiday_check_in(policy)
    return (
        eligible.select(col("id").alias("employee_id"), holiday_array.alias("holidays"))
        .select("employee_id", inline("holidays"))
        .select(
            "employee_id",
            check_in.alias("check_in"),
            (check_in + lit(timedelta(hours=policy.day_hours))).alias("check_out"),
            lit(float(policy.day_hours)).alias("worked_hours"),
            lit(HOLIDAY_REMARK).alias("remarks"),
            "description",
            lit(HOLIDAY_FACILITY).alias("facility"),
        )
    )


def get_holidays_for_year(
    holiday_lines: DataFrame, holiday_years: DataFrame, as_of: date
) -> DataFrame:
    """Return holiday lines with a non-null date from the calendars for the year of `as_of`."""
    calendars = holiday_years.filter(col("holiday_year") == as_of.year).select(
        col("id").alias("year_id")
    )
    return holiday_lines.filter(col("holiday_date").isNotNull()).join(
        calendars, "year_id", "left_semi"
    )


def holiday_check_in(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return a holiday credit's check-in: the office start time on `holiday_date`, converted to UTC."""
    return to_utc(at_time("holiday_date", policy.office_start), policy)


def find_unposted_holidays(
    ledger: DataFrame, credits: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return holiday credits missing from the ledger. Only rows of the same duration can match a credit's key."""
    has_credit_duration = col("check_out") == col("check_in") + lit(
        timedelta(hours=policy.day_hours)
    )
    return anti_join(credits, ledger.filter(has_credit_duration), LEDGER_KEY)


def collect_posted_holiday_dates(ledger: DataFrame) -> list[date]:
    """Collect the UTC dates that have at least one holiday row in the ledger."""
    return collect_distinct_dates(
        ledger.filter(col("remarks") == HOLIDAY_REMARK).select(date_of("check_in"))
    )


def collect_calendar_holiday_dates(holiday_lines: DataFrame) -> list[date]:
    """Collect the distinct holiday dates across all calendars."""
    return collect_distinct_dates(holiday_lines.select("holiday_date"))


def collect_distinct_dates(dates: DataFrame) -> list[date]:
    """Collect the sorted, distinct non-null values of a single date column.

    The result size is bounded by the date range rather than the row count, so it is safe to collect.
    """
    return sorted(row[0] for row in dates.dropna().distinct().collect())
