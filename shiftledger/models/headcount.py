"""Daily headcount forecasting for each facility."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from shiftledger.functions.clock import date_of, is_weekend, is_working_day
from shiftledger.functions.kinds import is_from_source
from shiftledger.operators.holidays import collect_calendar_holiday_dates
from shiftledger.operators.ledger import in_date_range
from shiftledger.policy import DATABASE_SOURCE, DEFAULT_POLICY, Policy, Source


def forecast_facility_headcount(
    punches: DataFrame,
    holiday_lines: DataFrame,
    train_start: date,
    train_end: date,
    days_ahead: int = 14,
    source: Source = DATABASE_SOURCE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return predicted and actual distinct person counts per facility for the dates after `train_end`.

    The prediction is the facility's median over training dates of the same day type: working days,
    holidays, and each weekend day separately. The median is robust to occasional reader outages. A day
    type absent from the training period falls back to all non-working days, and then to all dates.
    """
    forecast_end = train_end + timedelta(days=days_ahead)
    day = col("forecast_date")
    daily_counts = (
        punches.filter(
            is_from_source(source)
            & in_date_range("log_date_time", train_start, forecast_end)
        )
        .dropna(subset=["facility", "person_id"])
        .groupBy("facility", date_of("log_date_time").alias("forecast_date"))
        .agg(count_distinct("person_id").alias("headcount"))
    )
    # A facility's series has one entry per date, so it is small enough to gap-fill and train on in one partition.
    series = daily_counts.groupBy("facility").agg(
        map_from_entries(collect_list(struct(day, "headcount"))).alias("headcounts"),
        F.min(day).alias("first_date"),
    )
    calendar = (
        series.filter(col("first_date") <= lit(train_end))
        .withColumn(
            "forecast_date", explode(sequence(lit(train_start), lit(forecast_end)))
        )
        .select(
            "facility",
            day,
            coalesce(try_element_at("headcounts", day), lit(0)).alias(
                "actual_headcount"
            ),
            is_working_day(
                day, collect_calendar_holiday_dates(holiday_lines), policy
            ).alias("working_day"),
            when(is_weekend(day, policy), weekday(day)).alias("weekend_day"),
        )
    )
    median = F.median(when(day <= lit(train_end), col("actual_headcount")))
    fallback_groupings = (["working_day", "weekend_day"], ["working_day"], [])
    predicted = coalesce(
        *(
            median.over(Window.partitionBy("facility", *group_cols))
            for group_cols in fallback_groupings
        )
    )
    forecast = calendar.select(
        "facility", day, "actual_headcount", predicted.alias("predicted_headcount")
    )
    return forecast.filter(day > lit(train_end))
