"""Tests that long ranges are expanded in bounded chunks across multiple tasks without losing rows."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    lit,
    size,
    spark_partition_id,
)

from shiftledger import Policy
from shiftledger.operators import leave
from shiftledger.reports.presence import (
    facility_hourly_staffing,
    facility_peak_occupancy,
)
from shiftledger.scaling.ranges import CHUNK_STEPS
from shiftledger.sources.tables import LEDGER
from tests.support import at, make_df, collect_rows

REQUEST_SCHEMA = (
    "leave_id bigint, first_date date, last_date date, days_asked double, "
    "employee_id bigint, leave_type_id bigint, description string"
)
FIRST_DATE = date(2024, 1, 10)


def test_open_ended_request_expands_into_bounded_arrays(spark):
    chunks_df = leave.expand_leave_days(
        make_df(spark, REQUEST_SCHEMA, [(1, FIRST_DATE, date.max)])
    )
    chunk_sizes, partition_ids = zip(
        *collect_rows(chunks_df.select(size("dates"), spark_partition_id()))
    )
    assert max(chunk_sizes) == CHUNK_STEPS and len(set(partition_ids)) > 1
    misnumbered_count = count_if(
        date_diff("leave_date", lit(FIRST_DATE)) + 1 != col("day_no")
    )
    day_count = (date.max - FIRST_DATE).days + 1
    summary_df = leave.explode_leave_dates(chunks_df).agg(
        count("*"), F.sum("day_no"), misnumbered_count
    )
    assert collect_rows(summary_df) == [
        (day_count, day_count * (day_count + 1) // 2, 0)
    ]


def test_working_days_are_numbered_and_capped_across_chunks(spark):
    dates = [FIRST_DATE + timedelta(n) for n in range(3 * CHUNK_STEPS + 1)]
    holidays = [
        FIRST_DATE - timedelta(1),
        *dates[:9],
        dates[3],
        *dates[CHUNK_STEPS - 2 : CHUNK_STEPS + 2],
    ]
    working_days = [day for day in dates if day.weekday() != 4 and day not in holidays]
    requested = {1: 2.5, 2: 3502, 3: 5000.5, 4: 1e300, 5: None}
    chunks_df = leave.expand_leave_days(
        make_df(
            spark,
            REQUEST_SCHEMA,
            [(n, FIRST_DATE, dates[-1], requested[n]) for n in requested],
        )
    )
    capped_df = leave.cap_leave_days(
        leave.exclude_non_working_days(chunks_df, holidays, Policy(weekend=(4,)))
    )
    day_counts = {1: 3, 2: 3502, 3: 5001, 4: len(working_days)}
    expected = [
        (n, day_no, day)
        for n in day_counts
        for day_no, day in enumerate(working_days[: day_counts[n]], 1)
    ]
    assert (
        collect_rows(
            leave.explode_leave_dates(capped_df), "leave_id", "day_no", "leave_date"
        )
        == expected
    )


def test_multi_year_session_is_counted_once_per_hour_and_day(spark):
    start = at("09:30")
    end = datetime(2037, 1, 1, 0, 15)
    policy = Policy("+00:00")
    boundary = at("09:00") + timedelta(hours=CHUNK_STEPS)
    sessions = [
        (1, start, end),
        (1, boundary - timedelta(minutes=5), boundary + timedelta(minutes=5)),
        (2, start, at("10:00")),
    ]
    ledger_df = make_df(
        spark,
        LEDGER,
        [(n, *session, None, None, None, "A") for n, session in enumerate(sessions)],
    )
    hourly_df = (
        facility_hourly_staffing(ledger_df, policy)
        .groupBy("employee_count", "employee_hours")
        .count()
    )
    assert collect_rows(hourly_df) == [
        (1, 0.25, 1),
        (1, 1.0, (end - at("10:00")) // timedelta(hours=1)),
        (2, 1.0, 1),
    ]
    daily_df = (
        facility_peak_occupancy(ledger_df, policy).groupBy("peak_employees").count()
    )
    assert collect_rows(daily_df) == [(1, (end.date() - start.date()).days), (2, 1)]
