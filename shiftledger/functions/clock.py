"""Date and time arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

`date_trunc`, `timestamp_diff` and `date + interval` use the session time zone and give incorrect
results around DST transitions. These helpers use casts and intervals that do not depend on it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, floor, lit, trunc

from shiftledger.policy import Policy

_FIXED_OFFSET = re.compile(r"[+-]\d\d:\d\d")


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal; plain `lit` would interpret the value in the system time zone."""
    return lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def _fixed_offset(policy: Policy) -> timedelta | None:
    """Return the zone's fixed UTC offset, if any. Adding it is several times faster than a time zone lookup."""
    if _FIXED_OFFSET.fullmatch(policy.zone):
        return datetime.strptime(policy.zone, "%z").utcoffset()
    return None


def to_local(utc_timestamp: Column | str, policy: Policy) -> Column:
    """Convert a UTC timestamp to local time."""
    offset = _fixed_offset(policy)
    if offset is None:
        return convert_timezone(lit("UTC"), lit(policy.zone), utc_timestamp)
    return as_column(utc_timestamp) + lit(offset)


def to_utc(local_timestamp: Column | str, policy: Policy) -> Column:
    """Convert a local timestamp to UTC."""
    offset = _fixed_offset(policy)
    if offset is None:
        return convert_timezone(lit(policy.zone), lit("UTC"), local_timestamp)
    return as_column(local_timestamp) - lit(offset)


def date_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp, without time zone conversion."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_of(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_of(timestamp), "week")


def at_time(day: Column | str, since_midnight: timedelta = timedelta(0)) -> Column:
    """Build a timestamp from a date and an offset from midnight."""
    return as_column(day).cast("timestamp_ntz") + lit(since_midnight)


def time_of_day(timestamp: Column | str) -> Column:
    """Return the interval since midnight."""
    return as_column(timestamp) - at_time(date_of(timestamp))


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step` (whole seconds) since midnight."""
    bucket_index = floor(time_of_day(timestamp).cast("long") / step.total_seconds())
    return at_time(date_of(timestamp)) + lit(step) * bucket_index


def is_weekend(day: Column | str, policy: Policy) -> Column:
    """Check whether the date falls on one of the policy's weekend days."""
    return F.weekday(day).isin([int(weekday) for weekday in policy.weekend])


def is_working_day(
    day: Column | str, holidays: Sequence[date], policy: Policy
) -> Column:
    """Check whether the date is neither a weekend day nor a holiday."""
    return ~is_weekend(day, policy) & ~as_column(day).isin(list(holidays))
