"""Duration arithmetic and exact aggregation.

Durations are summed as integer microseconds and divided once. A floating-point sum would depend on
row order and could push a day over a threshold such as eight hours. Only stored hours large enough
to overflow a decimal, which manual edits can introduce, are summed separately as doubles.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, signum, struct, when

from shiftledger.functions.clock import as_column, at_time, date_of, timestamp_literal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Schema of the struct returned by `to_duration_total` and `sum_duration_totals`.
DURATION_TOTAL_TYPE = "struct<micros: decimal(38,0), vast_hours: double>"
# Upper bounds on hours whose microseconds fit in a long, and in a decimal with headroom to sum ten billion rows.
_MAX_LONG_HOURS = 2e9
_MAX_DECIMAL_HOURS = 2e18


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return call_function(
        "div", as_column(end) - as_column(start), lit(timedelta.resolution)
    )


def micros_to_hours(micros: Column | str) -> Column:
    """Convert microseconds to fractional hours."""
    return as_column(micros).cast("double") / MICROS_PER_HOUR


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return micros_to_hours(micros_between(start, end))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the fractional hours since midnight."""
    return hours_between(at_time(date_of(timestamp)), timestamp)


def period_index(timestamp: Column | str, period_length: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from `datetime.min`."""
    return call_function(
        "div",
        as_column(timestamp) - timestamp_literal(datetime.min),
        lit(period_length),
    )


def to_ticks(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since `datetime.min`, which makes arithmetic much cheaper."""
    return period_index(timestamp, timedelta.resolution)


def from_ticks(ticks: Column | str) -> Column:
    """Convert ticks back to a timestamp; the inverse of `to_ticks`."""
    return timestamp_literal(datetime.min) + lit(timedelta.resolution) * as_column(
        ticks
    )


def sum_micros(micros: Column | str) -> Column:
    """Sum microseconds as a decimal, because a long overflows at about 300 million working days."""
    return F.sum(as_column(micros).cast("decimal(20,0)"))


def to_duration_total(hours: Column | str) -> Column:
    """Convert stored hours to a summable struct: rounded `micros`, or `vast_hours` if those could overflow."""
    hours = as_column(hours)
    abs_hours = F.abs(hours)
    micros = hours * MICROS_PER_HOUR
    # Round half away from zero, avoiding the BigDecimal conversion in `round`.
    rounded = (micros + signum(hours) * 0.5).cast("long")
    whole_micros = when(abs_hours < _MAX_LONG_HOURS, rounded).when(
        abs_hours < _MAX_DECIMAL_HOURS, micros.cast("decimal(28,0)")
    )
    return struct(
        whole_micros.alias("micros"),
        when(abs_hours >= _MAX_DECIMAL_HOURS, hours).alias("vast_hours"),
    )


def sum_duration_totals(
    totals: Column | str, window: WindowSpec | None = None
) -> Column:
    """Sum duration totals field by field, as an aggregate or over `window` if given."""
    sums = {
        field: F.sum(as_column(totals)[field]) for field in ("micros", "vast_hours")
    }
    return struct(
        *(
            (total if window is None else total.over(window)).alias(field)
            for field, total in sums.items()
        )
    )


def duration_total_to_hours(total: Column | str) -> Column:
    """Convert a duration total to hours, or null if both of its fields are null."""
    exact_hours = micros_to_hours(as_column(total)["micros"])
    overflow_hours = as_column(total)["vast_hours"]
    return when(overflow_hours.isNull(), exact_hours).otherwise(
        overflow_hours + zero_if_null(exact_hours)
    )


def sum_hours(hours: Column | str) -> Column:
    """Sum stored hours exactly, returning null if all values are null."""
    return duration_total_to_hours(sum_duration_totals(to_duration_total(hours)))


def zero_if_null(total: Column | str) -> Column:
    """Replace a null total with zero."""
    return coalesce(total, lit(0))
