"""Test timestamp arithmetic. The Spark session time zone is New York, where 2024-03-10 02:30 is in the DST gap."""

from datetime import timedelta

import pytest

from shiftledger import Policy
from shiftledger.functions.clock import (
    floor_time,
    time_of_day,
    timestamp_literal,
    to_local,
    to_utc,
)
from shiftledger.functions.durations import from_ticks, hours_between, to_ticks
from tests.support import at


def test_time_functions_ignore_session_time_zone(spark):
    before_gap = timestamp_literal(at("03-10 01:10"))
    in_gap = timestamp_literal(at("03-10 02:40"))
    result_df = spark.range(1).select(
        hours_between(before_gap, in_gap),
        time_of_day(in_gap),
        floor_time(in_gap, timedelta(minutes=15)),
        from_ticks(to_ticks(in_gap) + 1),
    )
    assert result_df.first() == (
        1.5,
        timedelta(minutes=160),
        at("03-10 02:30"),
        at("03-10 02:40:00.000001"),
    )


@pytest.mark.parametrize(
    ("zone", "local"),
    [
        ("+05:30", "07:30"),
        ("Asia/Kolkata", "07:30"),
        ("-03:30", "01-09 22:30"),
        ("UTC", "02:00"),
    ],
)
def test_time_zone_conversion_round_trips(spark, zone, local):
    converted = to_local(timestamp_literal(at("02:00")), Policy(zone))
    assert spark.range(1).select(
        converted, to_utc(converted, Policy(zone))
    ).first() == (at(local), at("02:00"))


@pytest.mark.parametrize(
    "rules",
    [
        {"weekend": tuple(range(7))},
        {"weekend": (7,)},
        {"office_end": timedelta(hours=9)},
    ],
)
def test_policy_rejects_invalid_rules(rules):
    with pytest.raises(ValueError, match="must"):
        Policy(**rules)
