"""Estimate the duration of sessions with a missing check-out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    hour,
    lit,
    percentile_approx,
    when,
)

from shiftledger.functions.clock import at_time, to_local
from shiftledger.functions.durations import hours_between
from shiftledger.functions.kinds import is_complete_session, is_open, is_work_row
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.ordered import lead_value, ordered_scan, lag_value
from shiftledger.scaling.scratch import materialize

# Check-ins less than this many hours apart belong to one shift.
_SHIFT_HOURS = 12
_BUCKETS_PER_HOUR = 4
_MIN_EXAMPLES = 3
_FEATURES = ["steps_to_next", "starts_shift", "start_hour"]


def predict_missing_checkouts(
    ledger: DataFrame, learn_before: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return `predicted_hours` for open work rows and for complete rows held out of training.

    The prediction is the median duration of sessions before `learn_before` with the same features:
    the time to the employee's next check-in or, for a shift's last session, its start hour and whether
    it is also the first. Features use only check-ins, so held-out check-outs cannot leak into them.
    """
    features = materialize(_build_features(ledger.filter(is_work_row()), policy))
    is_training = col("actual_hours").isNotNull() & (
        col("check_in") < at_time(lit(learn_before))
    )
    training = features.filter(is_training)
    median = percentile_approx("actual_hours", 0.5)

    # There are fewer than 100 feature combinations regardless of ledger size, so this is safe to broadcast.
    medians = training.groupBy(*_FEATURES).agg(
        when(count("*") >= _MIN_EXAMPLES, median).alias("typical_hours")
    )
    predicted = coalesce(
        "typical_hours", training.agg(median).scalar(), lit(float(policy.day_hours))
    )
    return lookup_join(
        features.filter(~is_training), broadcast(medians), _FEATURES
    ).select("id", "actual_hours", predicted.alias("predicted_hours"))


def _build_features(work_rows: DataFrame, policy: Policy) -> DataFrame:
    check_in = col("check_in")
    sessions = work_rows.select(
        "id",
        "employee_id",
        check_in,
        is_open().alias("is_open"),
        when(is_complete_session(), hours_between(check_in, "check_out")).alias(
            "actual_hours"
        ),
    )
    windowed = ordered_scan(
        sessions,
        ["employee_id"],
        [check_in, "id"],
        before=lag_value(check_in),
        after=lead_value(check_in),
    )
    hours_to_next = hours_between(check_in, "after")
    ends_shift = coalesce(hours_to_next >= _SHIFT_HOURS, lit(True))
    starts_shift = coalesce(
        hours_between("before", check_in) >= _SHIFT_HOURS, lit(True)
    )
    return windowed.filter(col("is_open") | col("actual_hours").isNotNull()).select(
        "id",
        check_in,
        "actual_hours",
        when(~ends_shift, floor(hours_to_next * _BUCKETS_PER_HOUR)).alias(
            "steps_to_next"
        ),
        when(ends_shift, starts_shift).alias("starts_shift"),
        when(ends_shift, hour(to_local(check_in, policy))).alias("start_hour"),
    )
