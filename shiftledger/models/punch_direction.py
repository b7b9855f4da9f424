"""Infer the direction (entry or exit) of punches recorded without one."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    when,
)

from shiftledger.functions.clock import at_time, date_of
from shiftledger.functions.durations import zero_if_null
from shiftledger.functions.kinds import (
    has_person_and_time,
    is_entry,
    is_exit,
    is_from_known_source,
)
from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.ordered import lead_value, ordered_scan, lag_value
from shiftledger.scaling.scratch import materialize

_DOUBLE_TAP_WINDOW = timedelta(minutes=2)
_HOURS_PER_BUCKET = 4
# Smoothing strength: the prior carries the weight of this many training examples.
_PRIOR_WEIGHT = 4
_NEIGHBOUR_FEATURES = ["side_before", "side_after"]
_FEATURES = [*_NEIGHBOUR_FEATURES, "tap_before", "tap_after", "part_of_day"]


def infer_punch_direction(punches: DataFrame, learn_before: date) -> DataFrame:
    """Estimate `in_probability` for punches without a direction and for held-out punches.

    The estimate is the fraction of entries among punches before `learn_before` with the same features:
    the directions of the badge's previous and next punches that day, whether each is within the
    double-tap window, and the time of day. Rare feature combinations are smoothed towards a prior
    based only on the neighbouring directions. A punch's own direction is never one of its features.
    The probability defaults to 0.5 unless the training data contains both entries and exits.
    """
    features = materialize(_build_features(punches, learn_before))
    # There are fewer than 400 feature combinations regardless of input size, so this is safe to broadcast.
    counts = materialize(
        features.filter("is_training")
        .groupBy(*_FEATURES)
        .agg(count_if("actual_in").alias("entries"), count("*").alias("examples"))
    )
    counts = counts.filter(
        counts.agg(F.sum("entries").between(1, F.sum("examples") - 1)).scalar()
    )
    priors = counts.groupBy(*_NEIGHBOUR_FEATURES).agg(
        ((F.sum("entries") + 1) / (F.sum("examples") + 2)).alias("prior")
    )

    to_score = features.filter(~col("is_training"))
    joined = lookup_join(
        lookup_join(to_score, broadcast(counts), _FEATURES),
        broadcast(priors),
        _NEIGHBOUR_FEATURES,
    )
    prior = coalesce("prior", lit(0.5))
    probability = (zero_if_null("entries") + _PRIOR_WEIGHT * prior) / (
        zero_if_null("examples") + _PRIOR_WEIGHT
    )
    return joined.select("punch_id", "actual_in", probability.alias("in_probability"))


def _build_features(punches: DataFrame, learn_before: date) -> DataFrame:
    punch_time = col("log_date_time")
    side = col("side")
    partition_keys = ["person_id", "data_source", "punch_date"]
    is_undirected = coalesce("direction", lit("")) == ""
    encoded = (
        punches.filter(has_person_and_time() & is_from_known_source())
        .withColumns(
            {
                "punch_date": date_of(punch_time),
                "side": when(is_entry(), 1).when(is_exit(), -1).when(is_undirected, 0),
            }
        )
        .filter(side.isNotNull())
        .select(*partition_keys, "id", punch_time, side)
    )
    with_neighbours = ordered_scan(
        encoded,
        partition_keys,
        [punch_time, "id"],
        side_before=lag_value(side),
        side_after=lead_value(side),
        time_before=lag_value(punch_time),
        time_after=lead_value(punch_time),
    )
    return with_neighbours.select(
        col("id").alias("punch_id"),
        when(side != 0, side > 0).alias("actual_in"),
        ((side != 0) & (punch_time < at_time(lit(learn_before)))).alias("is_training"),
        *_NEIGHBOUR_FEATURES,
        (punch_time <= col("time_before") + lit(_DOUBLE_TAP_WINDOW)).alias(
            "tap_before"
        ),
        (col("time_after") <= punch_time + lit(_DOUBLE_TAP_WINDOW)).alias("tap_after"),
        floor(hour(punch_time) / _HOURS_PER_BUCKET).alias("part_of_day"),
    )
