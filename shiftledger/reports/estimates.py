"""Approximate metrics that merge fixed-size sketches instead of shuffling raw rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from shiftledger.functions.clock import date_of, month_start, to_local
from shiftledger.functions.durations import hours_between
from shiftledger.functions.kinds import (
    has_positive_duration,
    has_person_and_time,
    is_work_row,
)
from shiftledger.policy import DEFAULT_POLICY, Policy

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
_MERGE_FAN_IN = 64


def build_daily_badge_sketches(punches: DataFrame) -> DataFrame:
    """Return the punch count and a HyperLogLog sketch of person ids per facility and date."""
    return (
        punches.filter(has_person_and_time() & col("facility").isNotNull())
        .groupBy("facility", date_of("log_date_time").alias("punch_date"))
        .agg(
            count("*").alias("punch_count"),
            hll_sketch_agg("person_id", _HLL_BITS).alias("badges"),
        )
    )


def approx_distinct_persons(sketches: DataFrame) -> DataFrame:
    """Estimate distinct badges per facility-day, facility-month and month using only the daily sketches."""
    facility = col("facility")
    day = col("punch_date")
    grains = {
        "facility_day": (facility, day),
        "facility_month": (facility, month_start(day)),
        "month": (lit(None).cast("string"), month_start(day)),
    }
    grain_structs = [
        struct(
            lit(grain).alias("grain"),
            site.alias("facility"),
            start.alias("period_start"),
        )
        for grain, (site, start) in grains.items()
    ]
    return (
        sketches.select(inline(array(*grain_structs)), "punch_count", "badges")
        .groupBy("grain", "facility", "period_start")
        .agg(
            F.sum("punch_count").alias("punch_count"),
            hll_sketch_estimate(hll_union_agg("badges")).alias("persons"),
        )
    )


def approx_session_quantiles(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per facility and local month."""
    group_keys = ["facility", "month_start"]
    duration_hours = hours_between("check_in", "check_out")
    quantiles = percentile_approx(
        duration_hours, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        ledger.filter(is_work_row() & has_positive_duration())
        .withColumn("month_start", month_start(to_local("check_in", policy)))
        .groupBy(*group_keys)
        .agg(count("*").alias("session_count"), quantiles.alias("quantiles"))
        .select(
            *group_keys,
            "session_count",
            *(col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_busiest_badges(punches: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every badge with at least `share` of a facility's punches, and none below `share / 2`.

    A frequent-items sketch tracking k items over N rows has a count error below 3.5 * N / k. It is
    sized for an error below a quarter of `share`, and results are filtered at three quarters of `share`.
    """
    max_items_tracked = math.ceil(14 / share)
    top_k = math.ceil(2 / share)
    # Aggregate in two stages so that no single task merges the sketches of all input splits.
    partial_sketches = (
        punches.dropna(subset=["facility", "person_id"])
        .withColumn("part", spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("facility", "part")
        .agg(
            count("*").alias("punches"),
            expr(f"approx_top_k_accumulate(person_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    facility_sketches = partial_sketches.groupBy("facility").agg(
        F.sum("punches").alias("facility_punches"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_k_estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "person_id", "estimated_punches"
    )
    badges = facility_sketches.select("facility", top_k_estimates, "facility_punches")
    return badges.filter(
        col("estimated_punches") >= col("facility_punches") * share * 0.75
    )
