"""Detect badges that may be shared, cloned, or swiped by someone else."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    pmod,
    row_number,
    sequence,
    trim,
    unix_date,
    when,
    xxhash64,
)

from shiftledger.functions.clock import date_of
from shiftledger.functions.durations import (
    MICROS_PER_SECOND,
    micros_between,
    period_index,
)
from shiftledger.functions.kinds import has_person_and_time
from shiftledger.policy import FILE_SOURCE
from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.ordered import ordered_scan, lag_value
from shiftledger.scaling.scratch import materialize

_TIME_BUCKET_KEYS = ["device_name", "direction", "day", "period"]
_PAIR_KEYS = ["person_a", "person_b"]
_SKETCH_BUCKETS = 32


def cross_site_punches(
    punches: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count site changes between consecutive punches at most `within` apart, per badge and date."""
    badge_keys = ["person_id", "data_source"]
    punch_time = col("log_date_time")
    with_site = punches.filter(
        has_person_and_time()
        & col("data_source").isNotNull()
        & (trim("facility") != "")
    )
    # Replicate punches just before midnight into the next date's partition so each date can be sorted independently.
    partition_dates = sequence(date_of(punch_time), date_of(punch_time + lit(within)))
    with_date = with_site.select(
        *badge_keys,
        "id",
        punch_time,
        lower(trim("facility")).alias("site"),
        explode(partition_dates).alias("punch_date"),
    )
    with_previous = ordered_scan(
        with_date,
        [*badge_keys, "punch_date"],
        [punch_time, "id"],
        time_before=lag_value(punch_time),
        site_before=lag_value(col("site")),
    )
    site_changes = with_previous.filter(
        (col("punch_date") == date_of(punch_time))
        & (col("site") != col("site_before"))
        & (punch_time <= col("time_before") + lit(within))
    )
    return site_changes.groupBy(*badge_keys, "punch_date").agg(
        count("*").alias("jumps"),
        (F.min(micros_between("time_before", punch_time)) / MICROS_PER_SECOND).alias(
            "shortest_seconds"
        ),
    )


def buddy_punch_pairs(
    validated_lines: DataFrame,
    within: timedelta = timedelta(seconds=5),
    min_days: int = 5,
    skew_threshold: int = 200,
) -> DataFrame:
    """Find pairs who swipe the same reader in the same direction at most `within` apart on at least `min_days` dates.

    Swipes are bucketed by time, using `within` as the width, and joined only to the same and adjacent
    buckets. A hot bucket (over `skew_threshold` swipes, e.g. after a clock reset) would still produce
    too many pairs. Since a pair must match on `min_days` dates, each person's `min_days - 1` most
    expensive skewed dates can be deferred and checked only against partners found on other dates.
    The remaining hot buckets are salted across tasks, which emit only pairs that can reach `min_days`.
    The result is exact.
    """
    is_swipe = (col("verdict") == "punch") & col("direction").isin(
        FILE_SOURCE.in_label, FILE_SOURCE.out_label
    )
    raw_swipes = validated_lines.filter(is_swipe).select(
        "person_id", "device_name", "direction", "log_date_time"
    )
    swipes = materialize(raw_swipes.dropna().distinct()).withColumns(
        {
            "day": date_of("log_date_time"),
            "period": period_index("log_date_time", max(within, timedelta(seconds=1))),
        }
    )
    targets = swipes.withColumnsRenamed(
        {"person_id": "person_b", "log_date_time": "time_b"}
    )
    probes = swipes.withColumnsRenamed(
        {"person_id": "person_a", "log_date_time": "time_a"}
    ).withColumn("period", explode(sequence(col("period") - 1, col("period") + 1)))

    hot_buckets = (
        swipes.groupBy(*_TIME_BUCKET_KEYS)
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > skew_threshold)
    )
    if hot_buckets.isEmpty():
        shared_dates = _get_shared_dates(
            probes.join(targets, _TIME_BUCKET_KEYS), within
        )
    else:
        hot_buckets = materialize(hot_buckets).withColumn(
            "parts", ceil(col("crowd") / max(skew_threshold, 1))
        )
        probes, targets = (
            lookup_join(side, hot_buckets, _TIME_BUCKET_KEYS)
            for side in (probes, targets)
        )
        shared_dates = _get_shared_dates_with_skew(
            probes, targets.drop("crowd"), within, min_days
        )

    pairs = (
        shared_dates.groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("shared_days"))
        .filter(col("shared_days") >= min_days)
    )
    active_day_counts = swipes.groupBy("person_id").agg(count_distinct("day"))
    return (
        pairs.join(active_day_counts.toDF("person_a", "days_a"), "person_a")
        .join(active_day_counts.toDF("person_b", "days_b"), "person_b")
        .select(*_PAIR_KEYS, "shared_days", "days_a", "days_b")
    )


def _get_shared_dates(swipe_pairs: DataFrame, within: timedelta) -> DataFrame:
    in_time_range = col("time_b").between(
        col("time_a") - lit(within), col("time_a") + lit(within)
    )
    return (
        swipe_pairs.filter((col("person_a") < col("person_b")) & in_time_range)
        .select(*_PAIR_KEYS, "day")
        .distinct()
    )


def _get_shared_dates_with_skew(
    probes: DataFrame, targets: DataFrame, within: timedelta, min_days: int
) -> DataFrame:
    """Return all shared dates of pairs that can reach `min_days`. Hot-bucket swipes carry a salt count in `parts`."""
    person_day_keys = ["person_a", "day"]
    cost_window = Window.partitionBy("person_a").orderBy(desc("cost"), "day")
    deferred_days = materialize(
        probes.filter(col("crowd").isNotNull())
        .groupBy(*person_day_keys)
        .agg(F.sum("crowd").alias("cost"))
        .select(*person_day_keys, row_number().over(cost_window).alias("put_off_no"))
        .filter(col("put_off_no") < min_days)
    )
    flagged_probes = materialize(lookup_join(probes, deferred_days, person_day_keys))
    is_deferred = col("crowd").isNotNull() & col("put_off_no").isNotNull()
    in_hot_bucket = col("parts").isNotNull()
    regular_pairs = flagged_probes.filter(~in_hot_bucket).join(
        targets.filter(~in_hot_bucket), _TIME_BUCKET_KEYS
    )
    hot_pairs = _meetings_in_crowds(
        flagged_probes.filter(in_hot_bucket & ~is_deferred), probes, targets, min_days
    )
    shared_dates = materialize(
        _get_shared_dates(regular_pairs, within)
        .unionByName(_get_shared_dates(hot_pairs, within))
        .distinct()
    )

    deferred_counts = deferred_days.groupBy("person_a").agg(
        count("*").alias("open_days")
    )
    candidates = lookup_join(
        shared_dates.groupBy(*_PAIR_KEYS).count(),
        deferred_counts,
        ["person_a"],
        "inner",
    ).filter(col("count") + col("open_days") >= min_days)
    deferred_pairs = (
        candidates.select(*_PAIR_KEYS)
        .join(flagged_probes.filter(is_deferred), "person_a")
        .join(targets, [*_TIME_BUCKET_KEYS, "person_b"])
    )
    return shared_dates.unionByName(
        _get_shared_dates(deferred_pairs, within)
    ).distinct()


def _meetings_in_crowds(
    crowd_probes: DataFrame, probes: DataFrame, targets: DataFrame, min_days: int
) -> DataFrame:
    """Run a salted join on hot buckets, keeping pairs whose activity sketches allow `min_days` shared dates."""
    salted_probes = crowd_probes.join(
        _build_activity_sketches(probes, "a", min_days), "person_a"
    )
    salted_probes = salted_probes.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    salted_targets = targets.filter(col("parts").isNotNull()).join(
        _build_activity_sketches(targets, "b", min_days), "person_b"
    )
    salted_targets = salted_targets.withColumn(
        "part", pmod(xxhash64("person_b"), "parts")
    )

    def max_shared_dates(bucket: int) -> Column:
        bitmaps_overlap = (
            col("moments_a")[bucket].bitwiseAND(col("moments_b")[bucket]) != 0
        )
        return when(bitmaps_overlap, col("dates_a")[bucket]).otherwise(0)

    # Hot buckets are small in bytes, so set the partition count to stop AQE from coalescing the salted partitions.
    join_keys = [*_TIME_BUCKET_KEYS, "part"]
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    swipe_pairs = salted_probes.repartition(num_partitions, *join_keys).join(
        salted_targets.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return swipe_pairs.filter(
        sum(map(max_shared_dates, range(_SKETCH_BUCKETS))) >= min_days
    )


def _build_activity_sketches(swipes: DataFrame, side: str, min_days: int) -> DataFrame:
    """Build a fixed-size activity sketch for each person with at least `min_days` dates.

    Dates are assigned round-robin to sketch buckets, each holding a date count and a bitmap of hashed
    time-bucket keys. Two persons can match only on dates in sketch buckets where their bitmaps overlap.
    """
    person_col = f"person_{side}"
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), F.hash(*_TIME_BUCKET_KEYS)
    )
    daily_bitmaps = swipes.groupBy(person_col, "day").agg(
        bit_or(bit_mask).alias("bits")
    )
    bucket_filters = [
        pmod(unix_date("day"), lit(_SKETCH_BUCKETS)) == bucket
        for bucket in range(_SKETCH_BUCKETS)
    ]
    sketches = daily_bitmaps.groupBy(person_col).agg(
        array(
            *(bit_or(when(in_bucket, col("bits"))) for in_bucket in bucket_filters)
        ).alias(f"moments_{side}"),
        array(*map(count_if, bucket_filters)).alias(f"dates_{side}"),
        count("*").alias("dates"),
    )
    return sketches.filter(col("dates") >= min_days).drop("dates")
