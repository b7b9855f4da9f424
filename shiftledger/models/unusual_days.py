"""Score and rank anomalous work days against each employee's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from shiftledger.functions.clock import to_local
from shiftledger.functions.durations import hour_of_day
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.reports.presence import net_presence_and_breaks
from shiftledger.reports.timesheets import LOCAL_DAY_KEYS
from shiftledger.scaling.ordered import position, sliced_scan
from shiftledger.scaling.scratch import materialize

# Maps each feature to the `main_reason` reported when it has the largest deviation.
_FEATURE_LABELS = {
    "start_hour": "start",
    "presence_hours": "hours",
    "break_hours": "breaks",
}
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Lower bound on the z-score scale, so small deviations are not flagged for employees with near-zero variance.
_MIN_SCALE_HOURS = 0.5


def score_unusual_days(
    ledger: DataFrame,
    min_days: int = 5,
    threshold: float = 4.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return an anomaly `score` and global rank per worked day, for employees with at least `min_days` days.

    Start time, hours and breaks are converted to robust z-scores using the employee's median and IQR,
    so outliers do not shift the baseline. The day's main site also contributes: the less often the
    employee works there, the higher the score. Days scoring at least `threshold` are flagged `unusual`.
    """
    duration = col("check_out") - col("check_in")
    days = net_presence_and_breaks(
        ledger,
        policy,
        start_hour=hour_of_day(to_local(F.min("check_in"), policy)),
        site=F.max(struct(col("facility").isNotNull(), duration, "facility"))[
            "facility"
        ],
    )
    employee_window = Window.partitionBy("employee_id")
    site_days = count("site").over(Window.partitionBy("employee_id", "site"))
    with_baselines = (
        days.withColumns(
            {
                f"{name}_quartiles": percentile(name, [0.25, 0.5, 0.75]).over(
                    employee_window
                )
                for name in _FEATURE_LABELS
            }
        )
        .withColumns({"days": count("*").over(employee_window), "site_days": site_days})
        .withColumn("usual", F.max(struct("site_days", "site")).over(employee_window))
        .filter(col("days") >= min_days)
    )

    site_rarity = try_divide("usual.site_days", "site_days")
    deviations = {
        reason: _robust_z_score(name) for name, reason in _FEATURE_LABELS.items()
    }
    deviations["site"] = coalesce(sqrt(site_rarity - 1), lit(0.0))
    max_deviation = greatest(
        *(
            struct(value.alias("size"), lit(reason).alias("why"))
            for reason, value in deviations.items()
        )
    )
    scored = with_baselines.select(
        *LOCAL_DAY_KEYS,
        sqrt(sum(value * value for value in deviations.values())).alias("score"),
        when(max_deviation["size"] > 0, max_deviation["why"]).alias("main_reason"),
        *(
            column
            for name in _FEATURE_LABELS
            for column in (name, col(f"{name}_quartiles")[1].alias(f"usual_{name}"))
        ),
        "site",
        col("usual.site").alias("usual_site"),
        lit(True).alias("everybody"),
    )
    ranked = sliced_scan(
        materialize(scored),
        ["everybody"],
        [-col("score"), *LOCAL_DAY_KEYS],
        score_rank=position(),
    )
    return ranked.drop("everybody").withColumn("unusual", col("score") >= threshold)


def _robust_z_score(feature: str) -> Column:
    q1, median, q3 = (col(f"{feature}_quartiles")[i] for i in range(3))
    distance = F.abs(col(feature) - median)
    if feature == "start_hour":
        distance = least(distance, 24 - distance)
    return distance / greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_SCALE_HOURS))
