"""Cluster employees into shift patterns by start time and workday length."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, stddev_pop, struct

from shiftledger.functions.clock import to_local
from shiftledger.functions.durations import hour_of_day, hours_between, sum_hours
from shiftledger.functions.kinds import is_complete_session
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.reports.timesheets import LOCAL_DAY_KEYS, with_local_date
from shiftledger.scaling.scratch import materialize

_FEATURES = ("start_hour", "span_hours")


def build_work_features(
    ledger: DataFrame, min_days: int = 5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the mean local start hour and mean workday length of each employee with at least `min_days` days."""
    days = (
        with_local_date(ledger.filter(is_complete_session()), policy)
        .groupBy(*LOCAL_DAY_KEYS)
        .agg(
            hour_of_day(to_local(F.min("check_in"), policy)).alias("start_hour"),
            hours_between(F.min("check_in"), F.max("check_out")).alias("span_hours"),
        )
    )
    means = [(sum_hours(feature) / count("*")).alias(feature) for feature in _FEATURES]
    features = days.groupBy("employee_id").agg(*means, count("*").alias("days"))
    return features.filter(col("days") >= min_days).drop("days")


def cluster_work_patterns(
    features: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add `cluster_no` to the output of `build_work_features`, using k-means on the two standardised features."""
    features = materialize(features)
    stat_exprs = [struct(F.mean(feature), stddev_pop(feature)) for feature in _FEATURES]
    employee_count, *stats = features.agg(count("*"), *stat_exprs).first()
    if employee_count < 2:
        return features.withColumn("cluster_no", lit(0))

    scaled = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_FEATURES, stats, strict=True)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*scaled)))
    return (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no")
        .fit(vectors)
        .transform(vectors)
        .drop("features")
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's employee count and centroid (in hours)."""
    centroid = [F.mean(feature).alias(feature) for feature in _FEATURES]
    return clustered.groupBy("cluster_no").agg(count("*").alias("employees"), *centroid)
