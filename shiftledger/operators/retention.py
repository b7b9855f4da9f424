"""Identify departed employees' badges that are eligible for erasure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from shiftledger.policy import DATABASE_SOURCE

BADGE_KEY = ["person_id", "data_source"]
SHARED = "shared"
RECENT = "recent"
ERASED = "erased"


def with_directory_badge(device_users: DataFrame) -> DataFrame:
    """Add the badge key columns to each entry in the database source's user directory."""
    return device_users.withColumns(
        {"person_id": col("emp_seq_id"), "data_source": lit(DATABASE_SOURCE.name)}
    )


def find_departed_badges(
    employees: DataFrame,
    id_map: DataFrame,
    punches: DataFrame,
    device_users: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return each badge mapped to an inactive employee, with its `outcome` and per-table row counts.

    The outcome is `shared` if the badge is also mapped to an employee not known to be inactive, `recent` if
    it has a punch at or after `cutoff` (local time), and `erased` otherwise. Each table is aggregated by badge
    before joining on the badge key, so a heavily used shared badge does not cause skew.
    """
    departed = employees.filter(~col("active")).select(
        col("id").alias("employee_id"), lit(True).alias("departed")
    )
    mappings = id_map.dropna(subset=BADGE_KEY).join(departed, "employee_id", "left")
    badges = mappings.groupBy(BADGE_KEY).agg(
        bool_or("departed").alias("departed"),
        bool_or(col("employee_id").isNotNull() & col("departed").isNull()).alias(
            "shared"
        ),
        count("*").alias("map_rows"),
    )
    punch_stats = punches.groupBy(BADGE_KEY).agg(
        count("*").alias("punch_rows"), F.max("log_date_time").alias("last_punch")
    )
    directory_counts = (
        with_directory_badge(device_users)
        .groupBy(BADGE_KEY)
        .agg(count("*").alias("directory_rows"))
    )
    is_recent = col("last_punch") >= lit(cutoff.isoformat()).cast("timestamp_ntz")
    outcome = when(col("shared"), SHARED).when(is_recent, RECENT).otherwise(ERASED)
    badge_stats = (
        badges.filter("departed")
        .join(punch_stats, BADGE_KEY, "left")
        .join(directory_counts, BADGE_KEY, "left")
    )
    return badge_stats.select(
        *BADGE_KEY, outcome.alias("outcome"), "punch_rows", "map_rows", "directory_rows"
    ).fillna(0)
