"""Queries for sketch-based approximations and predictions from models trained on historical data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.models import headcount, punch_direction, session_length, unusual_days
from shiftledger.plans import publishing
from shiftledger.queries.context import read, read_tables, create_temp_warehouse
from shiftledger.reports import estimates
from shiftledger.sources.tables import HOLIDAY_LINES, LEDGER, PUNCHES

# Training period for each model; later data is held out for evaluation.
SESSION_TRAINING_CUTOFF = date(2024, 1, 8)
DIRECTION_TRAINING_CUTOFF = date(2024, 1, 15)
HEADCOUNT_TRAINING_RANGE = (date(2023, 12, 1), date(2024, 1, 17))


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct badge counts by facility, day and month from stored daily sketches."""
    sketches = publishing.store_badge_sketches(
        create_temp_warehouse(spark, data_dir)
    ).result()
    return estimates.approx_distinct_persons(sketches)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate session length quantiles by facility and month."""
    return estimates.approx_session_quantiles(read(spark, data_dir, LEDGER))


def approx_busiest_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badges that account for at least 1% of a facility's punches."""
    return estimates.approx_busiest_badges(read(spark, data_dir, PUNCHES))


def predict_missing_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hours for open sessions and for completed sessions in the holdout set."""
    return session_length.predict_missing_checkouts(
        read(spark, data_dir, LEDGER), SESSION_TRAINING_CUTOFF
    )


def infer_punch_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of IN for punches without a direction and for the holdout set."""
    return punch_direction.infer_punch_direction(
        read(spark, data_dir, PUNCHES), DIRECTION_TRAINING_CUTOFF
    )


def cluster_work_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's typical start time, workday length and shift pattern cluster."""
    warehouse = create_temp_warehouse(spark, data_dir)
    publishing.publish_work_patterns(warehouse).result()
    return warehouse.read(publishing.WORK_PATTERNS)


def forecast_facility_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual daily headcount per facility for the two weeks after the training period."""
    punches, holiday_lines = read_tables(spark, data_dir, PUNCHES, HOLIDAY_LINES)
    return headcount.forecast_facility_headcount(
        punches, holiday_lines, *HEADCOUNT_TRAINING_RANGE
    )


def score_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each worked day by its deviation from the employee's own baseline."""
    return unusual_days.score_unusual_days(read(spark, data_dir, LEDGER))
