"""Queries that pair punches into sessions, exposing the full pipeline and each step for inspection."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shiftledger.functions.clock import timestamp_literal
from shiftledger.operators import pairing, staging
from shiftledger.operators.identity import resolve_employees
from shiftledger.operators.ledger import summarize_daily_sessions
from shiftledger.plans import merging
from shiftledger.policy import DATABASE_SOURCE
from shiftledger.queries.context import read, create_temp_warehouse
from shiftledger.queries.identity import map_ids_from_directory
from shiftledger.scaling.ordered import apply_by_group_size
from shiftledger.sources.tables import PUNCHES, TableFolder

# The first punch to arrive with a timestamp at or after this cutoff, and all later arrivals, count as new.
MERGE_CUTOFF = datetime(2024, 1, 24, 12)

_SESSION_COLUMNS = ["punch_id", "person_id", "check_in", "check_out", "facility"]
_SESSION_COLUMNS_WITH_HOURS = [
    "punch_id",
    "person_id",
    "check_in",
    "check_out",
    "worked_hours",
    "facility",
]


def scan_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged punches for the database source."""
    return staging.scan_punches(TableFolder(spark, data_dir), DATABASE_SOURCE)


def punch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count punches per source system and person-day."""
    return staging.count_punches_by_day(read(spark, data_dir, PUNCHES))


def filter_punch_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the punches within the hours eligible for pairing."""
    return pairing.filter_punch_hours(read(spark, data_dir, PUNCHES))


def filter_clean_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the punches with no recorded load error."""
    return pairing.filter_clean_punches(read(spark, data_dir, PUNCHES))


def collapse_repeated_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive same-direction punches in the staged load's input, keeping the last."""
    return apply_by_group_size(
        _read_day_punches(spark, data_dir),
        pairing.PERSON_DAY_KEY,
        pairing.collapse_repeated_punches,
    )


def drop_leading_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collapsed punches, excluding any OUT that is the first punch of its day."""
    return pairing.drop_leading_out(
        collapse_repeated_punches(spark, data_dir), DATABASE_SOURCE
    )


def number_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the session numbers used to pair the database source's remaining IN and OUT punches."""
    assign_session_numbers = partial(pairing.numbered_survivors, source=DATABASE_SOURCE)
    return apply_by_group_size(
        _read_day_punches(spark, data_dir),
        pairing.PERSON_DAY_KEY,
        assign_session_numbers,
    )


def pair_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the database source's punches into sessions in local time."""
    return pairing.build_local_sessions(
        _read_day_punches(spark, data_dir), DATABASE_SOURCE
    ).select(*_SESSION_COLUMNS)


def session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add worked hours to the local-time sessions."""
    return pairing.with_worked_hours(pair_punches(spark, data_dir))


def sessions_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert session timestamps from local time to UTC."""
    return pairing.sessions_to_utc(pair_punches(spark, data_dir))


def staged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database source's sessions in UTC, with worked hours."""
    return pairing.build_staged_sessions(read(spark, data_dir, PUNCHES)).select(
        *_SESSION_COLUMNS_WITH_HOURS
    )


def file_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file source's sessions in UTC."""
    return pairing.build_file_sessions(read(spark, data_dir, PUNCHES)).select(
        *_SESSION_COLUMNS
    )


def punch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairing outcome for each punch from the database source."""
    return pairing.get_punch_outcomes(read(spark, data_dir, PUNCHES))


def daily_hours_from_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hours per employee directly from the staged punches, bypassing the ledger."""
    sessions = resolve_employees(
        staged_sessions(spark, data_dir), map_ids_from_directory(spark, data_dir)
    )
    return summarize_daily_sessions(sessions)


def merge_new_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge punches since `MERGE_CUTOFF` into the sessions stored from earlier punches and return the changes."""
    punches = read(spark, data_dir, PUNCHES)
    first_new_id = (
        punches.filter(col("log_date_time") >= timestamp_literal(MERGE_CUTOFF))
        .agg(F.min("id"))
        .first()[0]
    )
    is_new = lit(False) if first_new_id is None else col("id") >= first_new_id
    warehouse = create_temp_warehouse(spark)
    merging.store_sessions(warehouse, punches.filter(~is_new)).result()
    changes = merging.merge_new_punches(
        warehouse, punches, punches.filter(is_new)
    ).result()
    return changes.select("change_type", *_SESSION_COLUMNS_WITH_HOURS)


def _read_day_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.prepare_staged_day_punches(read(spark, data_dir, PUNCHES))
