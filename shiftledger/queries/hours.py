"""Worked-hours queries: full recalculations and their intermediate steps, exposed for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.functions.kinds import is_pending
from shiftledger.operators import hours
from shiftledger.operators.ledger import purge_remarked_rows
from shiftledger.plans import recalculation
from shiftledger.queries.context import (
    ACCOUNT_PATTERN,
    AS_OF,
    DATE_RANGE,
    read,
    create_temp_warehouse,
)
from shiftledger.reports.timesheets import compare_monthly_totals
from shiftledger.sources.tables import LEDGER


def attendance_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IN and OUT events in the date range, numbered per employee and day."""
    return hours.number_attendance_events(
        hours.get_events_in_range(read(spark, data_dir, LEDGER), *DATE_RANGE)
    )


def invalid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee-days with consecutive IN events or consecutive OUT events."""
    return hours.flag_invalid_days(
        hours.with_next_event(
            hours.explode_ledger_events(read(spark, data_dir, LEDGER))
        )
    )


def flag_invalid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee-days that `fill_pending_hours` would flag, using only events from rows with null hours."""
    pending_rows = read(spark, data_dir, LEDGER).filter(is_pending())
    return hours.flag_invalid_days(
        hours.with_next_event(hours.explode_ledger_events(pending_rows))
    )


def adjacent_pair_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worked hours for each adjacent IN/OUT pair in the date range."""
    return hours.compute_pair_hours(_read_sequenced_events(spark, data_dir))


def void_repeated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check-ins in the date range whose hours are set to null because of a repeated direction."""
    return hours.void_repeated_hours(_read_sequenced_events(spark, data_dir))


def apply_ledger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the date range's computed hours, voided hours and invalid-day flags to the ledger without writing it."""
    events = _read_sequenced_events(spark, data_dir)
    updates = hours.compute_pair_hours(events).unionByName(
        hours.void_repeated_hours(events)
    )
    return hours.apply_ledger_updates(
        read(spark, data_dir, LEDGER), updates, hours.flag_invalid_days(events)
    )


def fill_pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing hours from a single snapshot and return the updated ledger."""
    warehouse = create_temp_warehouse(spark, data_dir)
    recalculation.fill_pending_hours(warehouse).result()
    return warehouse.read(LEDGER)


def fill_pending_hours_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing hours in date order and return the updated ledger."""
    warehouse = create_temp_warehouse(spark, data_dir)
    recalculation.fill_pending_hours(warehouse, day_by_day=True).result()
    return warehouse.read(LEDGER)


def recompute_range_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all hours in the date range and return the updated ledger."""
    warehouse = create_temp_warehouse(spark, data_dir)
    recalculation.recompute_range_hours(warehouse, *DATE_RANGE).result()
    return warehouse.read(LEDGER)


def recalculate_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild holiday and leave credits, fill missing hours and return the updated ledger."""
    warehouse = create_temp_warehouse(spark, data_dir)
    recalculation.recalculate_pending(warehouse, AS_OF, ACCOUNT_PATTERN).result()
    return warehouse.read(LEDGER)


def recalculate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild holiday and leave credits, recompute hours in the date range and return the updated ledger."""
    warehouse = create_temp_warehouse(spark, data_dir)
    recalculation.recalculate_range(
        warehouse, *DATE_RANGE, AS_OF, ACCOUNT_PATTERN
    ).result()
    return warehouse.read(LEDGER)


def recalculation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how `recalculate_range` would change each employee's monthly row counts and hours."""
    snapshot = create_temp_warehouse(spark, data_dir).snapshot()
    ledger = snapshot.read(LEDGER)
    rebuilt_ledger = purge_remarked_rows(ledger).kept.unionByName(
        recalculation.rebuild_credits(snapshot, AS_OF, ACCOUNT_PATTERN)
    )
    return compare_monthly_totals(
        ledger, hours.recompute_range_hours(rebuilt_ledger, *DATE_RANGE)
    )


def _read_sequenced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return hours.with_next_event(
        hours.get_events_in_range(read(spark, data_dir, LEDGER), *DATE_RANGE)
    )
