"""Queries that run the ledger repair jobs and return the resulting ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shiftledger.operators.mending import REMOVE
from shiftledger.plans import cleanup, loads, mending, recalculation
from shiftledger.queries.context import (
    ACCOUNT_PATTERN,
    AS_OF,
    RELOADED_FACILITY,
    read,
    create_temp_warehouse,
)
from shiftledger.scaling.joins import lookup_join
from shiftledger.sources.tables import LEDGER, LEDGER_REPAIRS


def number_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ledger IDs after a staged load and holiday and leave postings. New rows have a null `old_id`."""
    warehouse = create_temp_warehouse(spark, data_dir)
    loads.load_staged_punches(warehouse, RELOADED_FACILITY).result()
    recalculation.post_holidays(warehouse, AS_OF, ACCOUNT_PATTERN).result()
    recalculation.post_leave(warehouse, AS_OF).result()
    max_existing_id = warehouse.read(LEDGER).agg(F.max("id")).scalar()
    cleanup.number_new_rows(warehouse).result()
    return warehouse.read(LEDGER).withColumn(
        "old_id", when(col("id") <= max_existing_id, col("id"))
    )


def repair_invalid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply accepted repairs to the ledger and clear the invalid flag on the days they fix."""
    warehouse = create_temp_warehouse(spark, data_dir)
    mending.repair_invalid_days(
        warehouse, read(spark, data_dir, LEDGER_REPAIRS)
    ).result()
    return warehouse.read(LEDGER)


def apply_suggested_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply suggested repairs and return each row with its `repair_action`. Removed rows keep their original values."""
    warehouse = create_temp_warehouse(spark, data_dir)
    changed_rows = mending.apply_suggested_repairs(warehouse).result()
    remaining_rows = warehouse.read(LEDGER).join(
        changed_rows.select("id", "repair_action"), "id", "left"
    )
    return remaining_rows.fillna("keep", "repair_action").unionByName(
        changed_rows.filter(col("repair_action") == REMOVE)
    )


def restore_quarantined_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate the ledger, then restore the sessions quarantined as invalid and mark them as `restored`."""
    warehouse = create_temp_warehouse(spark, data_dir)
    recalculation.recalculate_pending(warehouse, AS_OF, ACCOUNT_PATTERN).result()
    restored_flags = (
        mending.restore_quarantined_sessions(warehouse)
        .result()
        .select("id", lit(True).alias("restored"))
    )
    return lookup_join(warehouse.read(LEDGER), restored_flags, ["id"]).fillna(
        False, "restored"
    )


def close_overnight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close overnight sessions and return the ledger, with the closing punch's ID as `out_id` on those rows."""
    warehouse = create_temp_warehouse(spark, data_dir)
    closed_sessions = mending.close_overnight_sessions(warehouse).result()
    return lookup_join(
        warehouse.read(LEDGER), closed_sessions.select("id", "out_id"), ["id"]
    )
