"""Streaming aggregations for door traffic, roll call and daily totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.functions.clock import date_of, floor_time
from shiftledger.functions.durations import (
    DURATION_TOTAL_TYPE,
    sum_duration_totals,
    to_duration_total,
    duration_total_to_hours,
)
from shiftledger.functions.kinds import is_entry, is_exit, is_valid_punch
from shiftledger.operators.ledger import EMPLOYEE_DAY_KEY
from shiftledger.plans.merging import merge_rows
from shiftledger.scaling.scratch import materialize
from shiftledger.sources.tables import Table
from shiftledger.sources.warehouse import Transaction, Warehouse
from shiftledger.streaming.sink import build_warehouse_writer

# Hash-partition the roll call by badge so that a small batch rewrites only a few partitions.
ROLL_CALL_PARTITIONS = 16

DOOR_TRAFFIC = Table(
    "door_traffic",
    "facility string, window_start timestamp_ntz, ins bigint, outs bigint, other_punches bigint",
    partition="trunc(CAST(window_start AS DATE), 'month')",
    gather=True,
)
ROLL_CALL = Table(
    "roll_call",
    "data_source string, person_id bigint, punch_id bigint, log_date_time timestamp_ntz, facility string, "
    "on_site boolean",
    partition=f"pmod(xxhash64(data_source, person_id), {ROLL_CALL_PARTITIONS})",
    gather=True,
)
DAILY_SUMMARY = Table(
    "daily_summary",
    "employee_id bigint, work_date date, row_count bigint, total_hours double, first_in timestamp_ntz, "
    f"last_out timestamp_ntz, tally {DURATION_TOTAL_TYPE}",
    partition="work_date",
    gather=True,
)


def door_traffic(
    punches: DataFrame, warehouse: Warehouse, step: timedelta = timedelta(minutes=15)
) -> DataStreamWriter:
    """Maintain `DOOR_TRAFFIC`: entry, exit and other punch counts per facility and tumbling window of local time."""
    counts = (
        punches.filter(col("log_date_time").isNotNull())
        .groupBy("facility", floor_time("log_date_time", step).alias("window_start"))
        .agg(
            count_if(is_entry()).alias("ins"),
            count_if(is_exit()).alias("outs"),
            count_if(~is_entry() & ~is_exit()).alias("other_punches"),
        )
    )
    return _build_upsert_writer(
        counts, warehouse, DOOR_TRAFFIC, ["facility", "window_start"]
    )


def who_is_in(punches: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `ROLL_CALL`: each badge's latest valid punch by event time, so late older punches have no effect.

    The latest punch is kept in Spark's state store. Each micro-batch upserts the badges it contains.
    """
    badge_keys = ["data_source", "person_id"]
    punch_struct = struct(
        "log_date_time",
        col("id").alias("punch_id"),
        "facility",
        is_entry().alias("on_site"),
    )
    latest_punches = (
        punches.filter(is_valid_punch())
        .groupBy(*badge_keys)
        .agg(F.max(punch_struct).alias("latest"))
    )
    return _build_upsert_writer(
        latest_punches.select(*badge_keys, "latest.*"), warehouse, ROLL_CALL, badge_keys
    )


def daily_summary(ledger_rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `DAILY_SUMMARY` by incrementally aggregating appended ledger rows per employee and UTC date."""
    increments = ledger_rows.select(
        "employee_id",
        date_of("check_in").alias("work_date"),
        lit(1).alias("row_count"),
        col("check_in").alias("first_in"),
        col("check_out").alias("last_out"),
        to_duration_total("worked_hours").alias("tally"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        dates = DAILY_SUMMARY.partitions_of(batch_df)
        totals = (
            txn.read(DAILY_SUMMARY, dates)
            .unionByName(DAILY_SUMMARY.conform(batch_df))
            .groupBy(*EMPLOYEE_DAY_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.min("first_in").alias("first_in"),
                F.max("last_out").alias("last_out"),
                sum_duration_totals("tally").alias("tally"),
            )
        )
        txn.replace(
            DAILY_SUMMARY,
            totals.withColumn("total_hours", duration_total_to_hours("tally")),
            dates,
        )

    return build_warehouse_writer(
        increments, warehouse, DAILY_SUMMARY.name, process_batch
    )


def _build_upsert_writer(
    aggregates: DataFrame, warehouse: Warehouse, table: Table, keys: list[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation into `table`, keeping one row per key."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Materialize the batch so that state is updated only once. Read it back in the warehouse's session,
        # because adaptive query execution is disabled in the stateful stream's session.
        merge_rows(txn, table, materialize(batch_df, warehouse.spark), keys)

    return build_warehouse_writer(aggregates, warehouse, table.name, process_batch)
