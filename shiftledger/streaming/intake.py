"""Streaming ingestion of export lines and punches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.functions.kinds import has_person_and_time
from shiftledger.operators.exports import (
    check_export_lines,
    export_punches,
    faulty_lines,
)
from shiftledger.plans.loads import EXPORT_QUARANTINE
from shiftledger.scaling.joins import lookup_join
from shiftledger.scaling.scratch import materialize
from shiftledger.sources.tables import Table
from shiftledger.sources.warehouse import Transaction, Warehouse
from shiftledger.streaming.sink import build_warehouse_writer

EXPORT_INTAKE = Table(
    "export_intake",
    "file_name string, line_no bigint, log_date_time timestamp_ntz, person_id bigint, emp_code string, "
    "direction string, data_source string, facility string",
)
READER_EVENTS = Table(
    "reader_events",
    "data_source string, facility string, person_id bigint, log_date_time timestamp_ntz, direction string",
    partition="CAST(log_date_time AS DATE)",
    gather=True,
)


def export_intake(
    lines: DataFrame, warehouse: Warehouse, time_format: str | None = None
) -> DataStreamWriter:
    """Append valid export lines to `EXPORT_INTAKE` and quarantine invalid ones without rejecting the whole file."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        checked_lines = materialize(batch_df)
        txn.append(EXPORT_INTAKE, export_punches(checked_lines))
        txn.append(EXPORT_QUARANTINE, faulty_lines(checked_lines))

    return build_warehouse_writer(
        check_export_lines(lines, time_format),
        warehouse,
        "export_intake",
        process_batch,
    )


def dedup_punches(punches: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append deduplicated reader events to `READER_EVENTS`, no matter how late a duplicate arrives.

    Duplicates share a timestamp, so only the date partitions present in the batch are checked.
    """
    dedup_keys = READER_EVENTS.schema.names

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        existing_events = txn.read_alongside(READER_EVENTS, batch_df)
        txn.append(
            READER_EVENTS,
            lookup_join(batch_df.distinct(), existing_events, dedup_keys, "left_anti"),
        )

    return build_warehouse_writer(
        punches.filter(has_person_and_time()).select(*dedup_keys),
        warehouse,
        "dedup_punches",
        process_batch,
    )
