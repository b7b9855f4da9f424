"""Incremental updates to employee sessions from a stream of punches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.operators.identity import resolve_employees
from shiftledger.operators.pairing import (
    PERSON_DAY_KEY,
    build_sessions_with_hours,
    prepare_staged_day_punches,
)
from shiftledger.plans.merging import SESSIONS, merge_rows
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.scaling.joins import semi_join
from shiftledger.sources.tables import Table
from shiftledger.sources.warehouse import Transaction, Warehouse
from shiftledger.streaming.sink import build_warehouse_writer

EMPLOYEE_SESSIONS = Table(
    "employee_sessions",
    f"{SESSIONS.ddl}, employee_id bigint",
    partition="punch_date",
    gather=True,
)
PAIRED_PUNCHES = Table(
    "employee_sessions_punches",
    "id bigint, person_id bigint, punch_date date, log_date_time timestamp_ntz, direction string, "
    "data_source string, facility string",
    partition="punch_date",
    gather=True,
)


def build_employee_sessions_writer(
    punches: DataFrame,
    id_map: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
) -> DataStreamWriter:
    """Build a writer that keeps `EMPLOYEE_SESSIONS` in sync with the staged sessions of all punches so far.

    A late punch can renumber every session in its day, so each affected person-day is recomputed in full.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        existing_punches = txn.read_alongside(PAIRED_PUNCHES, batch_df)
        new_punches = txn.append(PAIRED_PUNCHES, batch_df)
        sessions = build_sessions_with_hours(
            semi_join(existing_punches, new_punches, PERSON_DAY_KEY).unionByName(
                new_punches
            ),
            policy,
        )
        merge_rows(
            txn,
            EMPLOYEE_SESSIONS,
            resolve_employees(sessions, id_map),
            PERSON_DAY_KEY,
            outdated=new_punches,
        )

    return build_warehouse_writer(
        prepare_staged_day_punches(punches, policy),
        warehouse,
        "employee_sessions",
        process_batch,
    )
