"""Streaming load of export lines into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.functions.clock import date_of
from shiftledger.operators.exports import (
    check_export_lines,
    faulty_lines,
    stage_punches,
    validate_exports,
)
from shiftledger.operators.holidays import collect_distinct_dates
from shiftledger.operators.identity import map_ids_from_punches, resolve_employees
from shiftledger.operators.ledger import (
    LEDGER_KEY,
    delete_matching_rows,
    drop_conflicting_rows,
)
from shiftledger.operators.pairing import PERSON_DAY_KEY, build_file_sessions
from shiftledger.plans.ledger_writes import append_to_ledger, overwrite_ledger_months
from shiftledger.plans.loads import (
    EXPORT_QUARANTINE,
    read_potential_conflicts,
    read_staged_punches,
)
from shiftledger.plans.merging import merge_rows
from shiftledger.policy import DEFAULT_POLICY, FILE_SOURCE, Policy
from shiftledger.scaling.actions import run_concurrently
from shiftledger.scaling.joins import semi_join, anti_join
from shiftledger.scaling.scratch import materialize
from shiftledger.sources.tables import EMPLOYEES, ID_MAP, LEDGER, STAGING, Table
from shiftledger.sources.warehouse import Transaction, Warehouse
from shiftledger.streaming.sink import build_warehouse_writer

# All sessions derived from the stream. `posted` is true if written to the ledger, false if dropped as a duplicate.
# `punch_id` identifies the opening punch by file and line, which also sets the deduplication priority.
STREAMED_SESSIONS = Table(
    "streamed_sessions",
    "person_id bigint, punch_date date, punch_id struct<file_name: string, line_no: bigint, id: bigint>, "
    "employee_id bigint, check_in timestamp_ntz, check_out timestamp_ntz, facility string, posted boolean",
    partition="punch_date",
    gather=True,
)
_EMPLOYEE_DATE_KEYS = ["employee_id", "punch_date"]
_LAST_ID_MARK = "streamed_punch_id"
_FILE_SOURCE_PARTITIONS = [FILE_SOURCE.name]


def exports_to_ledger(
    lines: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    time_format: str | None = None,
) -> DataStreamWriter:
    """Incrementally update the ledger to match a single file load of all valid lines so far. Quarantine invalid lines.

    The first batch with a valid line overwrites the file source's staged punches and identity mappings; later
    batches append. Each batch recomputes sessions only for its own person-days and those of newly mapped persons.
    Sessions that the punches no longer produce are retracted. The result is independent of arrival order.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        checked_lines = materialize(batch_df)
        txn.append(EXPORT_QUARANTINE, faulty_lines(checked_lines))
        if not checked_lines.filter(col("verdict") == "punch").isEmpty():
            affected_punches = _with_punch_date(
                _update_staging_and_id_map(txn, checked_lines)
            )
            _reload_days(
                txn,
                materialize(affected_punches.select(PERSON_DAY_KEY).distinct()),
                policy,
            )

    return build_warehouse_writer(
        check_export_lines(lines, time_format),
        warehouse,
        "exports_to_ledger",
        process_batch,
    )


def _update_staging_and_id_map(txn: Transaction, checked_lines: DataFrame) -> DataFrame:
    """Update staging and the identity map, and return the punches whose sessions may have changed."""
    is_initial_load = _LAST_ID_MARK not in txn.marks
    last_id = (
        _get_max_id(txn.read(STAGING)) if is_initial_load else txn.marks[_LAST_ID_MARK]
    )
    punches = stage_punches(
        checked_lines,
        validate_exports(checked_lines).withColumn("accepted", lit(True)),
        last_id,
    )
    punches = (
        txn.replace(STAGING, punches, _FILE_SOURCE_PARTITIONS)
        if is_initial_load
        else txn.append(STAGING, punches)
    )
    txn.marks[_LAST_ID_MARK] = _get_max_id(punches)
    if is_initial_load:
        txn.replace(
            ID_MAP,
            map_ids_from_punches(txn.read(STAGING), txn.read(EMPLOYEES)),
            _FILE_SOURCE_PARTITIONS,
        )
        return punches

    mappings = map_ids_from_punches(punches, txn.read(EMPLOYEES))
    new_mappings = txn.append(
        ID_MAP,
        anti_join(
            mappings, txn.read(ID_MAP, _FILE_SOURCE_PARTITIONS), mappings.columns
        ),
    )
    return punches.unionByName(
        semi_join(
            txn.read(STAGING, _FILE_SOURCE_PARTITIONS), new_mappings, ["person_id"]
        )
    )


def _reload_days(txn: Transaction, person_days: DataFrame, policy: Policy) -> None:
    """Recompute the streamed sessions for the given person-days from staging and update the ledger."""
    dates = collect_distinct_dates(person_days.select("punch_date"))
    punches = semi_join(
        _with_punch_date(read_staged_punches(txn, dates)), person_days, PERSON_DAY_KEY
    ).drop("punch_date")
    # Order by file name and line number regardless of arrival order. Punches with no source file sort first.
    punches = punches.withColumn("id", struct("file_name", "line_no", "id"))
    sessions = resolve_employees(
        build_file_sessions(punches, policy),
        txn.read(ID_MAP).dropna(subset="employee_id"),
    )
    sessions = materialize(STREAMED_SESSIONS.conform(sessions))

    # Removing a session can free its ledger key for a duplicate from another badge of the same employee.
    stored_sessions = txn.read(STREAMED_SESSIONS, [str(day) for day in dates])
    affected_keys = materialize(
        semi_join(stored_sessions, person_days, PERSON_DAY_KEY)
        .union(sessions)
        .select(_EMPLOYEE_DATE_KEYS)
        .distinct()
    )
    old_sessions = semi_join(stored_sessions, affected_keys, _EMPLOYEE_DATE_KEYS)
    candidates = (
        anti_join(old_sessions, person_days, PERSON_DAY_KEY)
        .union(sessions)
        .drop("posted")
    )
    other_ledger_rows = delete_matching_rows(
        semi_join(read_potential_conflicts(txn, candidates), candidates, LEDGER_KEY),
        old_sessions.filter("posted"),
    )
    posted = materialize(
        drop_conflicting_rows(other_ledger_rows, candidates, "punch_id")
    )
    new_sessions = posted.withColumn("posted", lit(True)).union(
        candidates.exceptAll(posted).withColumn("posted", lit(False))
    )

    run_concurrently(
        txn.spark,
        lambda: merge_rows(
            txn,
            STREAMED_SESSIONS,
            new_sessions,
            _EMPLOYEE_DATE_KEYS,
            outdated=affected_keys,
        ),
        lambda: _apply_ledger_diff(
            txn, LEDGER.conform(old_sessions.filter("posted")), LEDGER.conform(posted)
        ),
    )


def _apply_ledger_diff(
    txn: Transaction, old_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Apply the diff between old and new rows to the ledger. Only month partitions with deletes are rewritten."""
    rows_to_delete = materialize(old_rows.exceptAll(new_rows))
    if months := LEDGER.partitions_of(rows_to_delete):
        overwrite_ledger_months(
            txn, delete_matching_rows(txn.read(LEDGER, months), rows_to_delete), months
        )
    append_to_ledger(txn, new_rows.exceptAll(old_rows))


def _with_punch_date(punches: DataFrame) -> DataFrame:
    return punches.withColumn("punch_date", date_of("log_date_time"))


def _get_max_id(punches: DataFrame) -> int:
    return punches.agg(F.max("id")).first()[0] or 0
