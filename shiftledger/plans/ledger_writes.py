"""Ledger write helpers that track changed month partitions and prevent id reuse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from shiftledger.operators.ledger import number_new_rows
from shiftledger.sources.tables import LEDGER
from shiftledger.sources.warehouse import Snapshot, Transaction

_HIGHEST_ID_MARK = "highest_ledger_id"
_IDS_AT_INSERT_MARK = "ledger_ids_at_insert"
_CHANGED_MONTHS_MARK = "unpublished_ledger_months"


def append_to_ledger(tables: Transaction, rows: DataFrame) -> DataFrame:
    """Append rows to the ledger, assigning ids if enabled, and return them as stored."""
    previous_folders = tables.folders(LEDGER)
    appended = tables.append(LEDGER, assign_ids_if_enabled(tables, rows))
    _record_changed_months(
        tables,
        [
            month
            for month, folders in tables.folders(LEDGER).items()
            if folders != previous_folders.get(month)
        ],
    )
    return appended


def overwrite_ledger_months(
    tables: Transaction, rows: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Overwrite the given month partitions with the rows that belong to them, and return the stored rows."""
    _record_changed_months(tables, months)
    return tables.replace(LEDGER, rows, months)


def find_months_to_rewrite(
    tables: Transaction, rows: DataFrame, change_condition: Column | None = None
) -> list[str]:
    """Return the months of the rows to update or delete: all `rows`, or those matching `change_condition`.

    The same pass records the highest id in `rows`, so that the id of a deleted row is never reused.
    """
    month_stats = rows.groupBy(LEDGER.label().alias("month")).agg(
        F.max("id").alias("id"),
        bool_or(lit(True) if change_condition is None else change_condition).alias(
            "changes"
        ),
    )
    collected_stats = month_stats.withColumn(
        "month", col("month").cast("string")
    ).collect()
    for row in collected_stats:
        _update_highest_id(tables, row.id)
    return sorted(row.month for row in collected_stats if row.changes)


def pop_changed_months(tables: Transaction) -> list[str]:
    """Return and clear the list of months changed since the last call."""
    return tables.marks.pop(_CHANGED_MONTHS_MARK, [])


def get_highest_id(tables: Snapshot) -> int:
    """Return the high-water mark of ids seen or assigned by jobs, which is at least 0."""
    return tables.marks.get(_HIGHEST_ID_MARK, 0)


def assign_missing_ids(tables: Transaction, rows: DataFrame) -> DataFrame:
    """Assign the next available ids to ledger rows that have none."""
    rows = number_new_rows(LEDGER.conform(rows), get_highest_id(tables))
    _update_highest_id(tables, rows.agg(F.max("id")).first()[0])
    return rows


def enable_ids_at_insert(tables: Transaction) -> None:
    """Make all later jobs assign ids on insert. The highest id in the entire ledger must already be recorded."""
    tables.marks[_IDS_AT_INSERT_MARK] = True


def assign_ids_if_enabled(tables: Transaction, rows: DataFrame) -> DataFrame:
    """Apply `assign_missing_ids` if the warehouse assigns ids on insert; otherwise return the rows unchanged."""
    return (
        assign_missing_ids(tables, rows)
        if tables.marks.get(_IDS_AT_INSERT_MARK)
        else rows
    )


def _record_changed_months(tables: Transaction, months: Sequence[str]) -> None:
    if months:
        tables.marks[_CHANGED_MONTHS_MARK] = sorted(
            {*tables.marks.get(_CHANGED_MONTHS_MARK, []), *months}
        )


def _update_highest_id(tables: Transaction, row_id: int | None) -> None:
    if row_id is not None and row_id > get_highest_id(tables):
        tables.marks[_HIGHEST_ID_MARK] = row_id
