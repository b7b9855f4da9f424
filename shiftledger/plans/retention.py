"""Data retention: erase the badge reader records of former employees."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftledger.operators.retention import (
    BADGE_KEY,
    ERASED,
    find_departed_badges,
    with_directory_badge,
)
from shiftledger.plans.job import job
from shiftledger.scaling.actions import run_concurrently
from shiftledger.scaling.joins import semi_join, anti_join
from shiftledger.sources.tables import DEVICE_USERS, EMPLOYEES, ID_MAP, STAGING, Table
from shiftledger.sources.warehouse import Transaction

# Per-badge outcomes of the latest erasure run.
ERASURE_REPORT = Table(
    "erasure_report",
    "person_id bigint, data_source string, outcome string, punch_rows bigint, map_rows bigint, directory_rows bigint",
)


@job
def erase_departed_badges(tables: Transaction, cutoff: datetime) -> DataFrame:
    """Delete the punches, mappings and directory entries for former employees' badges. Return a per-badge report.

    Badges that are shared, or were used at or after `cutoff`, are retained. The ledger is not modified.
    The records remain in earlier table versions until their `unused_folders` are deleted.
    """
    inputs = map(tables.read, (EMPLOYEES, ID_MAP, STAGING, DEVICE_USERS))
    report = tables.replace(ERASURE_REPORT, find_departed_badges(*inputs, cutoff))
    badges_to_erase = report.filter(col("outcome") == ERASED)

    def erase_from_table(table: Table) -> None:
        partitions = table.partitions_of(
            semi_join(tables.read(table), badges_to_erase, BADGE_KEY)
        )
        tables.replace(
            table,
            anti_join(tables.read(table, partitions), badges_to_erase, BADGE_KEY),
            partitions,
        )

    def erase_directory_entries() -> None:
        if not badges_to_erase.filter("directory_rows > 0").isEmpty():
            tables.replace(
                DEVICE_USERS,
                anti_join(
                    with_directory_badge(tables.read(DEVICE_USERS)),
                    badges_to_erase,
                    BADGE_KEY,
                ),
            )

    run_concurrently(
        tables.spark,
        partial(erase_from_table, STAGING),
        partial(erase_from_table, ID_MAP),
        erase_directory_entries,
    )
    return report
