"""Merges into partitioned tables, and incremental updates of the sessions table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftledger.operators.pairing import (
    PERSON_DAY_KEY,
    build_sessions_with_hours,
    prepare_staged_day_punches,
    build_staged_sessions,
)
from shiftledger.operators.revision import session_changes
from shiftledger.plans.job import job
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.scaling.joins import semi_join, anti_join
from shiftledger.scaling.scratch import materialize
from shiftledger.sources.tables import Table
from shiftledger.sources.warehouse import Transaction

SESSIONS = Table(
    "sessions",
    "punch_id bigint, person_id bigint, punch_date date, check_in timestamp_ntz, check_out timestamp_ntz, "
    "worked_hours double, facility string",
    partition="punch_date",
    gather=True,
)
# Change feed from the latest merge, for downstream systems that replicate the sessions.
SESSION_CHANGES = Table("session_changes", f"change_type string, {SESSIONS.ddl}")


def merge_rows(
    tables: Transaction,
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    outdated: DataFrame | None = None,
) -> None:
    """Upsert by deleting stored rows whose keys appear in `outdated` (default: `rows`) and inserting `rows`.

    Only the partitions present in `outdated` are rewritten, so `rows` must belong to those partitions.
    """
    if not tables.has_files(table):
        tables.append(table, rows)
        return
    outdated = rows if outdated is None else outdated
    partitions = table.partitions_of(outdated)
    retained_rows = anti_join(tables.read(table, partitions), outdated, keys)
    tables.replace(table, retained_rows.unionByName(table.conform(rows)), partitions)


@job
def store_sessions(
    tables: Transaction, punches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> None:
    """Build the sessions table from scratch."""
    tables.replace(SESSIONS, build_staged_sessions(punches, policy))


@job
def merge_new_punches(
    tables: Transaction,
    punches: DataFrame,
    arrived: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update the sessions table for `arrived`, the new subset of `punches`. Return the changes.

    Pairing is scoped to a person-day, so only the person-days with new punches are recomputed.
    The result is diffed against the stored sessions, so replaying a batch is idempotent.
    """
    affected_days = materialize(
        prepare_staged_day_punches(arrived, policy).select(*PERSON_DAY_KEY).distinct()
    )
    partitions = SESSIONS.partitions_of(affected_days)
    stored_sessions = semi_join(
        tables.read(SESSIONS, partitions), affected_days, PERSON_DAY_KEY
    )
    partition_punches = prepare_staged_day_punches(punches, policy).filter(
        SESSIONS.in_partitions(partitions)
    )
    rebuilt_sessions = build_sessions_with_hours(
        materialize(semi_join(partition_punches, affected_days, PERSON_DAY_KEY)), policy
    )

    changes = tables.replace(
        SESSION_CHANGES, session_changes(stored_sessions, rebuilt_sessions)
    )
    merge_rows(
        tables,
        SESSIONS,
        changes.filter(col("change_type") != "delete"),
        ["punch_id"],
        outdated=changes,
    )
    return changes
