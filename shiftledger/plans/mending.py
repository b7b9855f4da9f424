"""Jobs that repair the ledger. Each rewrites only the affected month partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftledger.operators import mending
from shiftledger.operators.holidays import collect_distinct_dates
from shiftledger.operators.identity import get_identity_links, resolve_employees
from shiftledger.operators.ledger import (
    EMPLOYEE_DAY_KEY,
    on_dates,
    drop_conflicting_rows,
)
from shiftledger.plans.cleanup import LEDGER_QUARANTINE
from shiftledger.plans.job import job
from shiftledger.plans.ledger_writes import (
    append_to_ledger,
    find_months_to_rewrite,
    overwrite_ledger_months,
)
from shiftledger.plans.loads import read_potential_conflicts
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.reports.punch_audits import overnight_stays
from shiftledger.reports.repairs import suggest_invalid_day_repairs
from shiftledger.scaling.joins import with_join_hint, anti_join
from shiftledger.scaling.scratch import materialize
from shiftledger.sources.tables import ID_MAP, LEDGER, PUNCHES, Table
from shiftledger.sources.warehouse import Transaction

# Audit log of rows updated or deleted by repairs: the original values and the action applied.
REPAIRED_ROWS = Table("repaired_rows", f"{LEDGER.ddl}, repair_action string")
# Rows whose check-out came from a next-day punch, with that punch's id.
CLOSED_NIGHTS = Table("closed_nights", f"{LEDGER.ddl}, out_id bigint")


@job
def repair_invalid_days(tables: Transaction, repairs: DataFrame) -> DataFrame:
    """Apply the accepted rows of a `ledger_repairs` table, and unflag affected days that become valid.

    If a row has multiple repairs, only the latest is used. A retime that would cause a key conflict is
    skipped without blocking the other repairs. Returns the original versions of the edited rows.
    """
    rows_to_repair = tables.read(LEDGER).join(
        with_join_hint(mending.get_latest_accepted_repairs(repairs)), "id"
    )
    original_rows, updated_rows = _resolve_repairs(
        tables, rows_to_repair, mending.retimed
    )
    _apply_ledger_edits(
        tables,
        original_rows,
        updated_rows,
        mending.get_employee_days(LEDGER.conform(original_rows).union(updated_rows)),
    )
    return original_rows


@job
def apply_suggested_repairs(
    tables: Transaction,
    suggestions: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Retime, reopen and delete rows based on the punches, and unflag invalid days that become valid.

    Applies all edits from `suggest_invalid_day_repairs` by default; pass `suggestions` to apply a subset.
    Edits that would cause a key conflict are skipped. Returns the original versions of the edited rows.
    """
    if suggestions is None:
        suggestions = suggest_invalid_day_repairs(
            *map(tables.read, (LEDGER, PUNCHES, ID_MAP)), policy
        )
    suggestions = materialize(suggestions)
    rows_to_repair = tables.read_alongside(LEDGER, suggestions).join(
        mending.get_suggested_repairs(suggestions), "id"
    )
    original_rows, updated_rows = _resolve_repairs(
        tables, rows_to_repair, mending.as_suggested
    )
    _apply_ledger_edits(
        tables,
        original_rows,
        updated_rows,
        suggestions.select(EMPLOYEE_DAY_KEY).distinct(),
    )
    return original_rows


@job
def restore_quarantined_sessions(tables: Transaction) -> DataFrame:
    """Move flagged sessions from quarantine back into the ledger unchanged, so that they can be repaired.

    Closed sessions with a conflicting key stay in quarantine, as do all other rows. Returns the restored rows.
    """
    sessions = materialize(mending.get_flagged_sessions(tables.read(LEDGER_QUARANTINE)))
    restored = materialize(
        drop_conflicting_rows(
            read_potential_conflicts(tables, sessions), sessions, "id"
        )
    )
    months = LEDGER.partitions_of(restored)
    tables.replace(
        LEDGER_QUARANTINE,
        tables.read(LEDGER_QUARANTINE, months).exceptAll(restored),
        months,
    )
    return append_to_ledger(tables, restored)


@job
def close_overnight_sessions(
    tables: Transaction, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Close open night-shift rows with the next day's exit punch and compute their hours. Return the closed rows."""
    stays = resolve_employees(
        overnight_stays(tables.read(PUNCHES), policy=policy),
        get_identity_links(tables.read(ID_MAP)),
    )
    stays = materialize(mending.deduplicate_stays(stays))
    updated_rows = materialize(
        mending.close_overnight_rows(read_potential_conflicts(tables, stays), stays)
    )
    closed_rows = tables.append(
        CLOSED_NIGHTS, updated_rows.filter(col("out_id").isNotNull())
    )
    months = LEDGER.partitions_of(closed_rows)
    unmatched_rows = anti_join(tables.read(LEDGER, months), stays, mending.CHECK_IN_KEY)
    overwrite_ledger_months(
        tables, unmatched_rows.unionByName(updated_rows.drop("out_id")), months
    )
    return closed_rows


def _resolve_repairs(
    tables: Transaction,
    rows_to_repair: DataFrame,
    propose_updates: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Resolve each row's `repair`, log the changed rows to `REPAIRED_ROWS` and return their old and new versions."""
    rows_to_repair = materialize(
        rows_to_repair.withColumn("repair_action", col("repair.action"))
    )
    removed_rows = rows_to_repair.filter(col("repair_action") == mending.REMOVE)
    proposed_rows = propose_updates(rows_to_repair)
    potential_conflicts = anti_join(
        read_potential_conflicts(tables, proposed_rows), removed_rows, ["id"]
    )
    updated_rows = materialize(
        LEDGER.conform(
            mending.drop_conflicting_retimes(proposed_rows, potential_conflicts)
        )
    )
    return (
        tables.append(
            REPAIRED_ROWS,
            removed_rows.unionByName(
                rows_to_repair.join(updated_rows, "id", "left_semi")
            ),
        ),
        updated_rows,
    )


def _apply_ledger_edits(
    tables: Transaction,
    original_rows: DataFrame,
    updated_rows: DataFrame,
    employee_days: DataFrame,
) -> None:
    """Replace `original_rows` with `updated_rows`, and unflag any of `employee_days` that are now valid."""

    def apply_edits(ledger: DataFrame) -> DataFrame:
        return ledger.join(original_rows, "id", "left_anti").unionByName(updated_rows)

    employee_days = materialize(employee_days)
    dates = collect_distinct_dates(employee_days.select("work_date"))
    edited_months = find_months_to_rewrite(
        tables, LEDGER.conform(original_rows).union(updated_rows)
    )
    months = sorted({*edited_months, *(str(day.replace(day=1)) for day in dates)})
    rows_on_dates = tables.read(LEDGER).filter(
        on_dates("check_in", dates) | on_dates("check_out", dates)
    )
    events = materialize(
        mending.get_events_for_days(apply_edits(rows_on_dates), employee_days)
    )
    overwrite_ledger_months(
        tables,
        mending.clear_invalid_flags(
            apply_edits(tables.read(LEDGER, months)), employee_days, events
        ),
        months,
    )
