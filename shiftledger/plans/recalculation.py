"""Jobs that add holiday and leave rows to the ledger and compute its hours.

Each job first determines which month partitions it needs and reads only those. Posting jobs derive them from
their arguments. Recalculations can affect rows of any age, so they find them in one column-pruned ledger scan.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shiftledger.functions.clock import date_of
from shiftledger.functions.kinds import is_pending
from shiftledger.functions.text import is_blank
from shiftledger.operators import hours
from shiftledger.operators.holidays import (
    build_holiday_credits,
    holiday_check_in,
    get_holidays_for_year,
    find_unposted_holidays,
)
from shiftledger.operators.leave import (
    leave_bookings,
    leave_bookings_in_request_order,
    get_leave_working_days,
)
from shiftledger.operators.ledger import LEDGER_KEY, in_date_range, purge_remarked_rows
from shiftledger.plans.cleanup import LEDGER_QUARANTINE
from shiftledger.plans.job import job
from shiftledger.plans.ledger_writes import (
    append_to_ledger,
    find_months_to_rewrite,
    overwrite_ledger_months,
    assign_ids_if_enabled,
)
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.scaling.actions import run_concurrently
from shiftledger.scaling.joins import with_join_hint
from shiftledger.scaling.scratch import materialize
from shiftledger.scaling.sieve import sieve
from shiftledger.sources.tables import (
    ACCOUNTS,
    EMPLOYEES,
    HOLIDAY_LINES,
    HOLIDAY_YEARS,
    LEAVE_TYPES,
    LEAVES,
    LEDGER,
    STAFF_RESOURCES,
    Table,
    TableReader,
)
from shiftledger.sources.warehouse import Snapshot, Transaction

# Rows added by the latest leave posting. The ledger itself has no column for the leave request id.
LEAVE_POSTING = Table(
    "leave_posting",
    "leave_id bigint, employee_id bigint, check_in timestamp_ntz, check_out timestamp_ntz, "
    "worked_hours double, remarks string, description string, facility string",
)

# Takes ledger rows and their month partition labels, and returns the rows with hours computed.
ComputeHoursFn = Callable[[DataFrame, list[str]], DataFrame]


@job
def post_holidays(
    tables: Transaction,
    as_of: date,
    account_pattern: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append this year's missing holiday credits to the ledger. Return the appended rows."""
    credits = load_holiday_credits(tables, as_of, account_pattern, policy)
    return append_to_ledger(
        tables,
        find_unposted_holidays(
            _read_holiday_months(tables, as_of, policy), credits, policy
        ),
    ).drop("id")


@job
def post_leave(
    tables: Transaction,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
    in_request_order: bool = False,
) -> DataFrame:
    """Append this year's missing leave days to the ledger. Return the appended rows with their request ids.

    With `in_request_order`, half-day placement accounts for leave booked by earlier requests.
    """
    ledger = _read_leave_months(tables, as_of)
    leave_days = get_leave_working_days(
        tables.read(LEAVES), tables.read(LEAVE_TYPES), ledger, as_of, policy
    )
    build_bookings = (
        leave_bookings_in_request_order if in_request_order else leave_bookings
    )
    bookings = tables.replace(LEAVE_POSTING, build_bookings(leave_days, ledger, policy))
    append_to_ledger(tables, bookings)
    return bookings


@job
def fill_pending_hours(tables: Transaction, day_by_day: bool = False) -> None:
    """Fill missing hours and flag invalid days, rewriting only the months that have pending rows."""
    months = LEDGER.partitions_of(tables.read(LEDGER).filter(is_pending()))
    fill_hours = (
        hours.fill_pending_hours_day_by_day if day_by_day else hours.fill_pending_hours
    )
    overwrite_ledger_months(tables, fill_hours(tables.read(LEDGER, months)), months)


@job
def recompute_range_hours(
    tables: Transaction, start: date | None, end: date | None
) -> None:
    """Recompute hours for every row in an inclusive date range, rewriting only the affected months."""
    _validate_date_range(start, end)
    months, compute_hours = _plan_range_recalculation(tables, start, end, lit(False))
    overwrite_ledger_months(
        tables, compute_hours(tables.read(LEDGER, months), months), months
    )


@job
def recalculate_pending(
    tables: Transaction,
    as_of: date,
    account_pattern: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Rebuild the year's holiday and leave rows, then fill missing hours and flag invalid days."""

    # Credits are never pending, so planning can run concurrently with rebuilding them.
    def plan_recalculation() -> tuple[list[str], ComputeHoursFn]:
        months = find_months_to_rewrite(
            tables, tables.read(LEDGER).filter(is_pending() | ~is_blank("remarks"))
        )
        retained_rows = purge_remarked_rows(tables.read(LEDGER, months)).kept
        skewed_days = hours.find_skewed_days(retained_rows)
        pending_keys = hours.get_pending_keys(retained_rows)
        pending_outs = hours.get_pending_outs_by_date(pending_keys, skewed_days)
        split_by_pending_day = sieve(pending_keys, ["employee_id", date_of("check_in")])

        def compute_hours(ledger: DataFrame, _: list[str]) -> DataFrame:
            """Fill pending hours. Days with no pending rows need no hours or flags, so they can skip the shuffle."""
            candidate_rows, unaffected_rows = split_by_pending_day(ledger)
            return hours.fill_hours_up_to(
                candidate_rows, pending_outs, skewed_days
            ).unionByName(unaffected_rows)

        return months, compute_hours

    _recalculate(
        tables,
        lambda: rebuild_credits(tables, as_of, account_pattern, policy),
        plan_recalculation,
    )


@job
def recalculate_range(
    tables: Transaction,
    start: date | None,
    end: date | None,
    as_of: date,
    account_pattern: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Rebuild the year's holiday and leave rows, then recompute every row in an inclusive date range."""
    _validate_date_range(start, end)
    _recalculate(
        tables,
        lambda: rebuild_credits(tables, as_of, account_pattern, policy),
        lambda: _plan_range_recalculation(tables, start, end, ~is_blank("remarks")),
    )


def load_holiday_credits(
    tables: TableReader,
    as_of: date,
    account_pattern: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run `build_holiday_credits` on the stored tables."""
    inputs = (
        tables.read(table)
        for table in (
            EMPLOYEES,
            STAFF_RESOURCES,
            HOLIDAY_LINES,
            HOLIDAY_YEARS,
            ACCOUNTS,
        )
    )
    return build_holiday_credits(*inputs, account_pattern, as_of, policy)


def rebuild_credits(
    tables: Snapshot, as_of: date, account_pattern: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build this year's holiday rows and then its leave rows, ignoring existing ledger rows that have remarks.

    Order matters: leave booking skips the newly added holidays and uses the hours from before recalculation.
    """
    retained_rows = purge_remarked_rows(
        _read_holiday_months(tables, as_of, policy)
    ).kept
    credits = load_holiday_credits(tables, as_of, account_pattern, policy)
    holidays = LEDGER.conform(
        materialize(find_unposted_holidays(retained_rows, credits, policy))
    )

    ledger = purge_remarked_rows(_read_leave_months(tables, as_of)).kept.unionByName(
        holidays
    )
    leave_days = get_leave_working_days(
        tables.read(LEAVES), tables.read(LEAVE_TYPES), holidays, as_of, policy
    )
    return holidays.unionByName(
        LEDGER.conform(materialize(leave_bookings(leave_days, ledger, policy)))
    )


def _read_holiday_months(tables: Snapshot, as_of: date, policy: Policy) -> DataFrame:
    """Read the ledger partitions for the months that contain the year's holidays."""
    holidays = get_holidays_for_year(
        tables.read(HOLIDAY_LINES), tables.read(HOLIDAY_YEARS), as_of
    )
    return tables.read_alongside(
        LEDGER, holidays.select(holiday_check_in(policy).alias("check_in"))
    )


def _read_leave_months(tables: Snapshot, as_of: date) -> DataFrame:
    """Read the ledger months that the year's leave can overlap. In UTC, it can start in the previous December."""
    return tables.read_pruned(
        LEDGER, lambda month: month >= str(date(as_of.year - 1, 12, 1))
    )


def _plan_range_recalculation(
    tables: Transaction, start: date, end: date, extra_change_condition: Column
) -> tuple[list[str], ComputeHoursFn]:
    """In one scan, find the months to rewrite and the rows from other months that check out within the range."""
    starts_in_range = in_date_range("check_in", start, end)
    classified_rows = tables.read(LEDGER).select(
        "id",
        *LEDGER_KEY,
        (starts_in_range | extra_change_condition).alias("changes"),
        (~starts_in_range & in_date_range("check_out", start, end)).alias("strays"),
    )
    relevant_rows = materialize(classified_rows.filter("changes OR strays"))
    months_to_rewrite, skewed_days = run_concurrently(
        tables.spark,
        lambda: find_months_to_rewrite(tables, relevant_rows.filter("changes")),
        lambda: hours.find_skewed_days(relevant_rows),
    )

    def compute_hours(ledger: DataFrame, months: list[str]) -> DataFrame:
        boundary_rows = LEDGER.conform(
            relevant_rows.filter("strays").filter(~LEDGER.in_partitions(months))
        )
        return hours.recompute_range_hours(
            ledger.unionByName(boundary_rows), start, end, skewed_days
        )

    return months_to_rewrite, compute_hours


def _recalculate(
    tables: Transaction,
    build_credits: Callable[[], DataFrame],
    plan_recalculation: Callable[[], tuple[list[str], ComputeHoursFn]],
) -> None:
    """Replace rows that have remarks with rebuilt credits and compute hours, in the planned and credited months.

    Flagged sessions and earlier years' credits are not rebuilt; they are moved to quarantine.
    """
    credits, (months, compute_hours) = run_concurrently(
        tables.spark, build_credits, plan_recalculation
    )
    credits = assign_ids_if_enabled(tables, credits)
    months = sorted({*months, *LEDGER.partitions_of(credits)})
    retained_rows, removed_rows = purge_remarked_rows(tables.read(LEDGER, months))
    join_keys = [*LEDGER_KEY, "facility"]
    run_concurrently(
        tables.spark,
        lambda: overwrite_ledger_months(
            tables, compute_hours(retained_rows.unionByName(credits), months), months
        ),
        lambda: tables.append(
            LEDGER_QUARANTINE,
            removed_rows.join(with_join_hint(credits), join_keys, "left_anti"),
        ),
    )


def _validate_date_range(start: date | None, end: date | None) -> None:
    if start is None or end is None:
        raise ValueError("a date range needs both its bounds")
    if start > end:
        raise ValueError(f"the date range starts on {start}, after its end on {end}")
