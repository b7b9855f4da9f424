"""Command-line interface with one subcommand per job. The exit code is 1 if a job fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from shiftledger.plans import (
    auditing,
    cleanup,
    loads,
    mending,
    publishing,
    recalculation,
    retention,
)
from shiftledger.plans.job import FAILED, SUCCEEDED, JobStatus
from shiftledger.plans.nightly import nightly_attendance_run
from shiftledger.policy import DATABASE_SOURCE, DEFAULT_POLICY, FILE_SOURCE, Policy
from shiftledger.session import build_session
from shiftledger.sources.database import Database
from shiftledger.sources.tables import (
    INPUT_TABLES,
    LEDGER_REPAIRS,
    STAGING,
    TableFolder,
)
from shiftledger.sources.warehouse import Warehouse

Command = Callable[..., JobStatus | list[JobStatus]]

_TABLES = {
    table.name: table
    for table in (
        *INPUT_TABLES,
        STAGING,
        loads.UPLOAD_REPORT,
        loads.EXPORT_QUARANTINE,
        recalculation.LEAVE_POSTING,
        cleanup.LEDGER_QUARANTINE,
        cleanup.REMOVED_OPEN_ROWS,
        mending.REPAIRED_ROWS,
        mending.CLOSED_NIGHTS,
        auditing.RUN_FINDINGS,
        retention.ERASURE_REPORT,
        publishing.ATTENDANCE_REPORT,
        publishing.LEDGER_CHANGES,
        publishing.PAYROLL_TIMESHEETS,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and print each job's status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    command = args.pop("command")
    warehouse_root = args.pop("warehouse")
    if "upload" in args:
        args["upload"] = dict(args["upload"])

    result = command(Warehouse(build_session(), warehouse_root), **args)
    statuses = result if isinstance(result, list) else [result]
    for status in statuses:
        print(status)
    return int(any(status.state == FAILED for status in statuses))


def _attach_input_tables(warehouse: Warehouse, data_dir: str) -> JobStatus:
    """Register a folder's NAME.parquet files as input tables, without copying them."""
    warehouse.attach_folder(data_dir)
    return JobStatus("attach", SUCCEEDED)


def _fetch_to_staging(
    warehouse: Warehouse, origin: str, run_id: str | None
) -> JobStatus:
    """Copy the database system's punches and user directory into staging."""
    reader_cls = Database if origin.startswith("jdbc:") else TableFolder
    return loads.fetch_staged_punches(
        warehouse, reader_cls(warehouse.spark, origin), run_id=run_id
    )


def _publish_report(
    warehouse: Warehouse, file_site: str, database_site: str
) -> JobStatus:
    """Write the daily attendance report as a table."""
    return publishing.publish_attendance_report(
        warehouse, {FILE_SOURCE: file_site, DATABASE_SOURCE: database_site}
    )


def _apply_repairs(warehouse: Warehouse, run_id: str | None) -> JobStatus:
    """Apply the accepted edits of the ledger_repairs table."""
    return mending.repair_invalid_days(
        warehouse, warehouse.read(LEDGER_REPAIRS), run_id=run_id
    )


def _compact_table(warehouse: Warehouse, table: str) -> JobStatus:
    """Compact a table into one folder per partition, so that jobs can prune partitions."""
    return cleanup.compact_table(warehouse, _TABLES[table])


def _show_table(
    warehouse: Warehouse, table: str, where: str, rows: int
) -> list[JobStatus]:
    """Print rows from a table, such as the rejected files in upload_report."""
    warehouse.read(_TABLES[table]).filter(where).show(rows, truncate=False)
    return []


def _list_partition_dirs(warehouse: Warehouse, table: str) -> list[JobStatus]:
    """Print the current folders of each partition, such as each month of the ledger."""
    for partition, folders in sorted(
        warehouse.snapshot().folders(_TABLES[table]).items()
    ):
        print(partition, *folders, sep="\t")
    return []


# Options are passed as keyword arguments, so each dest must match the job's parameter name.
_OPTIONS = {
    "table": {"choices": _TABLES, "metavar": "table", "help": ", ".join(_TABLES)},
    "--where": {"default": "true", "help": "SQL condition on the rows"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--data-dir": {
        "required": True,
        "help": "folder that holds the tables as NAME.parquet",
    },
    "--origin": {
        "required": True,
        "help": "a JDBC URL, or a folder that holds the tables as NAME.parquet",
    },
    "--upload": {
        "required": True,
        "action": "append",
        "nargs": 2,
        "metavar": ("PATH", "FACILITY"),
        "help": "CSV export file, folder or pattern, and the facility it is from; may be repeated",
    },
    "--time-format": {
        "help": "Spark pattern of the exports' times, if not yyyy-MM-dd HH:mm:ss"
    },
    "--facility": {
        "required": True,
        "help": "facility whose latest month is purged and loaded afresh",
    },
    "--year-aware": {
        "action": "store_true",
        "help": "purge the latest year and month, not the highest month number",
    },
    "--isolate-sources": {
        "action": "store_true",
        "help": "ignore the other system's punches and map rows",
    },
    "--null-safe": {
        "action": "store_true",
        "help": "do not repeat an open session that the ledger holds",
    },
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "date whose year is posted",
    },
    "--account-pattern": {
        "required": True,
        "help": "LIKE pattern; holidays are posted only if an account matches",
    },
    "--start": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first date of the range",
    },
    "--end": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last date of the range",
    },
    "--in-request-order": {
        "action": "store_true",
        "help": "let each request see what earlier ones booked",
    },
    "--day-by-day": {
        "action": "store_true",
        "help": "let each date see the hours written for earlier ones",
    },
    "--with-ids": {
        "action": "store_true",
        "help": "from now on, store added rows with their ids",
    },
    "--audit": {
        "action": "store_true",
        "help": "as --with-ids, and record the ledger's findings in run_findings",
    },
    "--at-insert": {
        "action": "store_true",
        "help": "have all later jobs number the rows that they add",
    },
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "spare badges used from this local time on",
    },
    "--folder": {"required": True, "help": "folder for the CSV files"},
    "--months": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "a date in each month to export; default all",
    },
    "--file-site": {
        "required": True,
        "help": "site label of the system that uploads files",
    },
    "--database-site": {
        "required": True,
        "help": "site label of the system that is fetched",
    },
    "--zone": {
        "dest": "policy",
        "metavar": "ZONE",
        "type": Policy,
        "default": DEFAULT_POLICY,
        "help": f"the readers' local time, as an offset or a region (default {DEFAULT_POLICY.zone})",
    },
    "--run-id": {"help": "skip what has already succeeded under this id"},
}

_COMMANDS: dict[str, tuple[Command, str]] = {
    "attach": (_attach_input_tables, "--data-dir"),
    "fetch": (_fetch_to_staging, "--origin --run-id"),
    "stage-files": (loads.stage_file_punches, "--upload --time-format --run-id"),
    "quarantine-lines": (loads.quarantine_export_lines, "--upload --time-format"),
    "refresh-id-map": (loads.refresh_id_map, ""),
    "load-files": (
        loads.load_file_punches,
        "--upload --time-format --isolate-sources --null-safe --zone --run-id",
    ),
    "load-staged": (
        loads.load_staged_punches,
        "--facility --year-aware --isolate-sources --null-safe --zone --run-id",
    ),
    "reload-staged": (loads.reload_staged_punches_safely, "--facility --zone"),
    "post-holidays": (recalculation.post_holidays, "--as-of --account-pattern --zone"),
    "post-leave": (
        recalculation.post_leave,
        "--as-of --in-request-order --zone --run-id",
    ),
    "fill-hours": (recalculation.fill_pending_hours, "--day-by-day --run-id"),
    "recompute-hours": (recalculation.recompute_range_hours, "--start --end"),
    "recalculate": (
        recalculation.recalculate_pending,
        "--as-of --account-pattern --zone --run-id",
    ),
    "recalculate-range": (
        recalculation.recalculate_range,
        "--start --end --as-of --account-pattern --zone --run-id",
    ),
    "nightly": (
        nightly_attendance_run,
        "--upload --facility --as-of --account-pattern --with-ids --audit --zone --run-id",
    ),
    "purge-remarked": (cleanup.purge_remarked_rows, ""),
    "dedupe-open": (cleanup.dedupe_open_sessions, ""),
    "number-rows": (cleanup.number_new_rows, "--at-insert"),
    "repair": (_apply_repairs, "--run-id"),
    "apply-suggestions": (mending.apply_suggested_repairs, "--zone --run-id"),
    "restore-sessions": (mending.restore_quarantined_sessions, ""),
    "close-nights": (mending.close_overnight_sessions, "--zone"),
    "erase-badges": (retention.erase_departed_badges, "--cutoff"),
    "publish-report": (_publish_report, "--file-site --database-site"),
    "export-timesheets": (publishing.export_timesheets, "--folder --months --zone"),
    "publish-changes": (publishing.publish_ledger_changes, ""),
    "compact": (_compact_table, "table"),
    "show": (_show_table, "table --where --rows"),
    "folders": (_list_partition_dirs, "table"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shiftledger", description="Time and attendance jobs on Spark."
    )
    parser.add_argument(
        "warehouse", help="root folder of the warehouse, shared by all executors"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        summary = command.__doc__.splitlines()[0].split(". ")[0].rstrip(".")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
