"""Jobs that ingest punches into staging and load them into the ledger."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shiftledger.functions.clock import date_of
from shiftledger.functions.kinds import is_from_source
from shiftledger.operators.exports import (
    check_export_lines,
    faulty_lines,
    stage_punches,
    validate_exports,
)
from shiftledger.operators.holidays import collect_distinct_dates
from shiftledger.operators.identity import (
    compare_id_maps,
    map_ids_from_directory,
    map_ids_from_punches,
    resolve_employees,
)
from shiftledger.operators.ledger import (
    AppendResult,
    append_sessions,
    in_latest_month,
    is_latest_month,
    filter_new_rows,
    on_dates,
    purge_facility,
    collect_staged_months,
)
from shiftledger.operators.pairing import build_file_sessions, build_staged_sessions
from shiftledger.operators.staging import (
    annotate_load_errors,
    replace_source_rows,
    scan_punches,
)
from shiftledger.plans.cleanup import delete_purged
from shiftledger.plans.job import job
from shiftledger.plans.ledger_writes import append_to_ledger
from shiftledger.policy import (
    DATABASE_SOURCE,
    DEFAULT_POLICY,
    FILE_SOURCE,
    Policy,
    Source,
)
from shiftledger.scaling.actions import run_concurrently
from shiftledger.scaling.joins import anti_join
from shiftledger.scaling.scratch import materialize
from shiftledger.scaling.sieve import sieve
from shiftledger.sources.export_files import read_export_files
from shiftledger.sources.tables import (
    DEVICE_USERS,
    EMPLOYEES,
    ID_MAP,
    LEDGER,
    STAGING,
    Table,
    TableReader,
    source_partition,
)
from shiftledger.sources.warehouse import Snapshot, Transaction

UPLOAD_REPORT = Table(
    "upload_report",
    "file_name string, data_lines bigint, malformed_lines bigint, skipped_lines bigint, "
    "bad_value_lines bigint, accepted boolean",
)
EXPORT_QUARANTINE = Table(
    "export_quarantine",
    "file_name string, line_no bigint, facility string, reason string, line_text string",
)
# Staging variant that skips the write shuffle, for rows already clustered by date.
_GATHERED_STAGING = replace(STAGING, gather=False)

# A mapping of CSV export paths to facilities, or a DataFrame with the `export_lines` schema.
Upload = Mapping[str, str | None] | DataFrame

_log = logging.getLogger(__name__)


@job
def fetch_staged_punches(
    tables: Transaction, origin: TableReader, source: Source = DATABASE_SOURCE
) -> DataFrame:
    """Fetch a source's punches and user directory, overwriting the previous fetch. Return the punches."""
    tables.replace(DEVICE_USERS, origin.read(DEVICE_USERS))
    fetched = STAGING.conform(scan_punches(origin, source))
    partitions = [source_partition(source)]
    tables.replace(
        STAGING,
        replace_source_rows(tables.read(STAGING, partitions), fetched, source),
        partitions,
    )
    return scan_punches(tables, source)


@job
def stage_file_punches(
    tables: Transaction, upload: Upload, time_format: str | None = None
) -> DataFrame:
    """Overwrite the file source's staged punches with those from accepted files. Return a per-file report."""
    report, uploaded = _process_upload(tables, upload, time_format)
    if uploaded is not None:
        tables.replace(STAGING, uploaded, [FILE_SOURCE.name])
    return report


@job
def quarantine_export_lines(
    tables: Transaction, upload: Upload, time_format: str | None = None
) -> DataFrame:
    """Quarantine invalid lines, replacing any from earlier uploads of the same file. Return all quarantined lines."""
    lines = _read_upload_lines(tables, upload)
    retained_lines = anti_join(tables.read(EXPORT_QUARANTINE), lines, ["file_name"])
    return tables.replace(
        EXPORT_QUARANTINE,
        retained_lines.unionByName(
            faulty_lines(check_export_lines(lines, time_format))
        ),
    )


@job
def refresh_id_map(tables: Transaction) -> DataFrame:
    """Rebuild the identity map for both sources. Return the added, removed and unchanged mappings."""
    old_id_map = tables.read(ID_MAP)
    new_id_map = map_ids_from_punches(
        tables.read(STAGING), tables.read(EMPLOYEES)
    ).unionByName(_build_directory_id_map(tables))
    tables.replace(ID_MAP, new_id_map, [FILE_SOURCE.name, DATABASE_SOURCE.name])
    return compare_id_maps(old_id_map, tables.read(ID_MAP))


@job
def load_file_punches(
    tables: Transaction,
    upload: Upload,
    policy: Policy = DEFAULT_POLICY,
    time_format: str | None = None,
    isolate_sources: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Validate and stage CSV exports, rebuild their identity map and append their sessions to the ledger.

    `upload` maps each export's path to its facility, or holds the exports' lines. Returns a per-file
    report; invalid files are skipped entirely. `isolate_sources` excludes the other source's punches
    and mappings, and `null_safe` prevents a reload from duplicating open sessions.
    """
    source = FILE_SOURCE
    report, uploaded = _process_upload(tables, upload, time_format)
    if uploaded is None:
        return report
    uploaded = materialize(uploaded)
    staging = _apply_source_isolation(
        source,
        replace_source_rows(tables.read(STAGING), uploaded, source),
        isolate_sources,
    )

    def build_sessions() -> DataFrame:
        if isolate_sources:
            return build_file_sessions(uploaded, policy)
        same_date_punches = read_staged_punches(
            tables, collect_distinct_dates(uploaded.select(date_of("log_date_time")))
        )
        candidate_punches = sieve(uploaded, ["person_id"])(same_date_punches).possible
        return build_file_sessions(
            replace_source_rows(candidate_punches, uploaded, source), policy
        )

    sessions, _ = run_concurrently(
        tables.spark,
        build_sessions,
        lambda: tables.replace(
            ID_MAP, map_ids_from_punches(staging, tables.read(EMPLOYEES)), [source.name]
        ),
    )
    candidates = _resolve_session_employees(tables, source, sessions, isolate_sources)
    append_result = append_sessions(
        read_potential_conflicts(tables, candidates), candidates, null_safe
    )
    run_concurrently(
        tables.spark,
        lambda: append_to_ledger(tables, append_result.accepted),
        lambda: _stage_with_errors(
            tables, source, uploaded, append_result.refused, [source.name]
        ),
    )
    return report


@job
def load_staged_punches(
    tables: Transaction,
    facility: str,
    policy: Policy = DEFAULT_POLICY,
    year_aware: bool = False,
    isolate_sources: bool = False,
    null_safe: bool = False,
) -> None:
    """Rebuild the database source's identity map, purge the facility's latest month and load all sessions.

    By default the purge matches on month number only (see `in_latest_month`); `year_aware` limits it
    to the latest year and month. See `load_file_punches` for the other options.
    """
    source = DATABASE_SOURCE
    staging = tables.read(STAGING, [source.name] if isolate_sources else None)

    def build_candidates() -> DataFrame:
        sessions, _ = run_concurrently(
            tables.spark,
            lambda: build_staged_sessions(staging, policy),
            lambda: tables.replace(
                ID_MAP, _build_directory_id_map(tables), [source.name]
            ),
        )
        return _resolve_session_employees(tables, source, sessions, isolate_sources)

    candidates, _ = run_concurrently(
        tables.spark,
        build_candidates,
        lambda: _purge_latest_month(tables, facility, year_aware),
    )
    append_result = append_sessions(
        read_potential_conflicts(tables, candidates), candidates, null_safe
    )
    run_concurrently(
        tables.spark,
        lambda: append_to_ledger(tables, append_result.accepted),
        lambda: _refresh_load_errors(tables, source, append_result.refused),
    )


@job
def reload_staged_punches_safely(
    tables: Transaction, facility: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Reload staged punches idempotently, changing only the ledger.

    Purges only the latest year and month, ignores the other source, and does not duplicate open sessions.
    """
    punches = tables.read(STAGING, [DATABASE_SOURCE.name])
    candidates, _ = run_concurrently(
        tables.spark,
        lambda: materialize(
            resolve_employees(
                build_staged_sessions(punches, policy), _build_directory_id_map(tables)
            )
        ),
        lambda: _purge_latest_month(tables, facility, year_aware=True),
    )
    append_to_ledger(
        tables,
        filter_new_rows(
            read_potential_conflicts(tables, candidates), candidates, "punch_id"
        ),
    )


def read_staged_punches(tables: Snapshot, dates: list[date]) -> DataFrame:
    """Read staged punches from all sources for the given local dates."""
    suffixes = tuple(map(str, dates))
    staging = tables.read_pruned(STAGING, lambda label: label.endswith(suffixes))
    return staging.filter(on_dates("log_date_time", dates))


def read_potential_conflicts(tables: Snapshot, candidates: DataFrame) -> DataFrame:
    """Read ledger rows that share a check-in date with a candidate. Only these can have a conflicting key."""
    dates = collect_distinct_dates(candidates.select(date_of("check_in")))
    months = {str(day.replace(day=1)) for day in dates}
    return tables.read_pruned(LEDGER, months.__contains__).filter(
        on_dates("check_in", dates)
    )


def _purge_latest_month(tables: Transaction, facility: str, year_aware: bool) -> None:
    months = collect_staged_months(
        tables.read(STAGING, [DATABASE_SOURCE.name]), DATABASE_SOURCE
    )
    ledger = tables.read_pruned(
        LEDGER, lambda month: is_latest_month(month, months, year_aware)
    )
    delete_purged(
        tables, purge_facility(ledger, facility, in_latest_month(months, year_aware))
    )


def _resolve_session_employees(
    tables: Snapshot, source: Source, sessions: DataFrame, isolate_sources: bool
) -> DataFrame:
    """Map sessions to employees and materialize the result."""
    return materialize(
        resolve_employees(
            sessions,
            _apply_source_isolation(source, tables.read(ID_MAP), isolate_sources),
        )
    )


def _refresh_load_errors(
    tables: Transaction, source: Source, rejects: DataFrame
) -> None:
    """Record rejection reasons on the source's punches, rewriting only the date partitions whose errors changed."""
    punches_with_errors = tables.read(STAGING, [source.name]).dropna(
        subset="errors_desc"
    )
    old_errors = punches_with_errors.select(
        "id", date_of("log_date_time").alias("log_date_time"), "errors_desc"
    )
    new_errors = rejects.selectExpr(
        "punch_id AS id", "punch_date AS log_date_time", "reason"
    )
    errors_by_punch = old_errors.unionByName(
        new_errors, allowMissingColumns=True
    ).groupBy("id", "log_date_time")
    changed = errors_by_punch.agg(
        F.min("errors_desc").eqNullSafe(F.min("reason")).alias("stays")
    ).filter("NOT stays")
    partitions = STAGING.partitions_of(
        changed.withColumn("data_source", lit(source.name))
    )
    _stage_with_errors(
        tables, source, tables.read(STAGING, partitions), rejects, partitions
    )


def _stage_with_errors(
    tables: Transaction,
    source: Source,
    punches: DataFrame,
    rejects: DataFrame,
    partitions: list[str],
) -> None:
    tables.replace(
        _GATHERED_STAGING,
        annotate_load_errors(punches, rejects, source, by_date=True),
        partitions,
    )


def _build_directory_id_map(tables: Transaction) -> DataFrame:
    return map_ids_from_directory(tables.read(DEVICE_USERS), tables.read(EMPLOYEES))


def _apply_source_isolation(
    source: Source, rows: DataFrame, isolate_sources: bool
) -> DataFrame:
    return rows.filter(is_from_source(source)) if isolate_sources else rows


def _read_upload_lines(tables: Transaction, upload: Upload) -> DataFrame:
    return (
        upload
        if isinstance(upload, DataFrame)
        else read_export_files(tables.spark, upload)
    )


def _process_upload(
    tables: Transaction, upload: Upload, time_format: str | None
) -> tuple[DataFrame, DataFrame | None]:
    """Write the per-file validation report. Return it with the new staging rows (None if no file is accepted)."""
    checked_lines = materialize(
        check_export_lines(_read_upload_lines(tables, upload), time_format).drop(
            "line_text", "device_name"
        )
    )
    file_results = materialize(validate_exports(checked_lines))
    report, (accepted_count, rejected_count), highest_id = run_concurrently(
        tables.spark,
        lambda: tables.replace(UPLOAD_REPORT, file_results),
        lambda: file_results.agg(
            count_if("accepted"), count_if(~col("accepted"))
        ).first(),
        lambda: tables.read(STAGING).agg(F.max("id")).first()[0] or 0,
    )
    if rejected_count:
        _log.warning(
            "%d export files were refused; see the %s table",
            rejected_count,
            UPLOAD_REPORT.name,
        )
    return report, (
        stage_punches(checked_lines, file_results, highest_id)
        if accepted_count
        else None
    )
