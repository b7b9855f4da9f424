"""Queries that detect data quality issues and badge misuse in the ledger and punches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators.exports import check_export_lines
from shiftledger.queries.context import read, read_tables
from shiftledger.reports import badge_misuse, ledger_audits, punch_audits, repairs
from shiftledger.sources.tables import (
    EXPORT_LINES,
    ID_MAP,
    LEDGER,
    PUNCHES,
    TableFolder,
)


def stored_hours_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work rows whose stored hours are missing, invalid or inconsistent with their timestamps."""
    return ledger_audits.stored_hours_audit(read(spark, data_dir, LEDGER))


def overlapping_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows that overlap another row for the same employee."""
    return ledger_audits.overlapping_ledger_rows(read(spark, data_dir, LEDGER))


def reconcile_ledger_with_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee-days where the ledger does not match the staged punches."""
    return ledger_audits.reconcile_ledger_with_punches(
        *read_tables(spark, data_dir, PUNCHES, ID_MAP, LEDGER)
    )


def suggest_invalid_day_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest edits, based on the punches, that would make each invalid day valid."""
    return repairs.suggest_invalid_day_repairs(
        *read_tables(spark, data_dir, LEDGER, PUNCHES, ID_MAP)
    )


def audit_sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 sessions per facility and month."""
    return ledger_audits.audit_sample_sessions(read(spark, data_dir, LEDGER))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned foreign keys for each table relationship."""
    return ledger_audits.broken_references(TableFolder(spark, data_dir))


def punch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality issues in staged punches by source, facility and day."""
    return punch_audits.punch_quality_profile(read(spark, data_dir, PUNCHES))


def late_arriving_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find punches that arrived more than an hour out of order."""
    return punch_audits.late_arriving_punches(read(spark, data_dir, PUNCHES))


def reader_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least an hour during office hours in which a facility recorded no punches."""
    return punch_audits.reader_outages(read(spark, data_dir, PUNCHES))


def overnight_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find night shifts left open by per-day pairing."""
    return punch_audits.overnight_stays(read(spark, data_dir, PUNCHES))


def cross_site_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badges used at two facilities within ten minutes."""
    return badge_misuse.cross_site_punches(read(spark, data_dir, PUNCHES))


def buddy_punch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of badges scanned seconds apart at the same reader on multiple days."""
    return badge_misuse.buddy_punch_pairs(
        check_export_lines(read(spark, data_dir, EXPORT_LINES))
    )
