"""Queries on the identity map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import identity, staging
from shiftledger.plans import loads, retention
from shiftledger.policy import DATABASE_SOURCE
from shiftledger.queries.context import (
    RETENTION_CUTOFF,
    SITE_LABELS,
    read,
    read_tables,
    create_temp_warehouse,
)
from shiftledger.reports import identity as reports
from shiftledger.sources.tables import DEVICE_USERS, EMPLOYEES, ID_MAP, PUNCHES


def map_ids_from_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the file source's identity map from the employee codes on punches."""
    return identity.map_ids_from_punches(
        *read_tables(spark, data_dir, PUNCHES, EMPLOYEES)
    )


def map_ids_from_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the database source's identity map from its user directory."""
    return identity.map_ids_from_directory(
        *read_tables(spark, data_dir, DEVICE_USERS, EMPLOYEES)
    )


def replace_source_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity map with only the database source's rows rebuilt."""
    directory_map = map_ids_from_directory(spark, data_dir)
    return staging.replace_source_rows(
        read(spark, data_dir, ID_MAP), directory_map, DATABASE_SOURCE
    )


def refresh_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the identity map for both sources and report added, removed and retained mappings."""
    return loads.refresh_id_map(create_temp_warehouse(spark, data_dir)).result()


def erase_departed_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase former employees' eligible badge records and report each badge's outcome and record counts."""
    return retention.erase_departed_badges(
        create_temp_warehouse(spark, data_dir), RETENTION_CUTOFF
    ).result()


def resolve_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each punch to every matching employee in the stored identity map."""
    resolved_punches = identity.resolve_employees(
        *read_tables(spark, data_dir, PUNCHES, ID_MAP)
    )
    return resolved_punches.select(
        "id", "person_id", "employee_id", "log_date_time", "direction"
    )


def employee_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites where each employee is registered in the badge reader system."""
    return identity.get_employee_facilities(
        *read_tables(spark, data_dir, EMPLOYEES, ID_MAP), SITE_LABELS
    ).drop("emp_id")


def unmapped_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person ids whose punches are dropped because they have no employee mapping."""
    return reports.find_unmapped_persons(*read_tables(spark, data_dir, PUNCHES, ID_MAP))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person ids mapped to multiple employees."""
    return reports.find_identity_conflicts(
        *read_tables(spark, data_dir, ID_MAP, PUNCHES)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of employees linked by shared person ids."""
    return reports.find_identity_clusters(read(spark, data_dir, ID_MAP))


def suggest_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest employees whose code is at edit distance 1 from an unmatched directory entry."""
    return reports.suggest_code_matches(
        *read_tables(spark, data_dir, DEVICE_USERS, EMPLOYEES)
    )
