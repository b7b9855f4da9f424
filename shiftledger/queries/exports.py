"""Queries on uploaded CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import exports
from shiftledger.plans import loads
from shiftledger.queries.context import read, create_temp_warehouse
from shiftledger.scaling.scratch import materialize
from shiftledger.sources.tables import EXPORT_LINES, STAGING


def parse_punch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed export line into eleven string columns."""
    return exports.parse_export_lines(read(spark, data_dir, EXPORT_LINES))


def validate_punch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's validation error counts and whether it is accepted for loading."""
    validated_lines = exports.check_export_lines(read(spark, data_dir, EXPORT_LINES))
    return loads.UPLOAD_REPORT.conform(exports.validate_exports(validated_lines))


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that cause their file to be rejected and return the quarantine table."""
    return loads.quarantine_export_lines(
        create_temp_warehouse(spark), read(spark, data_dir, EXPORT_LINES)
    ).result()


def stage_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed punches from accepted files, assigning ids as if the staging table were empty."""
    validated_lines = exports.check_export_lines(read(spark, data_dir, EXPORT_LINES))
    return exports.stage_punches(
        validated_lines,
        materialize(exports.validate_exports(validated_lines)),
        after_id=0,
    )


def stage_file_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the file source's staged punches with the upload and return the staging table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    loads.stage_file_punches(warehouse, read(spark, data_dir, EXPORT_LINES)).result()
    return warehouse.read(STAGING)
