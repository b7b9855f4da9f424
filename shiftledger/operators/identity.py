"""Build and query the identity map from door reader person ids to employees."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, count_if, lit, when

from shiftledger.functions.kinds import is_from_source
from shiftledger.functions.text import normalise_code
from shiftledger.policy import DATABASE_SOURCE, FILE_SOURCE, Source

_MAPPING_COLUMNS = ["person_id", "employee_id", "data_source", "emp_code"]


def map_ids_from_punches(
    punches: DataFrame, employees: DataFrame, source: Source = FILE_SOURCE
) -> DataFrame:
    """Build mappings for a system that records the employee code on each punch. Punches are not filtered by source."""
    return _match_codes(
        punches.select("person_id", col("emp_code").alias("typed")), employees, source
    )


def map_ids_from_directory(
    device_users: DataFrame, employees: DataFrame, source: Source = DATABASE_SOURCE
) -> DataFrame:
    """Build mappings for a system that stores the employee code in the name field of its user directory."""
    codes = device_users.select(
        col("emp_seq_id").alias("person_id"), col("emp_name").alias("typed")
    )
    return _match_codes(codes, employees, source)


def get_active_employee_codes(employees: DataFrame) -> DataFrame:
    """Return each active employee's id, raw code (`emp_id`) and normalised `code`."""
    return employees.filter("active").select(
        col("id").alias("employee_id"), "emp_id", normalise_code("emp_id").alias("code")
    )


def _match_codes(codes: DataFrame, employees: DataFrame, source: Source) -> DataFrame:
    # The same few raw codes repeat across many punches, so deduplicate before normalising and joining.
    distinct_codes = codes.filter(col("typed") != "").distinct()
    return (
        distinct_codes.select("person_id", normalise_code("typed").alias("code"))
        .distinct()
        .join(get_active_employee_codes(employees), "code")
        .select(
            "person_id",
            "employee_id",
            lit(source.name).alias("data_source"),
            col("emp_id").alias("emp_code"),
        )
    )


def resolve_employees(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """Add `employee_id` by joining on `person_id`, returning one row per mapping and dropping unmatched rows.

    The join ignores the source; filter `id_map` to one source to avoid matching across reader systems.
    """
    return df.join(id_map.select("person_id", "employee_id"), "person_id")


def get_identity_links(id_map: DataFrame) -> DataFrame:
    """Return the distinct (`person_id`, `employee_id`) pairs where neither is null."""
    return id_map.select("person_id", "employee_id").dropna().distinct()


def compare_id_maps(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Return each mapping with its old and new row counts and whether it was added, removed or kept."""
    combined = old_map.withColumn("is_new", lit(False)).unionByName(
        new_map.withColumn("is_new", lit(True))
    )
    counts = combined.groupBy(*_MAPPING_COLUMNS).agg(
        count_if(~col("is_new")).alias("old_rows"), count_if("is_new").alias("new_rows")
    )
    outcome = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("kept")
    )
    return counts.withColumn("outcome", outcome)


def get_employee_facilities(
    employees: DataFrame, id_map: DataFrame, labels: Mapping[Source, str]
) -> DataFrame:
    """Return each employee's code and the comma-separated site `labels` of the sources they are mapped in.

    `facilities` is empty if the employee is mapped only in sources outside `labels`, and null if unmapped.
    """
    sites = [
        when(bool_or(is_from_source(source)), label) for source, label in labels.items()
    ]
    facilities = id_map.groupBy("employee_id").agg(
        concat_ws(",", *sites).alias("facilities")
    )
    return employees.select(col("id").alias("employee_id"), "emp_id").join(
        facilities, "employee_id", "left"
    )
