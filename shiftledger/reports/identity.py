"""Find missing and conflicting mappings in the identity map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    xxhash64,
)

from shiftledger.functions.clock import date_of
from shiftledger.functions.text import normalise_code
from shiftledger.operators.identity import get_active_employee_codes, get_identity_links
from shiftledger.scaling.components import component_roots
from shiftledger.scaling.joins import with_join_hint, lookup_join, anti_join
from shiftledger.scaling.scratch import materialize


def find_unmapped_persons(punches: DataFrame, id_map: DataFrame) -> DataFrame:
    """Find persons whose punches the loaders silently drop because they have no employee mapping."""
    badge_keys = ["person_id", "data_source"]
    activity = (
        punches.filter(col("person_id").isNotNull())
        .groupBy(*badge_keys)
        .agg(
            count("*").alias("punch_count"),
            count_distinct(date_of("log_date_time")).alias("active_days"),
            F.min("log_date_time").alias("first_punch"),
            F.max("log_date_time").alias("last_punch"),
        )
    )
    return anti_join(
        activity, id_map.filter(col("employee_id").isNotNull()), ["person_id"]
    )


def find_identity_conflicts(id_map: DataFrame, punches: DataFrame) -> DataFrame:
    """Find persons mapped to multiple employees. The loaders credit the person's sessions to each employee."""
    conflicts = (
        id_map.dropna(subset=["person_id", "employee_id"])
        .groupBy("person_id", "data_source")
        .agg(collect_set("employee_id").alias("employees"))
        .groupBy("person_id")
        .agg(
            sort_array(array_distinct(flatten(collect_list("employees")))).alias(
                "employee_ids"
            ),
            bool_or(size("employees") > 1).alias("within_source"),
        )
        .filter(size("employee_ids") > 1)
    )
    punch_counts = punches.groupBy("person_id").agg(count("*").alias("punch_count"))
    return conflicts.join(punch_counts, "person_id", "left").fillna(0, ["punch_count"])


def find_identity_clusters(id_map: DataFrame) -> DataFrame:
    """Group employees into connected components via shared person ids, labelled by the lowest employee id."""
    links = materialize(get_identity_links(id_map))
    min_employee_ids = links.groupBy("person_id").agg(F.min("employee_id").alias("low"))
    # Link employees sharing a person to their lowest employee id rather than pairwise, eliminating person nodes.
    edges = lookup_join(links, min_employee_ids, ["person_id"]).select(
        col("employee_id").alias("high"), "low"
    )
    roots = component_roots(edges.filter(col("high") > col("low")))

    members = materialize(
        edges.groupBy(col("high").alias("node"))
        .agg(count_if(col("high") == col("low")).alias("persons_anchored"))
        .join(roots, "node", "left")
        .select(
            col("node").alias("employee_id"),
            coalesce("root", "node").alias("cluster_id"),
            "persons_anchored",
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_employees"),
        F.sum("persons_anchored").alias("cluster_persons"),
    )
    return lookup_join(members.drop("persons_anchored"), cluster_sizes, ["cluster_id"])


def suggest_code_matches(device_users: DataFrame, employees: DataFrame) -> DataFrame:
    """For each unmatched directory code, suggest active employees whose code is at edit distance 1."""
    employee_codes = get_active_employee_codes(employees).filter(col("code") != "")
    directory_codes = device_users.select(
        col("emp_seq_id").alias("person_id"), normalise_code("emp_name").alias("code")
    )
    directory_codes = directory_codes.filter(
        col("person_id").isNotNull() & (col("code") != "")
    ).distinct()
    unmatched = materialize(
        anti_join(directory_codes, employee_codes, ["code"]).withColumnRenamed(
            "code", "typed_code"
        )
    )
    suggestions = materialize(
        _find_single_edit_pairs(
            unmatched.select("typed_code"), employee_codes.select("code")
        ).join(employee_codes, "code")
    )
    candidate_counts = suggestions.groupBy("typed_code").agg(
        count("*").alias("candidates")
    )
    return unmatched.join(
        lookup_join(suggestions, candidate_counts, ["typed_code"]), "typed_code"
    ).select("person_id", "typed_code", "employee_id", "emp_id", "candidates")


def _find_single_edit_pairs(typed_codes: DataFrame, codes: DataFrame) -> DataFrame:
    """Find `(typed_code, code)` pairs at edit distance 1 using an equi-join on blocking keys.

    Two distinct strings are one edit apart if and only if they share the prefix and suffix around a gap
    of at most one character, so the join yields no false positives other than hash collisions.
    """
    max_code_length = codes.agg(F.max(F.length("code"))).scalar()
    return (
        with_join_hint(
            _build_blocking_keys(
                typed_codes.filter(
                    F.length("typed_code") <= max_code_length + 1
                ).distinct(),
                "typed_code",
            )
        )
        .join(_build_blocking_keys(codes.distinct(), "code"), "gap_key")
        .select("typed_code", "code")
        .distinct()
        .filter(levenshtein("typed_code", "code", 1) == 1)
    )


def _build_blocking_keys(df: DataFrame, column: str) -> DataFrame:
    """Hash the prefix and suffix around each gap. Even gaps fall between characters; odd gaps skip one character."""
    gap, length = col("gap"), F.length(column)
    prefix = left(column, shiftright(gap, 1))
    suffix = right(column, length - shiftright(gap + 1, 1))
    gaps = df.withColumn("gap", explode(sequence(lit(0), 2 * length)))
    return gaps.select(
        column, xxhash64(shiftright(gap, 1), prefix, suffix).alias("gap_key")
    )
