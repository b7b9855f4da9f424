"""Tests that skewed keys are distributed across tasks and query plans scale to large tables."""

import os
import random
from collections import defaultdict
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from shiftledger import TableFolder
from shiftledger.operators.hours import fill_pending_hours
from shiftledger.operators.identity import resolve_employees
from shiftledger.queries import audits, hours, leave, sessions, timesheets
from shiftledger.reports import badge_misuse
from shiftledger.scaling import ordered
from shiftledger.scaling.joins import with_join_hint, lookup_join
from shiftledger.scaling.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from shiftledger.sources.tables import LEDGER
from tests.support import at, make_df, collect_rows


def _get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def _build_ordered_measures():
    value, number = col("value"), col("number")
    return {
        "before": ordered.lag_value(number),
        "after": ordered.lead_value(number),
        "total": ordered.running_sum(number),
        "place": ordered.position(),
        "highest_before": ordered.max_before(value),
        "highest": ordered.group_max(value),
        "lowest": ordered.group_min(number),
    }


def _compute_expected_measures(input_rows):
    groups = defaultdict(list)
    for row in sorted(input_rows, key=lambda row: (row[2] is not None, row[2], row[0])):
        groups[row[1]].append(row)
    for group in groups.values():
        numbers, values = [row[0] for row in group], [row[3] for row in group]
        for i, row in enumerate(group):
            max_values = [
                max((v for v in frame if v is not None), default=None)
                for frame in (values[:i], values)
            ]
            lag_and_lead = [None, *numbers][i], [*numbers, None][i + 1]
            yield (
                *row,
                *lag_and_lead,
                sum(numbers[: i + 1]),
                i + 1,
                *max_values,
                min(numbers),
            )


@pytest.mark.parametrize(
    ("session", "scan", "bound"),
    [
        ("spark", ordered.ordered_scan, None),
        ("spark", ordered.sliced_scan, None),
        ("slicing_spark", ordered.ordered_scan, None),
        ("slicing_spark", ordered.sliced_scan, None),
        ("slicing_spark", ordered.ordered_scan, "MAX_SLICED_GROUPS"),
        ("slicing_spark", ordered.ordered_scan, "MAX_CUTS"),
    ],
)
def test_scan_results_are_exact_regardless_of_slicing(
    request, monkeypatch, session, scan, bound
):
    if bound:
        monkeypatch.setattr(ordered, bound, 2)
    rng = random.Random(5)
    keys = ["hot"] * 6 + [None] * 3 + ["warm"]
    input_rows = [
        (
            n,
            rng.choice([*keys, f"rare {n % 40}"]),
            rng.choice([None, *range(20)]),
            rng.choice([None] * 9 + [n % 97]),
        )
        for n in range(600)
    ]
    df = make_df(
        request.getfixturevalue(session),
        "number bigint, key string, rank int, value int",
        input_rows,
    )
    assert collect_rows(
        scan(df, ["key"], ["rank", "number"], **_build_ordered_measures())
    ) == sorted(_compute_expected_measures(input_rows))


def test_sliced_scan_supports_thousands_of_slices_per_group(slicing_spark):
    df = slicing_spark.range(100_000).withColumn("key", col("id") < 0)
    numbered_df = ordered.sliced_scan(
        df, ["key"], [-col("id")], place=ordered.position()
    )
    assert numbered_df.filter("place = 100000 - id").count() == 100_000


@pytest.fixture
def wide_spark(spark):
    """Return a session with automatic broadcasts disabled and skew thresholds lowered for small test data."""
    session = spark.newSession()
    for setting, value in {
        ordered.MAX_GROUP_ROWS_SETTING: "2000",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(setting, value)
    return session


def _create_skewed_df(spark):
    return spark.range(60_000, numPartitions=12).withColumn(
        "key", col("id") % 2 * col("id")
    )


def _get_max_rows_per_task(df, column):
    task_counts_df = df.groupBy(spark_partition_id()).agg(count(column).alias("rows"))
    return task_counts_df.agg(F.max("rows")).first()[0]


def test_ordered_scan_splits_skewed_group_even_when_all_sort_keys_tie(wide_spark):
    skewed_df = _create_skewed_df(wide_spark).drop("id")
    scanned_df = ordered.ordered_scan(
        skewed_df, ["key"], ["key"], place=ordered.position()
    )
    assert _get_max_rows_per_task(scanned_df, "place") < 10_000
    assert scanned_df.filter("key = 0").agg(
        count_distinct("place"), F.max("place")
    ).first() == (30_000, 30_000)


@pytest.mark.parametrize(("one_in", "sliced"), [(3, True), (30, False)])
def test_groups_larger_than_a_shuffle_partition_are_sliced_by_default(
    wide_spark, one_in, sliced
):
    wide_spark.conf.unset(ordered.MAX_GROUP_ROWS_SETTING)
    df = wide_spark.range(6_000_000, numPartitions=4).selectExpr(
        f"IF(id % {one_in} = 0, NULL, id) AS key"
    )
    scans = []
    ordered.apply_by_group_size(
        df, ["key"], lambda subset_df, scan: scans.append(scan) or subset_df
    )
    assert (scans != [ordered.whole_scan]) == sliced


def test_lookup_join_splits_skewed_key_when_joining_to_its_aggregate(wide_spark):
    facts_df = _create_skewed_df(wide_spark)
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert _get_max_rows_per_task(joined_df, col("id") + col("count")) < 10_000


def test_resolve_employees_splits_shared_badge_punches_across_tasks(wide_spark):
    id_map_df = materialize(
        wide_spark.range(60_000).selectExpr("id AS person_id", "-id AS employee_id")
    )
    resolved_df = resolve_employees(
        _create_skewed_df(wide_spark).withColumnRenamed("key", "person_id"), id_map_df
    )
    assert _get_max_rows_per_task(resolved_df, col("id") + col("employee_id")) < 10_000


def test_buddy_punch_pairs_splits_large_recurring_groups_and_prunes_candidates(
    wide_spark, monkeypatch
):
    candidate_dfs = []
    find_candidates = badge_misuse._meetings_in_crowds
    monkeypatch.setattr(
        badge_misuse,
        "_meetings_in_crowds",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    # On each of six dates, 3,000 people badge in at the same door in four groups.
    group_assignments = np.random.default_rng(1).integers(0, 4, (3000, 6))
    swipes = [
        ("punch", person_id, "door", "main door In", at(f"01-1{day} 0{group + 6}:00"))
        for (person_id, day), group in np.ndenumerate(group_assignments)
    ]
    ddl = "verdict string, person_id bigint, device_name string, direction string, log_date_time timestamp_ntz"
    cooccurrence_counts = np.triu(
        sum(column[:, None] == column for column in group_assignments.T), 1
    )
    expected = [
        (a, b, cooccurrence_counts[a, b], 6, 6)
        for a, b in np.argwhere(cooccurrence_counts >= 5)
    ]
    assert (
        collect_rows(badge_misuse.buddy_punch_pairs(make_df(wide_spark, ddl, swipes)))
        == expected
    )

    task_counts_df = (
        candidate_dfs[0].groupBy("day", "period", spark_partition_id()).count()
    )
    period_stats = collect_rows(
        task_counts_df.groupBy("day", "period").agg(count("*"), F.sum("count"))
    )
    assert all(task_count > 1 for *_, task_count, _ in period_stats) and sum(
        row[-1] for row in period_stats
    ) < 10 * len(expected)


@pytest.mark.parametrize(
    ("copies", "join"), [(2, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_exploded_dataframe_is_broadcast_only_when_small(spark, capsys, copies, join):
    exploded_df = spark.range(1000).withColumn(
        "copy", explode(sequence(lit(1), lit(copies)))
    )
    assert join in _get_query_plan(
        spark.range(10**9).join(with_join_hint(exploded_df), "id"), capsys
    )


def test_pairing_uses_one_scan_and_one_shuffle(spark, data_dir, capsys):
    plan = _get_query_plan(sessions.staged_sessions(spark, data_dir), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "emp_code" not in plan


def test_fill_pending_hours_uses_one_shuffle_and_no_join(wide_spark, odd_dir, capsys):
    plan = _get_query_plan(
        fill_pending_hours(TableFolder(wide_spark, odd_dir).read(LEDGER)), capsys
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_source_filter_is_pushed_down_to_the_scan(spark, data_dir, capsys):
    sessions.scan_punches(spark, data_dir).explain("formatted")
    assert "EqualTo(data_source,MSSQL)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        sessions.daily_hours_from_punches,
        hours.apply_ledger_updates,
        leave.insert_ignore,
        leave.leave_request_outcomes,
        timesheets.muster_roll,
        audits.overlapping_ledger_rows,
        audits.buddy_punch_pairs,
    ],
)
def test_plans_avoid_broadcasts_cartesian_products_and_python_udfs(
    wide_spark, odd_dir, capsys, query
):
    plan = _get_query_plan(query(wide_spark, odd_dir), capsys)
    assert not [
        operator
        for operator in ("Broadcast", "Cartesian", "Python")
        if operator in plan
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file_path = urlparse(materialize(spark.range(3)).inputFiles()[0]).path
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert file_path.startswith(urlparse(checkpoint_dir).path) and os.path.exists(
            file_path
        )
    assert not os.path.exists(file_path) and os.path.exists(
        urlparse(checkpoint_dir).path
    )
