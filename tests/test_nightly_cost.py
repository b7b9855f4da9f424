"""Tests that the nightly run and its audit shuffle only rows that must be co-located, and only once."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    spark_partition_id,
    timestamp_seconds,
)

from shiftledger.operators import hours, staging
from shiftledger.operators.ledger import number_new_rows
from shiftledger.plans import loads, recalculation
from shiftledger.policy import DATABASE_SOURCE
from shiftledger.sources.tables import LEDGER, PUNCHES, STAGING
from tests.support import at, make_df, collect_rows, seed_warehouse


@pytest.fixture
def spread_spark(spark):
    """Return a Spark session with AQE shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _max_partition_size(df, partition_col):
    return df.groupBy(partition_col).count().agg(F.max("count")).first()[0]


def test_recalculate_pending_does_not_shuffle_already_calculated_days(
    warehouse, monkeypatch
):
    shuffled_counts = []
    original_fill = hours.fill_hours_up_to
    monkeypatch.setattr(
        hours,
        "fill_hours_up_to",
        lambda *args: shuffled_counts.append(args[0].count()) or original_fill(*args),
    )
    calculated = [(n, n, at("04:00"), at("12:00"), 8.0) for n in range(500)]
    pending = [
        (500, 0, at("04:00"), at("06:00")),
        (501, 1, at("13:00")),
        (502, 1, at("14:00")),
    ]
    recalculation.recalculate_pending(
        seed_warehouse(warehouse, ledger=calculated + pending), date(2024, 1, 31), "%"
    ).result()
    assert sum(shuffled_counts) < 50
    flagged = [
        (1, 8.0, "Invalid entries"),
        (501, None, "Invalid entries"),
        (502, None, "Invalid entries"),
    ]
    expected = [
        (0, 2.0, None),
        (500, 2.0, None),
        *flagged,
        *((n, 8.0, None) for n in range(2, 500)),
    ]
    assert collect_rows(
        warehouse.read(LEDGER), "id", "worked_hours", "remarks"
    ) == sorted(expected)


def test_punches_are_not_reshuffled_after_error_annotation(
    warehouse, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if path.startswith(f"{warehouse.root}/{STAGING.name}/"):
            writer._df.explain()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    punches = [
        (1, at("09:00"), 7, None, "in", "MSSQL"),
        (2, at("17:00"), 7, None, "out", "MSSQL"),
    ]
    ledger_rows = [(1, 1, at("03:30"), at("11:30"))]
    seed_warehouse(
        warehouse,
        punches=punches,
        device_users=[(7, "E")],
        employees=[(1, "E", True)],
        ledger=ledger_rows,
    )
    loads.load_staged_punches(warehouse, "Site B").result()
    plan = capsys.readouterr().out
    assert plan and "REBALANCE" not in plan and "Join [id#" not in plan
    assert collect_rows(warehouse.read(STAGING), "id", "errors_desc") == [
        (1, "duplicate"),
        (2, None),
    ]


def test_error_annotation_by_date_matches_by_id_and_splits_skewed_dates(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(staging, "LOT_ROWS", 20)
    times = [at("09:00")] * 8 + [at("01-11 09:00"), None]
    punch_rows = [
        (n, times[n % 10], 7, None, "in", "MSSQL" if n % 7 else "KIOSK", None, "old")
        for n in range(600)
    ]
    reject_rows = [
        (n, time and time.date(), reason)
        for n, time, *_ in punch_rows[::3]
        for reason in ("b", None, "a")[: n % 4]
    ]
    punches_df = make_df(spread_spark, PUNCHES, punch_rows + punch_rows[:9])
    rejects_df = make_df(
        spread_spark, "punch_id bigint, punch_date date, reason string", reject_rows
    )
    by_date_df = staging.annotate_load_errors(
        punches_df, rejects_df, DATABASE_SOURCE, by_date=True
    )
    assert collect_rows(by_date_df) == collect_rows(
        staging.annotate_load_errors(punches_df, rejects_df, DATABASE_SOURCE)
    )
    assert _max_partition_size(by_date_df, spark_partition_id()) < 200


@pytest.mark.parametrize(
    ("labels", "inside"),
    [
        (["MSSQL_2024-01-10"], [0]),
        (["MSSQL_undated"], [2]),
        (["MSSQL_2024-01-11", "MSSQL_undated", "other_2024-01-10"], [1, 2, 3]),
        (["MSSQL", "other_undated"], [0, 1, 2, 5]),
    ],
)
def test_partition_predicate_matches_labels_and_is_never_null(spark, labels, inside):
    partition_keys = [
        (time, source)
        for source in ("MSSQL", None)
        for time in (at("09:00"), at("01-11 00:00"), None)
    ]
    punches_df = make_df(
        spark,
        PUNCHES,
        [
            (n, time, 7, None, "in", source)
            for n, (time, source) in enumerate(partition_keys)
        ],
    )
    assert collect_rows(punches_df.select("id", PUNCHES.in_partitions(labels))) == [
        (n, n in inside) for n in range(6)
    ]


def test_new_ids_are_consecutive_by_check_in_and_ties_span_partitions(spread_spark):
    epoch_seconds = col("id") % 2 * col("id")
    input_df = spread_spark.range(6000, numPartitions=12).select(
        timestamp_seconds(epoch_seconds).alias("check_in")
    )
    numbered_df = number_new_rows(LEDGER.conform(input_df), 10)
    ids, check_ins = zip(*collect_rows(numbered_df, "id", "check_in"), strict=True)
    assert ids == tuple(range(11, 6011)) and list(check_ins) == sorted(check_ins)
    assert _max_partition_size(numbered_df, input_file_name()) < 1500
