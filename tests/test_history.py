"""Test that jobs and micro-batches are incremental: cost scales with the changed data, not the table history."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from shiftledger import TableFolder
from shiftledger.plans import loads
from shiftledger.sources.tables import LEDGER, PUNCHES, STAGING
from shiftledger.streaming import summaries
from shiftledger.streaming.sink import run_available_now
from tests.support import make_arrow_table, at, collect_rows, seed_warehouse

AS_OF = date(2024, 1, 31)
DATE_RANGE = date(2024, 1, 1), AS_OF
PATTERN = "%head%office%"
# Already processed rows from a much earlier month. The last one ends within DATE_RANGE and truncates a later row.
HISTORICAL_ROWS = [
    *(
        (
            20_000 + n,
            101,
            at("2021-06-01 04:30"),
            at("2021-06-01 12:30"),
            8.0,
            None,
            None,
            "Site B",
        )
        for n in range(9)
    ),
    (30_000, 200, at("2021-06-02 04:00"), at("05:00"), 1.0),
]
TRUNCATED_ROW = (30_001, 200, at("04:00"), at("08:00"), 4.0)


def _get_rewritten_partitions(warehouse, table, operation):
    """Run `operation` and return the table partitions that were written to a new directory."""
    before = warehouse.snapshot().folders(table)
    operation()
    return [
        partition
        for partition, paths in warehouse.snapshot().folders(table).items()
        if paths != before.get(partition)
    ]


def test_load_rewrites_only_staging_partitions_with_changed_errors(spark, warehouse):
    def make_punches(day):
        events = [("09:00", "in"), ("17:00", "out")]
        return [
            (2 * day + n, at(f"01-{day} {t}"), 7, None, direction, "MSSQL")
            for n, (t, direction) in enumerate(events)
        ]

    def run_load():
        return _get_rewritten_partitions(
            warehouse,
            STAGING,
            lambda: loads.load_staged_punches(warehouse, "Site B").result(),
        )

    existing_rows = [(1, 1, at("03:30"), at("11:30"))]
    seed_warehouse(
        warehouse,
        punches=make_punches(10) + make_punches(11),
        device_users=[(7, "E")],
        employees=[(1, "E", True)],
        ledger=existing_rows,
    )
    assert [run_load() for _ in range(3)] == [
        ["MSSQL_2024-01-10"],
        ["MSSQL_2024-01-11"],
        [],
    ]
    assert collect_rows(warehouse.read(STAGING), "id", "errors_desc") == list(
        zip(range(20, 24), ["duplicate", None] * 2)
    )


def test_small_batch_upserts_into_one_roll_call_partition(spark, warehouse, tmp_path):
    source_dir = tmp_path / "punches.parquet"
    source_dir.mkdir()

    def run_batch_and_count_rewrites(*batch):
        pq.write_table(
            make_arrow_table(PUNCHES, batch), source_dir / f"{batch[0][0]}.parquet"
        )
        stream = summaries.who_is_in(
            TableFolder(spark, str(tmp_path)).stream(PUNCHES), warehouse
        )
        return len(
            _get_rewritten_partitions(
                warehouse, summaries.ROLL_CALL, lambda: run_available_now(stream)
            )
        )

    assert (
        run_batch_and_count_rewrites(
            *((n, at("09:00"), n, None, "in", "MSSQL") for n in range(20_000))
        )
        == summaries.ROLL_CALL_PARTITIONS
    )
    for n in range(4):
        assert (
            run_batch_and_count_rewrites(
                (50_000 + n, at("17:00" if n % 2 else "08:00"), n, None, "out", "MSSQL")
            )
            == 1
        )
    partition_paths = warehouse.snapshot().folders(summaries.ROLL_CALL).values()
    stored_rows = [
        row for (path,) in partition_paths for row in pq.read_table(path).to_pylist()
    ]
    assert sorted((row["person_id"], row["on_site"]) for row in stored_rows) == [
        (n, n not in (1, 3)) for n in range(20_000)
    ]
