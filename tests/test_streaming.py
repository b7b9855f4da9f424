"""Tests that streaming output matches the batch result despite out-of-order input and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shiftledger import TableFolder, Warehouse
from shiftledger.operators.identity import map_ids_from_directory
from shiftledger.plans.loads import EXPORT_QUARANTINE
from shiftledger.queries import exports_sql, loads_sql, sessions_sql, streams_sql
from shiftledger.sources.tables import (
    DEVICE_USERS,
    EMPLOYEES,
    EXPORT_LINES,
    ID_MAP,
    LEAVES,
    LEDGER,
    PUNCHES,
)
from shiftledger.streaming import (
    checkouts,
    intake,
    leave_watch,
    ledger_feed,
    sessions,
    summaries,
)
from shiftledger.streaming.sink import run_available_now
from tests.support import (
    make_arrow_table,
    assert_same_table,
    at,
    collect_rows,
    run_sql,
    seed_warehouse,
)


def _build_employee_sessions(punches, warehouse):
    id_map_df = map_ids_from_directory(
        warehouse.read(DEVICE_USERS), warehouse.read(EMPLOYEES)
    )
    return sessions.build_employee_sessions_writer(punches, id_map_df, warehouse)


def _detect_punches_during_leave(punches, leaves, warehouse):
    return leave_watch.build_punches_during_leave_writer(
        punches, leaves, warehouse.read(ID_MAP), warehouse
    )


# Maps each stream to its source tables and its (output table, expected-result SQL) pairs.
STREAM_CASES = {
    intake.export_intake: (
        [EXPORT_LINES],
        [
            (intake.EXPORT_INTAKE, exports_sql.VALID_LINE_PUNCHES),
            (EXPORT_QUARANTINE, exports_sql.INVALID_LINES),
        ],
    ),
    ledger_feed.exports_to_ledger: (
        [EXPORT_LINES],
        [
            (LEDGER, loads_sql.LEDGER_AFTER_INGESTION),
            (EXPORT_QUARANTINE, exports_sql.INVALID_LINES),
        ],
    ),
    intake.dedup_punches: (
        [PUNCHES],
        [(intake.READER_EVENTS, streams_sql.READER_EVENTS)],
    ),
    _build_employee_sessions: (
        [PUNCHES],
        [(sessions.EMPLOYEE_SESSIONS, sessions_sql.EMPLOYEE_SESSIONS)],
    ),
    summaries.door_traffic: (
        [PUNCHES],
        [(summaries.DOOR_TRAFFIC, streams_sql.DOOR_TRAFFIC)],
    ),
    summaries.who_is_in: ([PUNCHES], [(summaries.ROLL_CALL, streams_sql.ROLL_CALL)]),
    summaries.daily_summary: (
        [LEDGER],
        [(summaries.DAILY_SUMMARY, streams_sql.DAILY_TOTALS)],
    ),
    checkouts.missing_checkouts: (
        [PUNCHES],
        [(checkouts.CHECKOUT_ALERTS, streams_sql.CHECKOUT_ALERTS)],
    ),
    _detect_punches_during_leave: (
        [PUNCHES, LEAVES],
        [(leave_watch.PUNCHES_DURING_LEAVE, streams_sql.PUNCHES_DURING_LEAVE)],
    ),
}


@dataclass(frozen=True)
class _FaultInjectingWarehouse(Warehouse):
    """Fails a micro-batch just before the warehouse commit, or after it but before Spark records the commit."""

    published: bool

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
            if not self.published:
                raise OSError("stopped")
        raise OSError("stopped")


def _write_feed_file(feed_dir, table, file_stem, arrow_table):
    folder = feed_dir / f"{table.name}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(arrow_table, folder / f"{file_stem}.parquet")


def _run_stream_in_shuffled_batches(spark, odd_dir, folder, stream):
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    source = TableFolder(spark, str(folder))
    warehouse.attach_folder(odd_dir)
    source_tables, _ = STREAM_CASES[stream]
    for batch_index, fail_after_commit in enumerate([None, False, True]):
        for table in source_tables:
            source_data = pq.read_table(f"{odd_dir}/{table.name}.parquet")
            shuffled_indices = random.Random(table.name).sample(
                range(len(source_data)), len(source_data)
            )
            _write_feed_file(
                folder,
                table,
                batch_index,
                source_data.take(shuffled_indices[batch_index::3]),
            )
        if fail_after_commit is not None:
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_available_now(
                    stream(
                        *map(source.stream, source_tables),
                        _FaultInjectingWarehouse(
                            spark, warehouse.root, fail_after_commit
                        ),
                    )
                )
        run_available_now(stream(*map(source.stream, source_tables), warehouse))
    return warehouse


@pytest.fixture(scope="module")
def fed(spark, odd_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            stream: pool.submit(
                _run_stream_in_shuffled_batches,
                spark,
                odd_dir,
                tmp_path_factory.mktemp("feed"),
                stream,
            )
            for stream in STREAM_CASES
        }


@pytest.mark.parametrize("stream", STREAM_CASES)
def test_stream_matches_batch_result_with_out_of_order_input_and_restarts(
    stream, fed, odd_dir
):
    for table, expected_sql in STREAM_CASES[stream][1]:
        expected = run_sql(expected_sql, odd_dir)
        assert_same_table(
            fed[stream].result().read(table).select(*expected.column_names).toArrow(),
            expected,
        )


def test_alerts_fire_after_deadline_and_are_retracted_by_late_arriving_checkout(
    spark, warehouse, tmp_path
):
    batches = [
        ([(1, "20:00", 7, "in"), (2, "01-11 12:00", 8, "out")], []),
        ([(3, "01-20 09:00", 9, "in")], [1]),
        ([(4, "22:00", 8, "in"), (5, "01-11 12:00:00.000001", 7, "out")], [1]),
        ([(6, "01-11 12:00", 7, "out"), (7, "03-01 09:00", 8, "out")], [3]),
    ]
    for batch_index, (events, expected_punch_ids) in enumerate(batches):
        punches = [
            (punch_id, at(time), person_id, None, direction, "MSSQL")
            for punch_id, time, person_id, direction in events
        ]
        _write_feed_file(
            tmp_path, PUNCHES, batch_index, make_arrow_table(PUNCHES, punches)
        )
        run_available_now(
            checkouts.missing_checkouts(
                TableFolder(spark, str(tmp_path)).stream(PUNCHES), warehouse
            )
        )
        assert collect_rows(warehouse.read(checkouts.CHECKOUT_ALERTS), "punch_id") == [
            (punch_id,) for punch_id in expected_punch_ids
        ]


def test_later_export_lines_map_person_to_employee_and_update_sessions(
    spark, warehouse, tmp_path
):
    seed_warehouse(
        warehouse,
        employees=[(1, "E1", True)],
        ledger=[(5, 1, at("04:00"), None, None, None, None, "A")],
    )
    existing_row = (5, at("04:00"), None)
    next_day_row = (None, at("01-11 04:00"), None)
    batches = [
        (2, "10 09:30", "", "In", [existing_row]),
        (
            9,
            "11 09:30",
            "E1",
            "In",
            [existing_row, (None, at("04:00"), None), next_day_row],
        ),
        (
            4,
            "10 17:30",
            "",
            "Out",
            [existing_row, (None, at("04:00"), at("12:00")), next_day_row],
        ),
        (
            3,
            "10 10:30",
            "",
            "In",
            [existing_row, (None, at("05:00"), at("12:00")), next_day_row],
        ),
    ]
    for line_number, time, employee_code, direction, expected in batches:
        line = (
            "a.csv",
            line_number,
            "A",
            f"2024-01-{time}:00,7,{employee_code},,,,,,main door {direction},,",
        )
        _write_feed_file(
            tmp_path, EXPORT_LINES, line_number, make_arrow_table(EXPORT_LINES, [line])
        )
        run_available_now(
            ledger_feed.exports_to_ledger(
                TableFolder(spark, str(tmp_path)).stream(EXPORT_LINES), warehouse
            )
        )
        assert (
            collect_rows(warehouse.read(LEDGER), "id", "check_in", "check_out")
            == expected
        )


def test_duplicate_from_second_badge_replaces_retracted_session(
    spark, warehouse, tmp_path
):
    seed_warehouse(warehouse, employees=[(1, "E1", True)])
    full_day_punches = [("09:30", "In"), ("17:30", "Out")]
    batches = [
        ("b.csv", 8, "B", full_day_punches, [(at("12:00"), "B")]),
        ("a.csv", 7, "A", full_day_punches, [(at("12:00"), "A")]),
        ("c.csv", 7, "A", [("18:30", "Out")], [(at("12:00"), "B"), (at("13:00"), "A")]),
    ]
    for file_name, person_id, facility, punches, expected in batches:
        csv_lines = (
            f"2024-01-10 {time}:00,{person_id},E1,,,,,,main door {direction},,"
            for time, direction in punches
        )
        lines = [
            (file_name, line_number, facility, text)
            for line_number, text in enumerate(csv_lines, 2)
        ]
        _write_feed_file(
            tmp_path, EXPORT_LINES, file_name, make_arrow_table(EXPORT_LINES, lines)
        )
        run_available_now(
            ledger_feed.exports_to_ledger(
                TableFolder(spark, str(tmp_path)).stream(EXPORT_LINES), warehouse
            )
        )
        assert collect_rows(warehouse.read(LEDGER), "check_out", "facility") == expected
