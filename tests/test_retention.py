"""Tests that erasing departed employees' badges is atomic across tables and leaves other records intact."""

from datetime import datetime

import pytest

from shiftledger.plans.job import FAILED
from shiftledger.plans.retention import erase_departed_badges
from shiftledger.sources import files
from shiftledger.sources.tables import DEVICE_USERS, ID_MAP, LEDGER, STAGING
from tests.support import at, collect_rows, seed_warehouse

CUTOFF = datetime(2024, 1, 1)
BEFORE_CUTOFF = "2023-12-31 23:59:59.999999"
# Employees 1 and 2 have left, 3 is active, and 4 has an unknown status.
EMPLOYEES = [(1, "A", False), (2, "B", False), (3, "C", True), (4, "D", None)]
MAPPINGS = [
    *[(10, 1, "MSSQL")] * 2,
    (10, 2, "MSSQL"),
    (10, None, "MSSQL"),
    (10, 3, "MSACCESS"),
    (11, 1, "KIOSK"),
    *(
        (person_id, employee_id, "MSSQL")
        for person_id, other_id in ((12, 4), (13, 99))
        for employee_id in (1, other_id)
    ),
    (14, 2, "MSSQL"),
    (15, 1, None),
    (None, 1, "MSSQL"),
]
PUNCHES = [
    (punch_id, at(time), person_id, None, "other", source)
    for punch_id, (time, person_id, source) in enumerate(
        [
            (BEFORE_CUTOFF, 10, "MSSQL"),
            (None, 10, "MSSQL"),
            ("09:00", 10, "MSACCESS"),
            ("09:00", 10, "mssql"),
            (BEFORE_CUTOFF, 11, "KIOSK"),
            ("09:00", 12, "MSSQL"),
            ("01-01 00:00", 14, "MSSQL"),
            (BEFORE_CUTOFF, 14, "MSSQL"),
            (BEFORE_CUTOFF, 15, None),
            (BEFORE_CUTOFF, None, "MSSQL"),
        ]
    )
]
DIRECTORY_ROWS = [(10, "A"), (10, "A"), (11, "other"), (None, "A")]


@pytest.fixture
def office(warehouse):
    records = {"id_map": MAPPINGS, "punches": PUNCHES, "device_users": DIRECTORY_ROWS}
    return seed_warehouse(
        warehouse, employees=EMPLOYEES, ledger=[(1, 1, at("04:00"))], **records
    )


def _read_table_rows(warehouse):
    return [
        collect_rows(warehouse.read(table))
        for table in (STAGING, ID_MAP, DEVICE_USERS, LEDGER)
    ]


def test_erasure_skips_shared_and_recent_badges_and_is_idempotent(office):
    staging, id_map, device_users, ledger = _read_table_rows(office)
    retained = [
        (12, "MSSQL", "shared", 1, 2, 0),
        (13, "MSSQL", "shared", 0, 2, 0),
        (14, "MSSQL", "recent", 2, 1, 0),
    ]
    erased = [(10, "MSSQL", "erased", 2, 4, 2), (11, "KIOSK", "erased", 1, 1, 0)]
    assert (
        collect_rows(erase_departed_badges(office, CUTOFF).result())
        == erased + retained
    )
    expected = [
        [row for row in staging if row[0] not in (0, 1, 4)],
        [
            row
            for row in id_map
            if (row[0], row[2]) not in ((10, "MSSQL"), (11, "KIOSK"))
        ],
        device_users[2:],
        ledger,
    ]
    assert _read_table_rows(office) == expected
    assert list(office.snapshot().folders(STAGING)) == [
        "MSSQL_2023-12-31",
        "other_2023-12-31",
    ]
    assert (
        collect_rows(erase_departed_badges(office, CUTOFF).result()) == retained
        and _read_table_rows(office) == expected
    )


def test_failed_erasure_leaves_all_tables_unchanged(office, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped with all files written but not yet published")

    rows_before = _read_table_rows(office)
    monkeypatch.setattr(files, "publish_text", fail_publish)
    assert (
        erase_departed_badges(office, CUTOFF).state == FAILED
        and _read_table_rows(office) == rows_before
    )
