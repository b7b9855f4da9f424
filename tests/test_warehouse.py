"""Tests that warehouse transactions are atomic and modify only the specified partitions."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from shiftledger.plans.loads import load_staged_punches
from shiftledger.sources.database import Database
from shiftledger.sources.tables import ACCOUNTS, DEVICE_USERS, ID_MAP, PUNCHES
from shiftledger.sources.warehouse import ConcurrentChangeError
from tests.support import make_df, collect_rows, seed_warehouse, write_tables

MAPPINGS = [(1, 1, "MSSQL"), (2, 2, "MSACCESS"), (3, 3, "mssql"), (4, 4, None)]


def test_changes_are_visible_only_after_commit(spark, warehouse):
    seed_warehouse(warehouse)
    with warehouse.transaction() as txn:
        txn.append(ACCOUNTS, make_df(spark, ACCOUNTS, [("a",)]))
        txn.append(ID_MAP, make_df(spark, ID_MAP, MAPPINGS))
        assert (txn.read(ACCOUNTS).count(), warehouse.read(ACCOUNTS).count()) == (1, 0)
    assert (warehouse.read(ACCOUNTS).count(), warehouse.read(ID_MAP).count()) == (1, 4)
    assert warehouse.read(ID_MAP).schema == ID_MAP.schema


def test_aborted_transaction_leaves_only_orphaned_folders(spark, warehouse):
    seed_warehouse(warehouse, accounts=[("old",)])
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        txn.replace(ACCOUNTS, make_df(spark, ACCOUNTS, [("new",)]))
        raise KeyboardInterrupt
    assert collect_rows(warehouse.read(ACCOUNTS)) == [("old",)]
    assert len(warehouse.unused_folders(ACCOUNTS)) == 1


@pytest.mark.parametrize("attached", [True, False])
def test_replace_overwrites_only_specified_partitions_even_without_new_rows(
    spark, warehouse, attached
):
    seed_warehouse(warehouse, id_map=MAPPINGS)
    with warehouse.transaction() as txn:
        if not attached:
            txn.replace(ID_MAP, txn.read(ID_MAP))
        txn.replace(
            ID_MAP,
            make_df(spark, ID_MAP, [(5, 5, "MSSQL"), (6, 6, "elsewhere")]),
            ["MSSQL", "MSACCESS"],
        )
    assert collect_rows(warehouse.read(ID_MAP), "person_id") == [(3,), (4,), (5,)]
    assert collect_rows(warehouse.read(ID_MAP, ["MSSQL"]), "person_id") == [(5,)]
    assert len(warehouse.unused_folders(ID_MAP)) == (0 if attached else 2)


def test_reattaching_refreshes_only_unmodified_tables(spark, warehouse, tmp_path):
    seed_warehouse(warehouse, accounts=[("old",)], id_map=MAPPINGS)
    with warehouse.transaction() as txn:
        txn.append(ID_MAP, make_df(spark, ID_MAP, MAPPINGS))
    warehouse.attach_folder(write_tables(tmp_path, {"accounts": [("new",)]}))
    assert (collect_rows(warehouse.read(ACCOUNTS)), warehouse.read(ID_MAP).count()) == (
        [("new",)],
        8,
    )


def test_missing_inputs_raise_instead_of_reading_as_empty(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.attach_folder(str(tmp_path))
    with pytest.raises(LookupError, match="no device_users table"):
        load_staged_punches(warehouse, "Site B").result()


def test_earlier_snapshots_remain_readable(warehouse):
    for version in range(1, 21):
        with warehouse.transaction() as txn:
            txn.marks["version"] = version
        assert warehouse.snapshot().version == version
    assert warehouse.snapshot(7).marks == {"version": 7}


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(ConcurrentChangeError), warehouse.transaction() as slow_txn:
        slow_txn.marks["winner"] = "slow"
        with warehouse.transaction() as quick_txn:
            quick_txn.marks["winner"] = "quick"
    assert warehouse.snapshot().marks == {"winner": "quick"}


def test_empty_transaction_commits_nothing(warehouse):
    with warehouse.transaction():
        pass
    assert not Path(warehouse.root).exists()


def test_jdbc_reads_are_range_partitioned_for_tables_with_ids(spark, monkeypatch):
    captured_options = []

    def fake_load(_):
        if "query" in captured_options[-1]:
            return make_df(spark, "lowest int, highest int", [(5, 900)])
        return make_df(
            spark,
            f"{PUNCHES.ddl}, {DEVICE_USERS.ddl}".upper().replace("BIGINT", "INT"),
            [(5,)],
        )

    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **options: captured_options.append(options) or reader,
    )
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    # The JDBC URL and user are test placeholders.
    database = Database(
        spark,
        "jdbc:example://readers",
        {"punches": "door_log"},
        {"user": "reader"},
        connections=4,
    )

    assert database.read(PUNCHES).dtypes == make_df(spark, PUNCHES).dtypes
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": 4,
    }
    expected = {
        "dbtable": "door_log",
        "user": "reader",
        "preferTimestampNTZ": "true",
        **partition_options,
    }
    assert captured_options[-1].items() >= expected.items()
    assert collect_rows(database.read(PUNCHES), "id") == [(5,)]
    database.read(DEVICE_USERS)
    assert (
        captured_options[-1]["dbtable"] == "device_users"
        and "partitionColumn" not in captured_options[-1]
    )
