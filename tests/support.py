"""Helpers for building test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftledger import Warehouse
from shiftledger.sources.tables import INPUT_TABLES, Table

Rows = Iterable[tuple | dict]


def at(text: str | None) -> datetime | None:
    """Parse `09:30`, `01-11 09:30` or a full timestamp. Omitted date parts default to 2024-01-10, a Wednesday."""
    if text is None:
        return None
    day, _, time = text.rpartition(" ")
    return datetime.fromisoformat(f"{'2024-01-10'[: 10 - len(day)]}{day} {time}")


def make_arrow_table(table: Table | str, rows: Rows) -> pa.Table:
    """Build an Arrow table for a `Table` or DDL string from dicts or tuples in column order. Omitted columns are null."""
    schema = to_arrow_schema(_resolve_schema(table))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table | str, rows: Rows = ()) -> DataFrame:
    """Build a DataFrame from the same inputs as `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table, rows), _resolve_schema(table))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, ())),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def seed_warehouse(warehouse: Warehouse, **tables: Rows) -> Warehouse:
    """Write the input tables and attach them to the warehouse."""
    input_dir = Path(f"{warehouse.root}-inputs")
    input_dir.mkdir()
    warehouse.attach_folder(write_tables(input_dir, tables))
    return warehouse


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match exactly, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def _resolve_schema(table: Table | str) -> StructType:
    return StructType.fromDDL(table) if isinstance(table, str) else table.schema


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [tuple(v) if isinstance(v, list) else v for v in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))
