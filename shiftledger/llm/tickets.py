"""Seeded per-row random keys that handle duplicate and null input keys. Uses only Spark expressions.

Hashing the key alone would send all rows with that key to one task. A random generator would give
different values when a failed task is retried, dropping or duplicating rows. Instead, rows that
share a key get a row number, which is hashed with the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shiftledger.llm.frames import compute_partition_offsets, store
from shiftledger.scaling.joins import with_join_hint

# Approximate number of rows per salt bucket (lane) when numbering duplicates.
LANE_ROWS = 4096


def with_random_keys(
    rows: DataFrame, key: Sequence[str], content_col: str, seed: int = 0
) -> DataFrame:
    """Return `(row, ticket)`: each row as a struct, with an effectively independent 64-bit random key.

    The random keys do not depend on partitioning, though rows with equal `key` and `content_col` values
    may swap theirs. Duplicate detection reads only the key columns, and only duplicate rows are numbered.
    """
    hashed_df = rows.select(
        struct("*").alias("row"), xxhash64(lit(seed), *key).alias("ticket")
    )
    duplicate_keys = hashed_df.groupBy("ticket").count().filter("count > 1")
    max_count = duplicate_keys.agg(F.max("count")).first()[0]
    if max_count is None:
        return hashed_df
    duplicate_keys = with_join_hint(store(duplicate_keys.select("ticket")))
    content_hash = xxhash64("ticket", col("row")[content_col])
    duplicates_df = hashed_df.join(duplicate_keys, "ticket", "left_semi").withColumn(
        "ticket", content_hash
    )
    return _rehash_duplicates(duplicates_df, max_count // LANE_ROWS + 1).unionByName(
        hashed_df.join(duplicate_keys, "ticket", "left_anti")
    )


def _rehash_duplicates(duplicates_df: DataFrame, lanes: int) -> DataFrame:
    """Rehash each `ticket` with its row number among the rows that share it."""
    # Materialize the serial numbers so they stay stable across task retries.
    materialized_df = store(
        duplicates_df.withColumn("serial", monotonically_increasing_id())
    )
    salted_df = materialized_df.withColumn("lane", pmod(xxhash64("serial"), lit(lanes)))
    lane_row_number = row_number().over(
        Window.partitionBy("ticket", "lane").orderBy("serial")
    )
    with_offsets = salted_df.join(
        compute_partition_offsets(salted_df, "lane", lanes, "ticket"),
        ["ticket", "lane"],
    )
    return with_offsets.select(
        "row", xxhash64("ticket", col("start") + lane_row_number).alias("ticket")
    )
