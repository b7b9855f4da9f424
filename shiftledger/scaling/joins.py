"""Join helpers that handle key skew and broadcast only small inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_BROADCAST_ROWS = 500_000


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if they are within the limit, or a sort-merge hint otherwise.

    Use this for join inputs whose size Spark would badly underestimate. Its estimates are based on
    file size, which ignores explodes and understates highly compressible data.
    """
    return rows.hint("broadcast" if rows.count() <= MAX_BROADCAST_ROWS else "merge")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on key columns of the same name using null-safe equality.

    Adaptive query execution splits a skewed key only when both inputs come directly from a shuffle.
    A lookup table aggregated by the plain join key does not, because the join reuses its partitioning.
    Null-safe keys hash differently, so skew handling still applies, at the cost of reshuffling `lookup`.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in `other`. Handles key skew on either side."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not exist in `other`. Handles key skew on either side."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_anti")
