"""Read tables from a punch reader system's database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources.tables import Table


@dataclass(frozen=True)
class Database:
    """A JDBC data source. The vendor's JDBC driver jar must be on Spark's classpath.

    Attributes:
        relations: Maps a table name to its name in the database, if different, or to an aliased subquery.
        options: Additional JDBC options, such as `user` and `password`.
        connections: Number of id-range partitions to read in parallel per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, table: Table) -> DataFrame:
        """Read the table and conform it to its declared schema. Filters are pushed down to the database."""
        relation = self.relations.get(table.name, table.name)
        partition_options = (
            self._id_ranges(relation) if "id" in table.schema.names else {}
        )
        return table.conform(
            self._load(dbtable=relation, **partition_options).select(
                *table.schema.names
            )
        )

    def _id_ranges(self, relation: str) -> dict[str, str | int]:
        min_id, max_id = self._load(
            query=f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {relation}"
        ).first()
        if min_id is None:
            return {}
        return {
            "partitionColumn": "id",
            "lowerBound": int(min_id),
            "upperBound": int(max_id),
            "numPartitions": self.connections,
        }

    def _load(self, **read_options: str | int) -> DataFrame:
        # Punch reader timestamps have no time zone, so read them as NTZ to avoid session time zone conversion.
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return (
            self.spark.read.format("jdbc")
            .options(**{**defaults, **self.options, **read_options})
            .load()
        )
