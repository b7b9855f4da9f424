"""Connected components of linked documents: union-find per partition, then joins to merge across partitions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shiftledger.llm.tasks import ship_library
from shiftledger.scaling.components import component_roots

MAX_FOREST_NODES = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each document to the lowest id in its component, given edges `(high, low)` with `high > low`.

    The result is also an edge table. Component roots have no row of their own.
    """
    ship_library(edges.sparkSession)
    # Sort so that a task retried after executor loss produces the same star graphs.
    sorted_edges = (
        edges.select("high", "low")
        .hint("rebalance", "low")
        .sortWithinPartitions("low", "high")
    )
    star_edges = sorted_edges.mapInArrow(_contract_edges, "high bigint, low bigint")
    return component_roots(star_edges).toDF("high", "low")


def with_component(
    df: DataFrame, components: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Add `component_id`, the lowest id in the component of the document identified by `id_col`."""
    joined_df = df.join(components, col(id_col) == col("high"), "left")
    return joined_df.withColumn("component_id", coalesce("low", id_col)).drop(
        "high", "low"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges with one from each node to its root, flushing the forest when it reaches the size limit."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [pa.array(nodes, pa.int64()), pa.array(map(find, nodes), pa.int64())]
        parents.clear()
        return pa.record_batch(columns, ["high", "low"])

    for batch in batches:
        for high, low in zip(
            batch["high"].to_pylist(), batch["low"].to_pylist(), strict=True
        ):
            min_root, max_root = sorted((find(high), find(low)))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= MAX_FOREST_NODES:
            yield flush()
    yield flush()
