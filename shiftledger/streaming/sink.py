"""An exactly-once `foreachBatch` sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.scaling.scratch import scratch_scope
from shiftledger.sources.warehouse import Transaction, Warehouse


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch(txn, batch_df)` for each micro-batch.

    The batch ID is committed atomically with the table changes, which makes writes idempotent. If Spark
    replays the last batch after a restart and its ID is already committed, it is not applied again.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
            last_batch_ids = txn.marks.setdefault("streams", {})
            if batch_id > last_batch_ids.get(name, -1):
                process_batch(txn, batch_df)
                last_batch_ids[name] = batch_id
            else:
                # Force evaluation, because Spark's state store only advances when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_dir)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
