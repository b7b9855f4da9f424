"""Export tables as plain CSV files for consumers outside the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftledger.sources import files
from shiftledger.sources.tables import Table

# Preserve strings exactly, including leading and trailing whitespace, quotes and line breaks.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark reads both as null by default.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\0",
}


def write_csv_folders(
    table: Table,
    rows: DataFrame,
    folder: str,
    partition_column: str,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Export all or selected partitions to `partition_column=LABEL` folders and return the rows read back.

    Each partition is written atomically. Partitions that already contain the same rows are skipped,
    so the export is idempotent and can be rerun or resumed without creating duplicates.

    Raises:
        FileExistsError: If a partition was already exported with different rows. Exported files
            belong to the consumer, so they are never deleted.
    """
    spark = rows.sparkSession
    prefix = f"{partition_column}="

    def read_partitions(labels: Sequence[str]) -> DataFrame:
        paths = [f"{folder}/{prefix}{label}" for label in labels]
        return (
            spark.read.csv(paths, table.ddl, **_READ_OPTIONS)
            if paths
            else table.empty(spark)
        )

    def list_partition_labels(parent: str) -> list[str]:
        names = files.list_names(spark, parent) if files.exists(spark, parent) else []
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    existing_labels = [
        label
        for label in list_partition_labels(folder)
        if partitions is None or label in partitions
    ]
    if existing_labels:
        existing_rows = read_partitions(existing_labels)
        incoming_rows = rows.filter(table.in_partitions(existing_labels))
        if conflicting_labels := table.partitions_of(
            existing_rows.exceptAll(incoming_rows).union(
                incoming_rows.exceptAll(existing_rows)
            )
        ):
            raise FileExistsError(
                f"{folder} holds other rows for {', '.join(conflicting_labels)}: clear those, or use a new one"
            )

    rows_to_write = rows.filter(~table.in_partitions(existing_labels)).withColumn(
        partition_column, table.label()
    )
    writer = (
        rows_to_write.hint("rebalance", partition_column)
        .write.partitionBy(partition_column)
        .options(**files.NO_SUCCESS_MARKER_OPTIONS)
    )
    with files.draft_in(spark, folder) as staging_folder:
        writer.csv(staging_folder, **_WRITE_OPTIONS)
        new_labels = list_partition_labels(staging_folder)
    return read_partitions([*existing_labels, *new_labels])
