"""Staging table transformations. Each source system manages its own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, when, xxhash64

from shiftledger.functions.clock import date_of
from shiftledger.functions.kinds import is_from_source, is_from_known_source
from shiftledger.policy import Source
from shiftledger.scaling.joins import lookup_join
from shiftledger.sources.tables import PUNCHES, TableReader

# Dates with more punches than this are salted into multiple buckets to spread them across tasks.
LOT_ROWS = 200_000


def scan_punches(origin: TableReader, source: Source) -> DataFrame:
    """Read one source's punches from a folder, database or warehouse. The filter is pushed down to the scan."""
    return origin.read(PUNCHES).filter(col("data_source") == source.name)


def replace_source_rows(table: DataFrame, rows: DataFrame, source: Source) -> DataFrame:
    """Replace one source's rows in staging or the identity map. Rows with a null source are preserved."""
    return table.filter(~is_from_source(source)).unionByName(rows)


def count_punches_by_day(punches: DataFrame) -> DataFrame:
    """Count punches per source, person and date, ignoring unknown sources."""
    return (
        punches.filter(is_from_known_source())
        .groupBy(
            "data_source", "person_id", date_of("log_date_time").alias("punch_date")
        )
        .agg(count("*").alias("punch_count"))
    )


def clear_load_errors(punches: DataFrame, source: Source) -> DataFrame:
    """Clear the errors that earlier loads recorded on one source's punches."""
    return punches.withColumn(
        "errors_desc", when(~is_from_source(source), col("errors_desc"))
    )


def annotate_load_errors(
    punches: DataFrame, rejects: DataFrame, source: Source, by_date: bool = False
) -> DataFrame:
    """Overwrite the source's errors, recording each rejected session's `reason` on its opening punch.

    If a punch has multiple reasons, the first in alphabetical order is used. With `by_date`, `rejects` must
    include `punch_date`, and the result is clustered by date so it can be written without another shuffle.
    """
    reasons = rejects.withColumnRenamed("punch_id", "id")
    if by_date:
        annotated = _with_reasons_by_date(punches, reasons)
    else:
        annotated = punches.join(
            reasons.groupBy("id").agg(F.min("reason").alias("reason")), "id", "left"
        )
    error = when(is_from_source(source), col("reason")).otherwise(col("errors_desc"))
    return annotated.withColumn("errors_desc", error).select(*punches.columns)


def _with_reasons_by_date(punches: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add each punch's first `reason`. Unlike a join, a window preserves the salted date partitioning."""
    dated_punches = punches.withColumn("punch_date", date_of("log_date_time"))
    bucket_counts = dated_punches.groupBy("punch_date").agg(
        ceil(count("*") / LOT_ROWS).alias("lots")
    )
    valid_reasons = reasons.select("id", "punch_date", "reason").dropna(
        subset=["id", "reason"]
    )
    combined = lookup_join(
        dated_punches.unionByName(valid_reasons, allowMissingColumns=True),
        broadcast(bucket_counts),
        ["punch_date"],
        "inner",
    )
    salted = combined.withColumn(
        "lot", F.hash("punch_date", pmod(xxhash64("id"), "lots"))
    ).repartition("lot")
    first_reason = F.min("reason").over(Window.partitionBy("id", "lot"))
    return salted.withColumns(
        {"is_punch": col("reason").isNull(), "reason": first_reason}
    ).filter("is_punch")
