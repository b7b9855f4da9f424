"""Explode ranges of any length in chunks. A row ending on 9999-12-31 spans millions of days and even more hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence

# A multiple of 7, so that every full chunk of dates contains each weekday equally often.
CHUNK_STEPS = 7 * 585


def explode_into_chunks(rows: DataFrame, num_steps: Column) -> DataFrame:
    """Explode each row's `num_steps` into chunks of up to `CHUNK_STEPS`, with the chunk offset in `steps_before`.

    Chunks of long ranges are repartitioned across tasks. Rows that fit in one chunk are not shuffled.
    """
    needs_chunking = num_steps > CHUNK_STEPS
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_offsets = sequence(lit(0), num_steps - 1, lit(CHUNK_STEPS))
    chunks = (
        rows.filter(needs_chunking)
        .withColumn("steps_before", explode(chunk_offsets))
        .repartition(num_partitions)
    )
    return rows.filter(~needs_chunking).withColumn("steps_before", lit(0)).union(chunks)
