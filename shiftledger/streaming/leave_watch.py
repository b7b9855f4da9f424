"""Streaming detection of punches recorded while the badge's owner is on approved leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.functions.clock import date_of, to_utc
from shiftledger.operators.leave import APPROVED
from shiftledger.policy import DEFAULT_POLICY, Policy
from shiftledger.scaling.joins import with_join_hint
from shiftledger.sources.tables import Table
from shiftledger.sources.warehouse import Transaction, Warehouse
from shiftledger.streaming.sink import build_warehouse_writer

PUNCHES_DURING_LEAVE = Table(
    "punches_during_leave",
    "punch_id bigint, leave_id bigint, employee_id bigint, log_date_time timestamp_ntz, facility string",
)
SEEN_PUNCHES = Table(
    "punches_during_leave_punches",
    "punch_id bigint, employee_id bigint, log_date_time timestamp_ntz, facility string, utc_time timestamp_ntz, "
    "utc_date date",
    partition="utc_date",
    gather=True,
)
SEEN_LEAVES = Table(
    "punches_during_leave_requests",
    "leave_id bigint, employee_id bigint, date_from timestamp_ntz, date_to timestamp_ntz",
    partition="trunc(CAST(date_to AS DATE), 'year')",
)


def build_punches_during_leave_writer(
    punches: DataFrame,
    leaves: DataFrame,
    id_map: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
) -> DataStreamWriter:
    """Build a writer that appends punches made during the badge owner's approved leave to `PUNCHES_DURING_LEAVE`.

    Either side of the join may arrive first. New punches are joined to all leave requests, and new requests
    only to punches from earlier batches, so each match is emitted exactly once.
    """
    badge_keys = ["person_id", "data_source"]
    badge_owners = id_map.select(*badge_keys, "employee_id").dropna().distinct()
    punch_events = punches.select(
        col("id").alias("punch_id"), *badge_keys, "log_date_time", "facility"
    )
    approved_leaves = leaves.filter(
        (col("leave_state") == APPROVED) & (col("date_from") < col("date_to"))
    ).select(col("id").alias("leave_id"), "employee_id", "date_from", "date_to")
    combined_stream = punch_events.dropna(
        subset=[*badge_keys, "log_date_time"]
    ).unionByName(approved_leaves.dropna(), allowMissingColumns=True)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_leaves = txn.append(
            SEEN_LEAVES, batch_df.filter(col("leave_id").isNotNull())
        )
        new_leave_dates = _explode_leave_dates(
            new_leaves, list(txn.folders(SEEN_PUNCHES))
        )
        existing_punches = txn.read_alongside(SEEN_PUNCHES, new_leave_dates)

        employee_punches = (
            batch_df.select(*punch_events.columns)
            .join(badge_owners, badge_keys)
            .withColumn("utc_time", to_utc("log_date_time", policy))
        )
        new_punches = txn.append(
            SEEN_PUNCHES, employee_punches.withColumn("utc_date", date_of("utc_time"))
        )
        all_leave_dates = _explode_leave_dates(
            txn.read(SEEN_LEAVES), SEEN_PUNCHES.partitions_of(new_punches)
        )

        matches = _join_punches_to_leaves(new_punches, all_leave_dates).unionByName(
            _join_punches_to_leaves(existing_punches, new_leave_dates)
        )
        txn.append(PUNCHES_DURING_LEAVE, matches)

    return build_warehouse_writer(
        combined_stream, warehouse, PUNCHES_DURING_LEAVE.name, process_batch
    )


def _explode_leave_dates(leaves: DataFrame, punch_dates: list[str]) -> DataFrame:
    """Explode each leave request into one row per UTC date, clipped to the range of `punch_dates`.

    Adding the date to the join key means a punch is only compared with requests that cover its date.
    """
    min_date, max_date = (
        lit(agg_fn(punch_dates, default=None)).cast("date") for agg_fn in (min, max)
    )
    leave_start = date_of("date_from")
    leave_end = date_of("date_to")
    dates = sequence(greatest(leave_start, min_date), least(leave_end, max_date))
    return leaves.filter(
        (leave_start <= max_date) & (leave_end >= min_date)
    ).withColumn("utc_date", explode(dates))


def _join_punches_to_leaves(punches: DataFrame, leave_dates: DataFrame) -> DataFrame:
    is_during_leave = (col("utc_time") >= col("date_from")) & (
        col("utc_time") < col("date_to")
    )
    return PUNCHES_DURING_LEAVE.conform(
        punches.join(with_join_hint(leave_dates), ["employee_id", "utc_date"]).filter(
            is_during_leave
        )
    )
