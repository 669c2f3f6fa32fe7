"""Merge full snapshots into type 1 and type 2 slowly changing dimensions (SCD).

Both merges accept any number of snapshots at once. A member's existing row is treated as an
observation in snapshot number 0, or -1 if it is soft-deleted, so a backlog takes no more
shuffles than a single day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from debitwatch.functions.times import OPEN_END_DATE, timestamp_literal
from debitwatch.operators.snapshots import (
    member_history_window,
    snapshot_date,
    snapshot_no,
    with_transitions,
)
from debitwatch.schemas import COUNT, DAY, FLAG, TEXT, TIME, columns

SCD1_AUDIT_SCHEMA = columns(
    create_dt=TIME,
    update_dt=TIME,
    is_deleted=FLAG,
    first_seen=DAY,
    last_seen=DAY,
    deleted_on=DAY,
    times_deleted=COUNT,
    outcome=TEXT,
)
SCD2_AUDIT_SCHEMA = columns(effective_from=DAY, effective_to=DAY, is_current=FLAG)


def scd1_merge(
    target: DataFrame,
    snapshots: DataFrame,
    key: str,
    audit_times: Mapping[date, datetime],
    apply_deletions: bool = True,
) -> DataFrame:
    """Insert new members, overwrite changed ones, and soft-delete missing ones.

    Args:
        target: the existing dimension: the key, the attributes and ``SCD1_AUDIT_SCHEMA``.
        snapshots: the new snapshots, as returned by ``deduplicate_snapshots``.
        key: the business key column.
        audit_times: the audit timestamp of each new snapshot, by date.
        apply_deletions: if false, perform a plain upsert that does not delete missing members.

    Returns the dimension as of the last snapshot. Rows are never removed, so old facts still
    join. ``outcome`` records the last snapshot's effect on the member.
    """
    dates = sorted(audit_times)
    attribute_names = _get_attribute_names(target, key, SCD1_AUDIT_SCHEMA)
    existing = target.select(
        key,
        F.when(F.col("is_deleted"), -1).otherwise(0).alias("snapshot_no"),
        F.struct(*attribute_names).alias("attributes"),
        F.struct(*SCD1_AUDIT_SCHEMA.names).alias("stored"),
    )
    members = _summarize_members(
        _union_observations(existing, snapshots, key, dates), key, apply_deletions
    )
    audit_columns = _build_scd1_audit_columns(audit_times, apply_deletions)
    return members.select(
        key,
        "attributes.*",
        *(audit_columns[n].alias(n) for n in SCD1_AUDIT_SCHEMA.names),
    )


def to_scd1(members: DataFrame, schema: StructType) -> DataFrame:
    """Convert the members of an insert-only dimension to SCD type 1, preserving ``create_dt``."""
    audit_columns = {
        "create_dt": F.col("create_dt"),
        "update_dt": timestamp_literal(OPEN_END_DATE),
        "is_deleted": F.lit(False),
        "first_seen": F.col("batch_date"),
        "last_seen": F.col("batch_date"),
        "deleted_on": F.lit(None),
        "times_deleted": F.lit(0),
        "outcome": F.lit("unchanged"),
    }
    typed_columns = (
        audit_columns[field.name].cast(field.dataType) for field in SCD1_AUDIT_SCHEMA
    )
    return members.select(schema.names[0], "attributes.*", *typed_columns).toDF(
        *schema.names
    )


def _build_scd1_audit_columns(
    audit_times: Mapping[date, datetime], apply_deletions: bool
) -> dict[str, Column]:
    """Build a summarized member's audit columns, keeping stored values the snapshots don't set."""
    dates = sorted(audit_times)
    timestamps = F.array(*(timestamp_literal(audit_times[day]) for day in dates))

    def get_audit_time(snapshot_number: Column) -> Column:
        return F.get(timestamps, snapshot_number - 1)

    last_no = F.col("last_no")
    is_deleted = (last_no < len(dates)) & F.lit(apply_deletions)
    deleted_in = F.when(is_deleted & (last_no >= 0), last_no + 1)
    updated_in = F.coalesce(deleted_in, "touched_no")
    return {
        "create_dt": F.coalesce("stored.create_dt", get_audit_time(F.col("first_no"))),
        "update_dt": F.coalesce(
            get_audit_time(updated_in),
            "stored.update_dt",
            timestamp_literal(OPEN_END_DATE),
        ),
        "is_deleted": is_deleted,
        "first_seen": F.coalesce(
            "stored.first_seen", snapshot_date(dates, F.col("first_no"))
        ),
        "last_seen": F.coalesce(snapshot_date(dates, last_no), "stored.last_seen"),
        "deleted_on": F.when(
            is_deleted,
            F.coalesce(snapshot_date(dates, deleted_in), "stored.deleted_on"),
        ),
        "times_deleted": F.coalesce("stored.times_deleted", F.lit(0))
        + F.col("undone_deletions")
        + deleted_in.isNotNull().cast("long"),
        "outcome": F.when(~is_deleted, F.col("last_event"))
        .when(deleted_in == len(dates), "deleted")
        .otherwise("still_deleted"),
    }


def _summarize_members(
    observations: DataFrame, key: str, apply_deletions: bool
) -> DataFrame:
    """Return one row per member with its stored state, latest attributes and change summary."""
    snapshot_number = F.col("snapshot_no")
    is_restored = F.col("has_returned") & F.lit(apply_deletions)
    event = (
        F.when(F.col("is_first"), "inserted")
        .when(is_restored, "restored")
        .when(F.col("has_changed"), "updated")
        .otherwise("unchanged")
    )
    # If the member is soft-deleted in the target, that deletion has already been counted.
    already_counted = (F.min(snapshot_number) < 0) & (F.max(snapshot_number) > 0)
    return observations.groupBy(key).agg(
        F.max_by("attributes", snapshot_number).alias("attributes"),
        F.max_by(event, snapshot_number).alias("last_event"),
        F.min_by("stored", snapshot_number).alias("stored"),
        F.min(snapshot_number).alias("first_no"),
        F.max(snapshot_number).alias("last_no"),
        F.max(F.when(is_restored | F.col("has_changed"), snapshot_number)).alias(
            "touched_no"
        ),
        (F.count_if(is_restored) - already_counted.cast("long")).alias(
            "undone_deletions"
        ),
    )


def scd2_merge(
    target: DataFrame, snapshots: DataFrame, key: str, dates: Sequence[date]
) -> DataFrame:
    """Close the versions of changed or missing members, and insert new versions.

    Args:
        target: the existing history: the key, the attributes and ``SCD2_AUDIT_SCHEMA``.
        snapshots: the new snapshots, as returned by ``deduplicate_snapshots``.
        key: the business key column.
        dates: the dates of the new snapshots, in order.

    A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive). Closed
    versions pass through without a shuffle.
    """
    attribute_names = _get_attribute_names(target, key, SCD2_AUDIT_SCHEMA)
    current = target.where("is_current").select(
        key,
        F.lit(0).alias("snapshot_no"),
        F.struct(*attribute_names).alias("attributes"),
        F.col("effective_from").alias("batch_date"),
    )
    history_window = member_history_window(key)
    is_new_version = F.col("is_first") | F.col("has_returned") | F.col("has_changed")
    versions = (
        _union_observations(current, snapshots, key, dates)
        .withColumns(
            {
                "effective_from": F.max(
                    F.when(is_new_version, F.col("batch_date"))
                ).over(history_window),
                "effective_to": snapshot_date(dates, F.col("snapshot_no") + 1),
                "closes": F.lead(is_new_version, default=True).over(history_window),
            }
        )
        .where("closes")
        .withColumn("is_current", F.col("effective_to").isNull())
        .select(key, "attributes.*", *SCD2_AUDIT_SCHEMA.names)
    )
    return versions.unionByName(
        target.where(~F.col("is_current")).select(*versions.columns)
    )


def _get_attribute_names(
    target: DataFrame, key: str, audit_schema: StructType
) -> list[str]:
    return [
        name
        for name in target.columns
        if name not in (key, "batch_date", *audit_schema.names)
    ]


def _union_observations(
    existing: DataFrame, snapshots: DataFrame, key: str, dates: Sequence[date]
) -> DataFrame:
    """Union existing members with their new observations, matching attributes by position."""
    incoming = snapshots.select(
        key,
        "batch_date",
        snapshot_no(dates).alias("snapshot_no"),
        F.col("attributes").cast(existing.schema["attributes"].dataType.simpleString()),
    )
    return with_transitions(
        existing.unionByName(incoming, allowMissingColumns=True), key
    )
