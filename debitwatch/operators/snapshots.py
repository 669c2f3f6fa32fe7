"""Full daily snapshots: which row counts for a key, and how members change between days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from debitwatch.functions.general import is_true
from debitwatch.functions.times import date_array, day_literal
from debitwatch.schemas import Feed


def collect_batch_dates(rows: DataFrame) -> list[date]:
    """The days on which a table was delivered, in order."""
    return sorted(
        row.batch_date for row in rows.select("batch_date").distinct().collect()
    )


def latest_batch(rows: DataFrame) -> DataFrame:
    """The rows of the last delivery. The filter is a constant, so it prunes the scan."""
    latest = rows.agg(F.max("batch_date")).first()[0]
    return rows.where(F.col("batch_date") == day_literal(latest))


def deduplicate_snapshots(
    snapshots: DataFrame, feed: Feed, *figures: Column
) -> DataFrame:
    """One row per key and batch: the greatest, so that input order never decides.

    Returns the key, ``batch_date``, the winning ``attributes`` as a struct, and ``is_contested``,
    which says that a differing row lost, then any ``figures``. Rows without a key are left out.
    """
    attributes = F.struct(*feed.attributes)
    return (
        snapshots.where(F.col(feed.key).isNotNull())
        .groupBy(feed.key, "batch_date")
        .agg(
            F.max(attributes).alias("attributes"),
            (F.max(attributes) != F.min(attributes)).alias("is_contested"),
            *figures,
        )
    )


def find_discarded_rows(
    snapshots: DataFrame, counted: DataFrame, feed: Feed
) -> DataFrame:
    """The rows that ``counted_rows`` set aside, with the ``reason``."""
    keyless = snapshots.where(F.col(feed.key).isNull()).withColumn(
        "reason", F.lit("null_key")
    )
    contested = counted.where("is_contested").select(
        feed.key, "batch_date", "attributes"
    )
    lost = (
        (F.col(feed.key) == F.col("contested_key"))
        & (F.col("batch_date") == F.col("contested_on"))
        & (F.struct(*feed.attributes) != F.col("winner"))
    )
    losers = snapshots.join(
        contested.toDF("contested_key", "contested_on", "winner"), lost, "semi"
    )
    return keyless.unionByName(losers.withColumn("reason", F.lit("conflicting_key")))


def snapshot_no(dates: Sequence[date]) -> Column:
    """The position, from 1, of a row's batch among the snapshot dates."""
    return F.array_position(date_array(dates), F.col("batch_date")).cast("int")


def snapshot_date(dates: Sequence[date], number: Column) -> Column:
    """The date of the snapshot at a position; null outside the dates."""
    return F.get(date_array(dates), number - 1)


def member_history_window(key: str) -> WindowSpec:
    """A member's counted rows in snapshot order: at most one per day, so never a large group."""
    return Window.partitionBy(key).orderBy("snapshot_no")


def with_transitions(sightings: DataFrame, key: str) -> DataFrame:
    """Compare each sighting (key, ``snapshot_no``, ``attributes``) with the member's previous one.

    Adds three flags that are never null: ``is_first``; ``has_returned``, after missing from a
    snapshot; and ``has_changed``, in any attribute, with null equal to null.
    """
    history = member_history_window(key)
    previous_no = F.lag("snapshot_no").over(history)
    return sightings.withColumns(
        {
            "is_first": previous_no.isNull(),
            "has_returned": is_true(previous_no < F.col("snapshot_no") - 1),
            "has_changed": is_true(
                F.lag("attributes").over(history) != F.col("attributes")
            ),
        }
    )


def build_change_feed(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """The inserts, updates and deletes that lead from each snapshot to the next."""
    dates = collect_batch_dates(snapshots)
    sightings = deduplicate_snapshots(snapshots, feed).withColumn(
        "snapshot_no", snapshot_no(dates)
    )
    history = member_history_window(feed.key)
    number = F.col("snapshot_no")
    compared = with_transitions(sightings, feed.key).withColumns(
        {
            "before": F.lag("attributes").over(history),
            "appears": (F.col("is_first") & (number > 1)) | F.col("has_returned"),
            "vanishes": F.lead(number, default=len(dates) + 1).over(history)
            > number + 1,
        }
    )
    differing = [
        F.when(
            ~F.col("before")[name].eqNullSafe(F.col("attributes")[name]), F.lit(name)
        )
        for name in feed.attributes
    ]

    def change(day: Column, kind: str, *names: Column) -> Column:
        changed = F.array_compact(F.array(*names).cast("array<string>"))
        return F.struct(
            day.alias("batch_date"),
            F.col(feed.key),
            F.lit(kind).alias("change_type"),
            changed.alias("changed_columns"),
        )

    arrival = F.when(F.col("appears"), change(F.col("batch_date"), "insert")).when(
        F.col("has_changed"), change(F.col("batch_date"), "update", *differing)
    )
    departure = F.when(
        F.col("vanishes"), change(snapshot_date(dates, number + 1), "delete")
    )
    eventful = compared.where(
        F.col("appears") | F.col("has_changed") | F.col("vanishes")
    )
    return eventful.select(F.inline(F.array_compact(F.array(arrival, departure))))
