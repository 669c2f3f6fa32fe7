"""Insert-only loading: append facts newer than the watermark and insert only new keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.functions.times import OPEN_END_DATE, timestamp_literal
from debitwatch.operators.marks import (
    BatchCalendar,
    filter_new_blacklist_entries,
    filter_new_transactions,
)
from debitwatch.schemas import BLACKLIST, TRANSACTIONS, Feed


def filter_by_watermark(
    feed: Feed, rows: DataFrame, calendar: BatchCalendar
) -> DataFrame:
    """Return the calendar's batches, with facts filtered by watermark and snapshots intact."""
    rows = rows.where(calendar.covers())
    if feed is TRANSACTIONS:
        return filter_new_transactions(rows, calendar)
    if feed is BLACKLIST:
        return filter_new_blacklist_entries(rows, calendar)
    return rows


def select_rows_to_insert(
    feed: Feed, accepted: DataFrame, target: DataFrame | None = None
) -> DataFrame:
    """Return the accepted rows to insert. Transaction ids are never checked for duplicates."""
    if feed is TRANSACTIONS:
        return accepted
    return filter_new_keys(accepted, feed.key, target)


def filter_new_keys(
    rows: DataFrame, key: str, target: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key is neither in ``target`` nor in an earlier batch of ``rows``.

    Equivalent to a daily anti join against the growing table: all rows in a key's first batch are
    kept, as are all rows with a null key.
    """
    occurrences = rows.select(key, "batch_date", F.lit(False).alias("is_stored"))
    if target is not None:
        existing_keys = target.select(key, F.lit(True).alias("is_stored"))
        occurrences = occurrences.unionByName(existing_keys, allowMissingColumns=True)
    # Treat null as a new key in every batch.
    null_key_batch = F.when(F.col(key).isNull(), F.col("batch_date"))
    new_keys = (
        occurrences.groupBy(F.col(key).alias("new_key"), null_key_batch)
        .agg(
            F.min("batch_date").alias("first_batch"),
            F.max("is_stored").alias("is_stored"),
        )
        .where(~F.col("is_stored"))
    )
    keys_match = F.col(key).eqNullSafe(F.col("new_key"))
    return rows.join(
        new_keys,
        keys_match & (F.col("batch_date") == F.col("first_batch")),
        "left_semi",
    )


def with_audit_columns(rows: DataFrame, created_at: Column) -> DataFrame:
    """Add the audit columns for newly inserted rows that have never been updated."""
    return rows.withColumns(
        {"create_dt": created_at, "update_dt": timestamp_literal(OPEN_END_DATE)}
    )
