"""Upsert the transaction fact by id, keeping late rows and corrections and deduplicating resends.

A nightly rewrite would scale with the full history, so the table is merge-on-read. Each daily
partition holds the latest row for each id delivered that day, and a small second table lists the
older rows they supersede, which readers exclude. To find superseded rows without shuffling the
history, stored ids are prefiltered with a Bloom filter of the incoming ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.operators.joins import build_bloom_filter
from debitwatch.operators.marks import BatchCalendar
from debitwatch.schemas import TRANSACTIONS
from debitwatch.session import run_concurrently
from debitwatch.warehouse.store import LoadTransaction, Warehouse
from debitwatch.warehouse.tables import (
    MERGED_TRANSACTIONS,
    QUARANTINED_ROWS,
    SUPERSEDED_TRANSACTIONS,
)


def merge_transactions(
    warehouse: Warehouse, transactions_df: DataFrame, calendar: BatchCalendar
) -> None:
    """Upsert the calendar's transactions into the fact table and quarantine rows with a null id."""
    load = LoadTransaction(warehouse, calendar)
    incoming_df = transactions_df.where(calendar.covers())
    null_key_df = incoming_df.where(F.col("trans_id").isNull()).withColumn(
        "reason", F.lit("null_key")
    )
    valid_df = incoming_df.where(F.col("trans_id").isNotNull())

    bloom_filter = build_bloom_filter(
        valid_df, "trans_id", sum(batch.received[TRANSACTIONS] for batch in calendar)
    )
    history_dfs = map(load.read_before, (MERGED_TRANSACTIONS, SUPERSEDED_TRANSACTIONS))
    existing_df = _drop_superseded_rows(*map(bloom_filter, history_dfs))
    latest_batch_df = valid_df.groupBy("trans_id").agg(
        F.max("batch_date").alias("batch_date")
    )
    superseded_df = existing_df.select(*SUPERSEDED_TRANSACTIONS.schema.names).join(
        latest_batch_df, "trans_id"
    )
    writes = {
        SUPERSEDED_TRANSACTIONS: superseded_df,
        QUARANTINED_ROWS[TRANSACTIONS]: null_key_df,
    }
    run_concurrently(
        warehouse.spark,
        (partial(load.write, *write_args) for write_args in writes.items()),
    )

    first_seen_df = warehouse.read_days(SUPERSEDED_TRANSACTIONS, calendar.dates).select(
        "trans_id", F.col("first_batch").alias("known_since")
    )
    latest_df = valid_df.groupBy("trans_id").agg(
        F.max(F.struct("batch_date", *TRANSACTIONS.attributes)).alias("winner"),
        F.min("batch_date").alias("first_batch"),
    )
    merged_df = latest_df.join(first_seen_df, "trans_id", "left").select(
        "trans_id",
        "winner.*",
        F.least("known_since", "first_batch").alias("first_batch"),
    )
    load.write(MERGED_TRANSACTIONS, merged_df)
    load.commit()


def read_merged_transactions(warehouse: Warehouse) -> DataFrame:
    """Return the current row for each transaction id, with its first and last batch dates."""
    current_df = _drop_superseded_rows(
        *map(warehouse.read, (MERGED_TRANSACTIONS, SUPERSEDED_TRANSACTIONS))
    )
    return current_df.select(
        *MERGED_TRANSACTIONS.schema.names, F.col("stored_on").alias("last_batch")
    )


def _drop_superseded_rows(merged_df: DataFrame, superseded_df: DataFrame) -> DataFrame:
    versions_df = merged_df.withColumnRenamed("batch_date", "stored_on")
    return versions_df.join(superseded_df, ["trans_id", "stored_on"], "left_anti")
