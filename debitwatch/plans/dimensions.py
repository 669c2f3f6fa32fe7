"""Dimension load jobs (insert-only, SCD type 1 and 2) and change data capture from snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debitwatch.functions.times import calendar_day, day_literal
from debitwatch.operators.marks import BatchCalendar
from debitwatch.operators.slowly_changing import scd2_merge
from debitwatch.operators.snapshots import (
    collect_batch_dates,
    build_change_feed,
    deduplicate_snapshots,
    snapshot_date,
    snapshot_no,
)
from debitwatch.plans.common import format_audit_timestamps
from debitwatch.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, TRANSACTIONS
from debitwatch.sources.deliveries import read_deliveries, read_feed
from debitwatch.storage import materialize
from debitwatch.warehouse.loader import SCD1, UPSERT, Loader
from debitwatch.warehouse.pending import get_pending_days
from debitwatch.warehouse.store import LoadTransaction, Warehouse
from debitwatch.warehouse.tables import TYPE2_DIMENSIONS


def insert_new_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new clients with audit timestamps, ignore updates, and return the dimension."""
    loader = Loader(Warehouse(spark, warehouse_dir), [CLIENTS])
    loader.catch_up(read_deliveries(spark, data_dir, [CLIENTS, TRANSACTIONS]))
    return format_audit_timestamps(loader.read(CLIENTS).drop("batch_date"))


def insert_new_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new cards with their source audit timestamps and return the dimension."""
    loader = Loader(Warehouse(spark, warehouse_dir), [CARDS])
    loader.catch_up(read_deliveries(spark, data_dir, [CARDS]))
    return loader.read(CARDS)


def read_accounts_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load the account dimension and return its state as of the given date.

    ``as_of`` defaults to the day before the latest account delivery.
    """
    loader = Loader(Warehouse(spark, warehouse_dir), [ACCOUNTS])
    loader.catch_up(read_deliveries(spark, data_dir, [ACCOUNTS, TRANSACTIONS]))
    delivered_dates = loader.warehouse.delivered_dates(loader.mode.table(ACCOUNTS))
    as_of = as_of or max(delivered_dates, default=date.max) - timedelta(days=1)
    return format_audit_timestamps(loader.read(ACCOUNTS, as_of).drop("batch_date"))


def scd1_upsert_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert clients (SCD type 1), leaving those missing from a snapshot unchanged."""
    loader = Loader(Warehouse(spark, warehouse_dir), [CLIENTS], UPSERT)
    loader.catch_up(read_deliveries(spark, data_dir, [CLIENTS, TRANSACTIONS]))
    clients = loader.read(CLIENTS).select(
        *CLIENTS.schema.names, "create_dt", "update_dt"
    )
    return format_audit_timestamps(clients)


def scd1_merge_terminals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge terminal snapshots into an SCD type 1 dimension with soft deletes and reactivation."""
    loader = Loader(Warehouse(spark, warehouse_dir), [TERMINALS], SCD1)
    loader.catch_up(read_deliveries(spark, data_dir, [TERMINALS, TRANSACTIONS]))
    audit_cols = ("create_dt", "update_dt", "is_deleted")
    return format_audit_timestamps(
        loader.read(TERMINALS).select(*TERMINALS.schema.names, *audit_cols)
    )


def apply_account_deletions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Soft-delete accounts missing from a snapshot, restore reappearing ones, count deletions."""
    loader = Loader(Warehouse(spark, warehouse_dir), [ACCOUNTS], SCD1)
    loader.catch_up(read_deliveries(spark, data_dir, [ACCOUNTS]))
    return loader.read(ACCOUNTS).select(
        "account_num",
        "first_seen",
        "last_seen",
        "is_deleted",
        "deleted_on",
        "times_deleted",
    )


def scd2_terminal_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the SCD type 2 terminal history, with each version's effective dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = TYPE2_DIMENSIONS[TERMINALS]
    snapshots = read_feed(spark, data_dir, TERMINALS)
    for days in get_pending_days(
        warehouse, {TERMINALS: snapshots}, [table]
    ).backlog_then_latest():
        load = LoadTransaction(warehouse, days)
        deduplicated = deduplicate_snapshots(snapshots.where(days.covers()), TERMINALS)
        history = scd2_merge(
            load.read_before(table), deduplicated, TERMINALS.key, days.dates
        )
        load.write_snapshot(table, history)
        load.commit()
    return warehouse.read(table).drop("batch_date")


def client_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the daily full client extracts into a change feed of inserts, updates and deletes."""
    return build_change_feed(read_feed(spark, data_dir, CLIENTS), CLIENTS)


def capture_card_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card rows detected as changed by source timestamps or by snapshot comparison.

    A row with ``is_different`` but not ``is_captured`` is a change that a timestamp-based
    incremental load would miss.
    """
    cards = read_feed(spark, data_dir, CARDS)
    changed_at = F.coalesce("update_dt", "create_dt")
    calendar = BatchCalendar.of({CARDS: cards}, clocks={CARDS: changed_at})
    snapshot_no_col = F.col("snapshot_no")
    return (
        cards.dropna(subset="card_num")
        .groupBy(*CARDS.schema.names)
        .agg(F.collect_set(snapshot_no(calendar.dates)).alias("held_in"))
        .withColumn("snapshot_no", F.explode("held_in"))
        .withColumn("batch_date", snapshot_date(calendar.dates, snapshot_no_col))
        .where(snapshot_no_col > 1)
        .select(
            "batch_date",
            *CARDS.schema.names,
            (changed_at.isNotNull() & calendar.passes(changed_at)).alias("is_captured"),
            (~F.array_contains("held_in", snapshot_no_col - 1)).alias("is_different"),
        )
        .where(F.col("is_captured") | F.col("is_different"))
    )


def transactions_with_terminal_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its terminal's type and city as of the transaction date.

    Each snapshot row is exploded into one row per day until the terminal's next snapshot. This
    turns the as-of join into an equi-join on terminal and day, which avoids sorting the rows of
    high-volume terminals.
    """
    snapshots = read_feed(spark, data_dir, TERMINALS)
    last_day = day_literal(max(collect_batch_dates(snapshots), default=None))
    terminal_window = Window.partitionBy("terminal_id").orderBy("batch_date")
    next_snapshot_date = F.lead("batch_date").over(terminal_window)
    terminal_days = (
        deduplicate_snapshots(snapshots, TERMINALS)
        .withColumn("until", F.coalesce(F.date_sub(next_snapshot_date, 1), last_day))
        .select(
            F.col("terminal_id").alias("terminal"),
            F.explode(F.sequence("batch_date", "until")).alias("day"),
            F.col("batch_date").alias("snapshot_date"),
            "attributes.terminal_type",
            "attributes.terminal_city",
        )
    )
    trans_day = calendar_day("trans_date")
    return (
        read_feed(spark, data_dir, TRANSACTIONS)
        .withColumn("day", F.when(trans_day > last_day, last_day).otherwise(trans_day))
        .join(materialize(terminal_days, "terminal-days"), ["terminal", "day"], "left")
        .select(
            "trans_id",
            "trans_date",
            "terminal",
            "snapshot_date",
            "terminal_type",
            "terminal_city",
        )
    )
