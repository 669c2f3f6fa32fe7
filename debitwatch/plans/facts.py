"""Load the two fact tables and reconcile the rows dropped by the watermark filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.functions.operations import total
from debitwatch.functions.times import day_start, seconds_between
from debitwatch.operators.joins import prefilter_by_keys, skew_join
from debitwatch.operators.marks import BatchCalendar
from debitwatch.operators.snapshots import latest_batch
from debitwatch.plans.common import watermark_or_initial
from debitwatch.schemas import BLACKLIST, CLIENTS, FACT_FEEDS, TRANSACTIONS
from debitwatch.sources.deliveries import read_deliveries, read_feed
from debitwatch.storage import materialize
from debitwatch.warehouse.loader import Loader
from debitwatch.warehouse.merged_fact import (
    merge_transactions,
    read_merged_transactions,
)
from debitwatch.warehouse.pending import get_pending_days
from debitwatch.warehouse.store import LoadTransaction, Warehouse
from debitwatch.warehouse.tables import CONTROL_TOTALS, MERGED_TRANSACTIONS


def load_fact_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each day's transactions newer than the watermark and return the fact table.

    The control table records each day's watermark and its received and loaded row counts.
    """
    deliveries = read_deliveries(spark, data_dir, [TRANSACTIONS])
    loader = Loader(Warehouse(spark, warehouse_dir), [TRANSACTIONS])
    loader.load_backlog(deliveries, loader.pending(deliveries))
    return loader.read(TRANSACTIONS)


def load_passport_blacklist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the month-to-date passport blacklists into an append-only fact table."""
    loader = Loader(Warehouse(spark, warehouse_dir), [BLACKLIST])
    loader.catch_up(read_deliveries(spark, data_dir, FACT_FEEDS))
    return loader.read(BLACKLIST)


def upsert_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert transactions by ID, ignoring the watermark and keeping each ID's latest delivery."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = read_deliveries(spark, data_dir, [TRANSACTIONS])
    for days in get_pending_days(
        warehouse, deliveries, [MERGED_TRANSACTIONS]
    ).backlog_then_latest():
        merge_transactions(warehouse, deliveries[TRANSACTIONS], days)
    return read_merged_transactions(warehouse)


def load_mark_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each day's watermark with the counts and total amounts of loaded and dropped rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = read_deliveries(spark, data_dir, [TRANSACTIONS])
    if days := get_pending_days(warehouse, deliveries, [CONTROL_TOTALS]):
        is_loaded = F.col("loads")
        totals = (
            deliveries[TRANSACTIONS]
            .where(days.covers())
            .groupBy("batch_date", days.passes(F.col("trans_date")).alias("loads"))
            .agg(F.count("*").alias("rows"), F.sum("amt").alias("amt"))
            .groupBy("batch_date")
            .agg(
                F.sum(F.when(is_loaded, F.col("rows")).otherwise(0)).alias(
                    "rows_loaded"
                ),
                F.sum(F.when(~is_loaded, F.col("rows")).otherwise(0)).alias(
                    "rows_dropped"
                ),
                total(where=is_loaded).alias("amt_loaded"),
                total(where=~is_loaded).alias("amt_dropped"),
            )
        )
        load = LoadTransaction(warehouse, days)
        load.write(CONTROL_TOTALS, totals)
        load.commit()

    watermarks = warehouse.log.days_of(CONTROL_TOTALS.name)
    return watermarks.join(warehouse.read(CONTROL_TOTALS), "batch_date").select(
        "batch_date",
        "batch_max",
        watermark_or_initial("old_mark").alias("old_mark"),
        watermark_or_initial("max_update_dt").alias("new_mark"),
        "rows_received",
        *CONTROL_TOTALS.schema.names,
    )


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions dropped by the watermark, separating harmless resends from data loss.

    ``reason`` is ``no_time`` if the timestamp is null, ``resent`` if an earlier batch contains
    the same row, ``changed`` if an earlier batch contains the same ID, and ``lost`` otherwise.
    """
    transactions = read_feed(spark, data_dir, TRANSACTIONS)
    calendar = BatchCalendar.of({TRANSACTIONS: transactions})
    dropped = materialize(
        transactions.where(~calendar.passes(F.col("trans_date"))), "dropped"
    )

    content = F.struct(*TRANSACTIONS.schema.names)
    versions = (
        prefilter_by_keys(transactions, dropped, "trans_id")
        .groupBy(content.alias("content"))
        .agg(F.min("batch_date").alias("row_since"))
    )
    versions = materialize(versions, "versions")
    ids = versions.groupBy("content.trans_id").agg(F.min("row_since").alias("id_since"))
    reason = (
        F.when(F.col("trans_date").isNull(), "no_time")
        .when(F.col("row_since") < F.col("batch_date"), "resent")
        .when(F.col("id_since") < F.col("batch_date"), "changed")
        .otherwise("lost")
    )
    joined = skew_join(
        dropped.join(versions, content == F.col("content")), ids, "trans_id", "left"
    )
    return joined.select(
        *transactions.columns,
        seconds_between(F.col("trans_date"), calendar.old_mark()).alias(
            "seconds_behind"
        ),
        reason.alias("reason"),
    )


def missed_blacklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passports never loaded because all their entries are backdated, with client counts."""
    deliveries = read_deliveries(spark, data_dir, FACT_FEEDS)
    passes_watermark = BatchCalendar.of(deliveries).passes(day_start("entry_dt"))
    missed_passports = (
        deliveries[BLACKLIST]
        .dropna(subset="passport_num")
        .groupBy("passport_num")
        .agg(
            F.min("batch_date").alias("first_batch"),
            F.min("entry_dt").alias("entry_dt"),
            F.max(passes_watermark).alias("ever_passes"),
        )
        .where(~F.col("ever_passes"))
    )
    return (
        missed_passports.join(
            _count_clients_per_passport(spark, data_dir), "passport_num", "left"
        )
        .drop("ever_passes")
        .fillna(0, "client_count")
    )


def _count_clients_per_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    clients = latest_batch(read_feed(spark, data_dir, CLIENTS))
    return clients.groupBy("passport_num").agg(
        F.count_distinct("client_id").alias("client_count")
    )
