"""Warehouse maintenance jobs: column length enforcement, SCD Type 1 migration and compaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debitwatch.fraud.report import REPORT_KEY, with_debit_counts
from debitwatch.fraud.status import find_suspicious_debits
from debitwatch.functions.times import day_literal, is_in_dates
from debitwatch.operators.joins import union_all
from debitwatch.operators.snapshots import collect_batch_dates
from debitwatch.plans.common import watermark_or_initial
from debitwatch.schemas import DAY, TRANSACTIONS, FeedRows, columns
from debitwatch.sources.deliveries import read_deliveries
from debitwatch.storage import create_empty_df
from debitwatch.warehouse.compaction import compact_months
from debitwatch.warehouse.export import export_path, read_export
from debitwatch.warehouse.lengths import OverlongPolicy
from debitwatch.warehouse.loader import SCD1, Loader
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import FACTS, OVERLONG_ROWS, REPORT, Table

_CELL = ["batch_date", "table_name"]


def enforce_lengths_on_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all pending batches, quarantining rows that exceed a column's maximum length.

    Returns the received, rejected and inserted row counts per batch date and table, along with
    each batch's watermark and exported row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loader = Loader(warehouse, overlong=OverlongPolicy.REJECT)
    deliveries = read_deliveries(spark, data_dir)
    loader.load_backlog(deliveries, loader.pending(deliveries))

    load_log_df = warehouse.log.days_of(*(table.name for table in loader.feed_tables))
    count_dfs = [load_log_df.select(*_CELL, "rows_received")]
    for table in loader.feed_tables:
        count_dfs.append(
            _count_rows_per_day(
                warehouse.read(OVERLONG_ROWS[table.feed]), table, "rows_rejected"
            )
        )
        count_dfs.append(
            _count_rows_per_day(warehouse.read(table), table, "rows_inserted")
        )
    stats_df = _combine_daily_table_counts(loader, count_dfs)
    return stats_df.join(_count_exported_rows(warehouse), "batch_date", "left").fillna(
        0, "exported_rows"
    )


def migrate_warehouse_to_scd1(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate an insert-only warehouse to SCD Type 1 dimensions while loading the latest batch.

    The new dimensions are seeded from the stored ones, so older deliveries are not needed. Returns
    each row of the pre- or post-migration report, labelled ``cleared``, ``new`` or ``kept``, with
    its latest event time and debit count before and after the migration.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    latest_date, earlier_deliveries, latest_deliveries = _split_last_day(
        read_deliveries(spark, data_dir)
    )
    insert_only_loader = Loader(warehouse)
    scd1_loader = Loader(warehouse, mode=SCD1)
    insert_only_loader.load_backlog(
        earlier_deliveries,
        insert_only_loader.pending(earlier_deliveries).before(latest_date),
    )
    scd1_loader.load_backlog(latest_deliveries, scd1_loader.pending(latest_deliveries))

    def read_report_with_counts(loader: Loader, as_of: date, prefix: str) -> DataFrame:
        report_df = warehouse.read(loader.mode.report, as_of)
        return with_debit_counts(
            report_df, find_suspicious_debits(loader.bank(as_of))
        ).select(
            *REPORT_KEY,
            F.col("event_dt").alias(f"{prefix}_event_dt"),
            F.col("debit_count").alias(f"{prefix}_debits"),
        )

    combined_df = union_all(
        [
            read_report_with_counts(
                insert_only_loader, latest_date - date.resolution, "old"
            ),
            read_report_with_counts(scd1_loader, latest_date, "new"),
        ]
    )
    outcome = F.when(F.count("new_debits") == 0, "cleared").when(
        F.count("old_debits") == 0, "new"
    )
    return combined_df.groupBy(*REPORT_KEY).agg(
        outcome.otherwise("kept").alias("outcome"),
        *(F.max(name).alias(name) for name in ("old_event_dt", "new_event_dt")),
        *(
            F.coalesce(F.max(name), F.lit(0)).alias(name)
            for name in ("old_debits", "new_debits")
        ),
    )


def compact_closed_months(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact all months before the latest batch's month, then load that batch.

    Returns each table's row count and distinct key count, plus the watermark, as of the end of
    each closed month and each batch date since.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loader = Loader(warehouse)
    latest_date, earlier_deliveries, latest_deliveries = _split_last_day(
        read_deliveries(spark, data_dir)
    )
    loader.load_backlog(
        earlier_deliveries, loader.pending(earlier_deliveries).before(latest_date)
    )
    compact_months(warehouse, open_day=latest_date)
    loader.load_night(latest_deliveries, loader.pending(latest_deliveries))

    count_dfs = []
    for table in loader.feed_tables:
        table_df = warehouse.read(table)
        key = table.feed.key
        first_seen_df = (
            table_df.dropna(subset=key)
            .groupBy(key)
            .agg(F.min("batch_date").alias("batch_date"))
        )
        count_dfs += [
            _count_rows_per_day(table_df, table, "row_count"),
            _count_rows_per_day(first_seen_df, table, "key_count"),
        ]
    batch_dates = warehouse.delivered_dates(FACTS[TRANSACTIONS])
    month_ends = {day.replace(day=1): day for day in batch_dates}.values()
    as_of_dates = [
        day
        for day in batch_dates
        if day in month_ends or day >= latest_date.replace(day=1)
    ]
    cumulative_window = Window.partitionBy("table_name").orderBy("batch_date")
    return (
        _combine_daily_table_counts(loader, count_dfs)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("row_count", "key_count")
            }
        )
        .where(is_in_dates("batch_date", as_of_dates))
        .withColumnRenamed("batch_date", "as_of")
    )


def _split_last_day(deliveries: FeedRows) -> tuple[date, FeedRows, FeedRows]:
    """Return the latest transaction batch date, the deliveries before it and those on it."""
    latest_date = max(collect_batch_dates(deliveries[TRANSACTIONS]), default=date.max)
    batch_date = F.col("batch_date")
    cutoff = day_literal(latest_date)
    earlier_deliveries = {
        feed: df.where(batch_date < cutoff) for feed, df in deliveries.items()
    }
    return (
        latest_date,
        earlier_deliveries,
        {feed: df.where(batch_date == cutoff) for feed, df in deliveries.items()},
    )


def _count_rows_per_day(rows: DataFrame, table: Table, name: str) -> DataFrame:
    grouped = rows.groupBy("batch_date", F.lit(table.name).alias("table_name"))
    return grouped.agg(F.count("*").alias(name))


def _combine_daily_table_counts(
    loader: Loader, count_dfs: list[DataFrame]
) -> DataFrame:
    """Combine counts per loaded batch date and table, defaulting to 0, and add the watermark."""
    counts_df = union_all(count_dfs)
    spine_df = loader.warehouse.log.days_of(REPORT.name).select(
        "batch_date",
        F.explode(F.lit([table.name for table in loader.feed_tables])).alias(
            "table_name"
        ),
        watermark_or_initial("max_update_dt").alias("mark"),
    )
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts_df.columns
        if name not in _CELL
    )
    return (
        union_all([spine_df, counts_df])
        .groupBy(*_CELL)
        .agg(*sum_exprs, F.max("mark").alias("mark"))
    )


def _count_exported_rows(warehouse: Warehouse) -> DataFrame:
    export_dfs = [create_empty_df(warehouse.spark, columns(batch_date=DAY))]
    for batch in warehouse.calendar(REPORT):
        export_df = read_export(
            warehouse.spark, export_path(warehouse.archive_dir(REPORT), batch)
        )
        export_dfs.append(
            export_df.select(day_literal(batch.batch_date).alias("batch_date"))
        )
    return (
        union_all(export_dfs)
        .groupBy("batch_date")
        .agg(F.count("*").alias("exported_rows"))
    )
