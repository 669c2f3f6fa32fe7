"""End-to-end warehouse loads: initial, nightly incremental, backfill and raw file ingestion."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.functions.times import is_in_dates, timestamp_literal
from debitwatch.operators.joins import union_all
from debitwatch.operators.snapshots import collect_batch_dates
from debitwatch.plans.common import watermark_or_initial
from debitwatch.schemas import DIMENSION_FEEDS, REPORT_SCHEMA, TRANSACTIONS, Feed
from debitwatch.sources.deliveries import (
    read_current_masters,
    read_deliveries,
    read_inbox_lines,
    read_inbox_workbooks,
)
from debitwatch.sources.inbox import Inbox
from debitwatch.warehouse.inbox_load import load_inbox
from debitwatch.warehouse.loader import SCD1, Loader
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import (
    DAILY_ALL_RULES_REPORT,
    FACTS,
    REPORT,
    STAGING,
    Table,
)


def files_to_fraud_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each pending day from its raw files and the master tables, then build its report.

    Returns each day's report. The latest batch of each master table represents the bank's
    database. A folder's files stay pending until all three files for the day have arrived.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    inbox_tables = read_inbox_lines(spark, data_dir), read_inbox_workbooks(
        spark, data_dir
    )
    load_inbox(
        Loader(warehouse),
        Inbox.of_tables(*inbox_tables),
        read_current_masters(spark, data_dir),
    )
    return _read_daily_reports(warehouse, REPORT, warehouse.completed_dates([REPORT]))


def initial_warehouse_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the warehouse and load every feed for the first transaction batch date.

    Returns each table's row count and distinct key count after that load, plus the watermark.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loader = Loader(warehouse)
    loader.create_tables()
    deliveries = read_deliveries(spark, data_dir)
    first_day = min(collect_batch_dates(deliveries[TRANSACTIONS]), default=date.max)
    first_batch = {
        f: df.where(is_in_dates("batch_date", [first_day]))
        for f, df in deliveries.items()
    }
    loader.load_night(
        first_batch,
        loader.pending(first_batch).where(lambda day: day.batch_date <= first_day),
    )

    def get_table_stats(table: Table) -> DataFrame:
        return warehouse.read(table, first_day).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.feed.key if table.feed else "passport").alias(
                "key_count"
            ),
        )

    watermark = timestamp_literal(warehouse.mark(FACTS[TRANSACTIONS], first_day))
    tables = [*loader.feed_tables, REPORT]
    return union_all(map(get_table_stats, tables)).withColumn(
        "mark", watermark_or_initial(watermark)
    )


def daily_incremental_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the nightly insert-only load for the latest day, after loading any backlog.

    Returns the received, staged, inserted and total row counts for each fact and dimension table,
    plus the watermark before and after that day.
    """
    loader = Loader(Warehouse(spark, warehouse_dir))
    deliveries = read_deliveries(spark, data_dir)
    loader.load_night(deliveries, loader.pending(deliveries).through_last(TRANSACTIONS))
    return union_all(map(partial(_get_last_load_stats, loader), loader.feeds))


def _get_last_load_stats(loader: Loader, feed: Feed) -> DataFrame:
    warehouse = loader.warehouse
    table = loader.mode.table(feed)
    fact_table = FACTS[TRANSACTIONS]
    last_day = max(warehouse.delivered_dates(fact_table), default=date.max)
    rows_received = sum(
        e.rows_received for e in warehouse.completed(table) if e.batch_date == last_day
    )
    rows_staged = warehouse.read(STAGING[feed]).agg(F.count("*"))
    return loader.read(feed, last_day).agg(
        F.lit(table.name).alias("table_name"),
        F.lit(rows_received).cast("long").alias("rows_received"),
        rows_staged.scalar().alias("rows_staged"),
        F.count_if(is_in_dates("batch_date", [last_day])).alias("rows_inserted"),
        F.count("*").alias("rows_total"),
        timestamp_literal(warehouse.mark(fact_table, last_day - date.resolution)).alias(
            "old_mark"
        ),
        timestamp_literal(warehouse.mark(fact_table)).alias("new_mark"),
    )


def daily_all_rules_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the nightly load with all four event types; store, export and return each day's report.

    Reports are computed incrementally from each card's stored last attempt, without re-sorting
    the history.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loader = Loader(warehouse, all_rules=True)
    deliveries = read_deliveries(spark, data_dir)
    loader.catch_up(deliveries, loader.pending(deliveries).through_last(TRANSACTIONS))
    batch_dates = warehouse.delivered_dates(FACTS[TRANSACTIONS])
    return _read_daily_reports(warehouse, DAILY_ALL_RULES_REPORT, batch_dates)


def daily_scd1_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest snapshots into the four SCD Type 1 dimensions, after loading any backlog.

    Returns the number of inserted, updated, restored, deleted and unchanged keys per dimension.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = read_deliveries(spark, data_dir, DIMENSION_FEEDS)
    loader = Loader(warehouse, DIMENSION_FEEDS, SCD1)
    pending_days = loader.pending(deliveries)
    # A feed that lags behind the others is staged in a separate nightly load.
    feeds_by_latest_day = defaultdict(list)
    for feed in DIMENSION_FEEDS:
        feeds_by_latest_day[len(pending_days.through_last(feed))].append(feed)
    for feeds in feeds_by_latest_day.values():
        Loader(warehouse, feeds, SCD1).load_night(
            deliveries, pending_days.through_last(feeds[0])
        )
    outcomes = union_all(
        loader.read(feed).select(
            F.lit(f"dwh_dim_{feed.name}").alias("table_name"), "outcome"
        )
        for feed in DIMENSION_FEEDS
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("key_count")
    )


def backfill_daily_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill pending days in a single pass; store, export and return each day's report.

    The result is equivalent to an initial load followed by one nightly load per day.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    loader = Loader(warehouse)
    deliveries = read_deliveries(spark, data_dir)
    backlog = loader.pending(deliveries).through_last(TRANSACTIONS)
    loader.load_backlog(deliveries, backlog)
    return _read_daily_reports(
        warehouse, REPORT, warehouse.delivered_dates(FACTS[TRANSACTIONS])
    )


def _read_daily_reports(
    warehouse: Warehouse, report_table: Table, dates: list[date]
) -> DataFrame:
    return warehouse.read_days(report_table, dates).select(
        "batch_date", *REPORT_SCHEMA.names
    )
