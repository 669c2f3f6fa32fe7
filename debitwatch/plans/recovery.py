"""Recovery drills that use real deliveries to verify the warehouse recovers from common failures.

Each drill runs in a fresh, isolated warehouse and fails if a guarantee is violated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debitwatch.functions.operations import total
from debitwatch.functions.times import is_in_dates
from debitwatch.operators.joins import union_all
from debitwatch.operators.snapshots import collect_batch_dates
from debitwatch.plans.common import watermark_or_initial
from debitwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS
from debitwatch.sources.deliveries import (
    read_current_masters,
    read_deliveries,
    read_inbox_arrivals,
    read_inbox_lines,
    read_inbox_workbooks,
)
from debitwatch.sources.inbox import FILE_NAMES, Inbox
from debitwatch.storage import materialize
from debitwatch.warehouse.inbox_load import load_inbox, replay_inbox
from debitwatch.warehouse.loader import INSERT_ONLY, Loader
from debitwatch.warehouse.pending import OutOfOrderError
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import (
    CONSUMED_FILES,
    FACTS,
    REPORT,
    PENDING_FILES,
    Table,
)

# The nightly run for a batch date starts at 02:00 the following day.
NIGHTLY_RUN = timedelta(days=1, hours=2)


class RecoveryDrillError(RuntimeError):
    """Raised when a warehouse guarantee is violated during a recovery drill."""


def restart_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the last day's load before it commits the watermark, restart it, then rerun it.

    Returns each day's row count, distinct id count, total amount and watermark, which match those
    of an uninterrupted load.
    """
    feeds = [TRANSACTIONS]
    deliveries = read_deliveries(spark, data_dir, feeds)
    interrupted_loader = Loader(Warehouse(spark), feeds)
    pending_days = interrupted_loader.pending(deliveries)
    interrupted_loader.load_backlog(deliveries, pending_days.backlog())
    interrupted_loader.write_backlog(deliveries, pending_days.latest())

    restarted_loader = Loader(
        Warehouse(spark, interrupted_loader.warehouse.folder), feeds
    )
    if (
        not restarted_loader.read(TRANSACTIONS)
        .where(pending_days.latest().covers())
        .isEmpty()
    ):
        raise RecoveryDrillError("readers can see a day whose load never completed")
    for _ in range(2):
        restarted_loader.catch_up(deliveries)

    daily_metrics = (
        restarted_loader.read(TRANSACTIONS)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trans_id").alias("id_count"),
            total().alias("total_amt"),
        )
    )
    return _join_daily_metrics(restarted_loader.warehouse, daily_metrics)


def replay_missed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day except the second, then ingest the missed day through a replay.

    Returns each day's counts of added transactions and terminals and its watermark, which match
    those of a load in date order.
    """
    feeds = [TRANSACTIONS, TERMINALS]
    deliveries = read_deliveries(spark, data_dir, feeds)
    missed_dates = collect_batch_dates(deliveries[TRANSACTIONS])[1:2]
    on_time = {
        f: df.where(~is_in_dates("batch_date", missed_dates))
        for f, df in deliveries.items()
    }
    loader = Loader(Warehouse(spark), feeds)
    loader.load_backlog(on_time, loader.pending(on_time))
    latest_loaded = loader.warehouse.completed_dates(loader.targets)[-1:]
    try:
        loader.catch_up(deliveries)
    except OutOfOrderError as error:
        loader.replay(deliveries, since=error.batch_date)
    else:
        if missed_dates and missed_dates < latest_loaded:
            raise RecoveryDrillError("an ordinary load took in a day out of order")

    row_counts = (
        loader.read(TRANSACTIONS)
        .groupBy("batch_date")
        .agg(F.count("*").alias("rows_loaded"))
    )
    terminal_counts = (
        loader.read(TERMINALS)
        .groupBy("batch_date")
        .agg(F.count_distinct("terminal_id").alias("terminals_added"))
    )
    return _join_daily_metrics(
        loader.warehouse, row_counts.join(terminal_counts, "batch_date", "full")
    )


def late_office_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load offices whose files arrived in time for the nightly run, then replay for late arrivals.

    Returns daily metrics ``before`` and ``after`` the replay: office and transaction counts, total
    amount, cumulative terminal and blacklisted passport counts, watermark and report row count.
    The final state matches a load with no late offices, so rows accepted only because the
    watermark was too low are removed.
    """
    inbox = Inbox.of_tables(
        read_inbox_lines(spark, data_dir), read_inbox_workbooks(spark, data_dir)
    )
    loader = Loader(Warehouse(spark))
    masters = read_current_masters(spark, data_dir)
    load_inbox(
        loader,
        inbox.on_time(read_inbox_arrivals(spark, data_dir), NIGHTLY_RUN),
        masters,
    )
    before_replay = materialize(
        _summarize_inbox_days(loader.warehouse, "before"), "before-replay"
    )

    load_inbox(loader, inbox, masters)
    replay_inbox(loader, inbox)
    if not loader.warehouse.read(PENDING_FILES).isEmpty():
        raise RecoveryDrillError("files are still waiting after the replay")
    return before_replay.unionByName(_summarize_inbox_days(loader.warehouse, "after"))


def _summarize_inbox_days(warehouse: Warehouse, phase: str) -> DataFrame:
    def aggregate_by_day(table: Table, **metrics: Column) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in metrics.items())
        return warehouse.read(table).groupBy("batch_date").agg(*agg_exprs)

    def sum_or_zero(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name), F.lit(0))

    daily_metrics = [
        warehouse.log.days_of(REPORT.name),
        aggregate_by_day(CONSUMED_FILES, files=F.count("*")),
        aggregate_by_day(FACTS[TRANSACTIONS], rows=F.count("*"), amt=F.sum("amt")),
        aggregate_by_day(
            INSERT_ONLY.table(TERMINALS), terminals=F.count_distinct("terminal_id")
        ),
        aggregate_by_day(FACTS[BLACKLIST], listed=F.count_distinct("passport_num")),
    ]
    cumulative_window = Window.partitionBy("phase").orderBy("batch_date")
    grouped = (
        union_all(daily_metrics)
        .withColumn("phase", F.lit(phase))
        .groupBy("phase", "batch_date")
    )
    return grouped.agg(
        F.floor(sum_or_zero("files") / len(FILE_NAMES)).alias("office_count"),
        sum_or_zero("rows").alias("rows_loaded"),
        total().alias("amt_loaded"),
        F.sum(sum_or_zero("terminals")).over(cumulative_window).alias("terminal_count"),
        F.sum(sum_or_zero("listed")).over(cumulative_window).alias("listed_count"),
        watermark_or_initial(F.max("max_update_dt")).alias("mark"),
        sum_or_zero("rows_written").alias("report_rows"),
    )


def _join_daily_metrics(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    """Return metrics and the watermark for each day with transactions; missing metrics become 0."""
    load_log = warehouse.log.days_of(FACTS[TRANSACTIONS].name).where(
        F.col("rows_received") > 0
    )
    return (
        load_log.join(metrics, "batch_date", "left")
        .select(*metrics.columns, watermark_or_initial("max_update_dt").alias("mark"))
        .fillna(0)
    )
