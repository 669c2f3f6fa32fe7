"""Jobs that build the fraud report variants, the report export and the analytics data mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from debitwatch.fraud.behaviour import NO_TIME_LIMITS, BehaviourRules
from debitwatch.fraud.mart import build_mart
from debitwatch.fraud.report import all_rules_report, diff_reports, status_report
from debitwatch.functions.times import timestamp_literal
from debitwatch.operators.marks import BatchCalendar
from debitwatch.plans.common import MART_FEEDS, load_bank
from debitwatch.schemas import ALL_FEEDS, REPORT_SCHEMA, TIME, TRANSACTIONS, columns
from debitwatch.sources.deliveries import read_deliveries
from debitwatch.storage import create_empty_df
from debitwatch.warehouse import tables
from debitwatch.warehouse.export import EXPORT_SCHEMA, export_report, read_export
from debitwatch.warehouse.loader import REPORT_FEEDS, SCD1, Loader
from debitwatch.warehouse.store import Warehouse


def fraud_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the latest suspicious debit for each passport and event type.

    Covers invalid passports (type 1) and expired accounts (type 2). Overwrites the stored report,
    even if the new one is empty.
    """
    report_df = status_report(load_bank(spark, data_dir, REPORT_FEEDS))
    return Warehouse(spark, warehouse_dir).replace(tables.CURRENT_REPORT, report_df)


def fraud_report_all_rules(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rules: BehaviourRules = NO_TIME_LIMITS,
) -> DataFrame:
    """Build the fraud report, adding cross-city card use (type 3) and amount probing (type 4)."""
    report_df = all_rules_report(load_bank(spark, data_dir, ALL_FEEDS), rules)
    return Warehouse(spark, warehouse_dir).replace(tables.ALL_RULES_REPORT, report_df)


def fraud_report_scd1(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fraud report on SCD Type 1 dimensions to reflect passport and contract renewals."""
    loader = Loader(Warehouse(spark, warehouse_dir), REPORT_FEEDS, SCD1)
    deliveries = read_deliveries(spark, data_dir, REPORT_FEEDS)
    loader.load_backlog(deliveries, loader.pending(deliveries))
    return loader.warehouse.read(SCD1.report).select(*REPORT_SCHEMA.names)


def fraud_report_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the fraud report to the archive as CSV, then read back and return the records.

    ``as_of`` is the timestamp in the export's name: the latest transaction time in the last batch.
    """
    calendar = BatchCalendar.of(read_deliveries(spark, data_dir, [TRANSACTIONS]))
    if not calendar:
        return create_empty_df(spark, columns(EXPORT_SCHEMA, as_of=TIME))
    (latest_batch,) = calendar.latest()
    warehouse = Warehouse(spark, warehouse_dir)
    report_df = fraud_report(spark, data_dir, warehouse.folder)
    export_dir = export_report(
        report_df, warehouse.archive_dir(tables.CURRENT_REPORT), latest_batch
    )
    return read_export(spark, export_dir).withColumn(
        "as_of", timestamp_literal(latest_batch.stamp)
    )


def refresh_report_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest batch into the stored report and return only the new or updated rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = read_deliveries(spark, data_dir, REPORT_FEEDS)
    loader = Loader(warehouse, REPORT_FEEDS)
    loader.catch_up(deliveries, loader.pending(deliveries).through_last(TRANSACTIONS))
    latest_date = max(
        warehouse.delivered_dates(tables.FACTS[TRANSACTIONS]), default=date.max
    )
    previous_df, current_df = (
        warehouse.read(tables.REPORT, as_of)
        for as_of in (latest_date - date.resolution, latest_date)
    )
    return diff_reports(previous_df, current_df)


def transaction_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the data mart of all clients with their accounts, cards, transactions and cities."""
    mart_df = build_mart(load_bank(spark, data_dir, MART_FEEDS))
    return Warehouse(spark, warehouse_dir).replace(tables.MART, mart_df)
