"""Streaming warehouse ingestion: daily loads, raw line staging, deduplication and card upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.fraud.report import with_debit_counts
from debitwatch.fraud.status import find_suspicious_operations
from debitwatch.functions.general import is_true
from debitwatch.functions.operations import total
from debitwatch.functions.times import calendar_day, is_in_dates, timestamp_literal
from debitwatch.operators.joins import union_all
from debitwatch.schemas import (
    ALL_FEEDS,
    CARDS,
    COUNT,
    DAY,
    MONEY_SUM,
    TEXT,
    TIME,
    TRANSACTIONS,
    columns,
)
from debitwatch.sources.inbox import daily_files
from debitwatch.sources.transaction_files import bad_lines, good_lines, parse_lines
from debitwatch.storage import materialize
from debitwatch.streaming.site import Site, write_tables_concurrently
from debitwatch.warehouse.inbox_load import unloaded_files
from debitwatch.warehouse.loader import Loader
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import BAD_LINES, CONSUMED_FILES, REPORT, PENDING_FILES

_STAGED_LINES = columns(
    columns(file_path=TEXT, line_no=COUNT, batch_date=DAY), TRANSACTIONS.schema
)
_CARD_DIMENSION = columns(CARDS.schema, first_batch=DAY, last_batch=DAY)
_FILE_TOTALS = columns(
    file_path=TEXT,
    batch_date=DAY,
    good_lines=COUNT,
    bad_lines=COUNT,
    total_amt=MONEY_SUM,
    latest_time=TIME,
)


def ingest_arrivals(site: Site, count_debits: bool = True) -> DataFrame:
    """Load each incoming daily batch of transactions, with the other feeds up to that date.

    Daily batches must arrive complete and in date order; several may be pending. The stream only
    records file paths, and loading starts once all are recorded, so micro-batch size doesn't
    matter. The warehouse, in the job's directory, stores and exports a report for each day and
    tracks consumed and late-arriving files. Returns the latest report, by default with a debit
    count for each row, which requires a full scan of the fact table.
    """
    arrivals_table = site.table("arrived_files", PENDING_FILES.schema)
    files_df = site.arriving(TRANSACTIONS).select("_metadata.file_path", "batch_date")
    site.drain_into(
        files_df,
        lambda batch_df, epoch: arrivals_table.write(epoch, batch_df.distinct()),
    )

    warehouse = Warehouse(site.spark, site.store_dir)
    loader = Loader(warehouse)
    pending_df = unloaded_files(warehouse, arrivals_table.read())
    if paths := sorted({row.file_path for row in pending_df.collect()}):
        deliveries = {
            feed: site.delivered(feed) for feed in ALL_FEEDS if feed is not TRANSACTIONS
        }
        deliveries[TRANSACTIONS] = site.arrived(TRANSACTIONS, paths)
        pending_days = loader.pending(deliveries).through_last(TRANSACTIONS)
        loader.load_backlog(deliveries, pending_days, also={CONSUMED_FILES: pending_df})
    report_df = warehouse.read(REPORT).drop("batch_date")
    if not count_debits:
        return report_df
    return with_debit_counts(report_df, find_suspicious_operations(loader.bank()))


def stage_transaction_files(site: Site) -> DataFrame:
    """Parse incoming lines, staging the valid ones and quarantining the invalid ones.

    Returns control totals per file, computed from the stored rows.
    """
    staging_table = site.table("stg_transactions", _STAGED_LINES)
    quarantine_table = site.table(BAD_LINES.name, BAD_LINES.schema)
    totals_table = site.table("stg_file_totals", _FILE_TOTALS)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        parsed_df = parse_lines(batch_df)
        valid_df, invalid_df = write_tables_concurrently(
            epoch,
            {
                staging_table: good_lines(parsed_df),
                quarantine_table: bad_lines(parsed_df),
            },
        )
        valid_metrics_df = valid_df.select(
            "file_path",
            F.lit(1).alias("good_lines"),
            F.col("amt").alias("total_amt"),
            F.col("trans_date").alias("latest_time"),
        )
        invalid_metrics_df = invalid_df.select("file_path", F.lit(1).alias("bad_lines"))
        files_df = daily_files(batch_df.select("file_path").distinct(), TRANSACTIONS)
        totals_table.write(
            epoch,
            _aggregate_file_totals(
                union_all([files_df, valid_metrics_df, invalid_metrics_df])
            ),
        )

    site.drain_into(site.arriving_lines(), process_batch)
    return _aggregate_file_totals(totals_table.read())


def _aggregate_file_totals(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("file_path").agg(
        F.max("batch_date").alias("batch_date"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("good_lines", "bad_lines")
        ),
        total("total_amt").alias("total_amt"),
        F.max("latest_time").alias("latest_time"),
    )


def deduplicate_transactions(site: Site) -> DataFrame:
    """Deduplicate transactions, however late the duplicates arrive, and return all stored rows.

    A row newer than the high-water mark can't duplicate a stored row. Only the few remaining rows
    are checked against stored data, and only in the partitions for their transaction dates.
    """
    deduplicated_table = site.table(
        "unique_transactions", columns(TRANSACTIONS.schema, trans_day=DAY), "trans_day"
    )
    high_water_table = site.table("horizon", columns(trans_date=TIME))

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        high_water_df = high_water_table.read_epoch(epoch - 1)
        batch_df = batch_df.drop("batch_date").withColumn(
            "trans_day", calendar_day("trans_date")
        )
        if epoch:
            is_newer = is_true(
                F.col("trans_date")
                > timestamp_literal(high_water_df.first().trans_date)
            )
            late_df = _anti_join_small_left(
                batch_df.where(~is_newer), deduplicated_table.read_through(epoch - 1)
            )
            batch_df = batch_df.where(is_newer).unionByName(late_df)
        timestamps_df = (
            deduplicated_table.write(epoch, batch_df.distinct())
            .select("trans_date")
            .union(high_water_df)
        )
        high_water_table.write(
            epoch, timestamps_df.agg(F.max("trans_date").alias("trans_date"))
        )

    site.drain_into(site.arriving(TRANSACTIONS), process_batch)
    return deduplicated_table.read().drop("trans_day")


def _anti_join_small_left(small_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return rows not yet stored. An anti join can't broadcast its left side, so semi join first."""
    small_df = materialize(small_df.distinct(), "late-rows")
    days = [row.trans_day for row in small_df.select("trans_day").distinct().collect()]
    matches_null_day = F.col("trans_day").isNull() & F.lit(None in days)
    candidates_df = stored_df.where(
        matches_null_day | is_in_dates("trans_day", list(filter(None, days)))
    )
    join_condition = [
        candidates_df[name].eqNullSafe(small_df[name]) for name in small_df.columns
    ]
    return small_df.subtract(
        candidates_df.join(small_df, join_condition, "left_semi").select(
            *small_df.columns
        )
    )


def upsert_cards(site: Site) -> DataFrame:
    """Upsert incoming extracts into the card dimension, one row per card, and return it.

    The latest extract takes precedence, regardless of arrival order. Rows with a null card number
    are quarantined. Each micro-batch merges only the cards that it contains.
    """
    dimension_table = site.state("dim_cards", _CARD_DIMENSION, "card_num")
    quarantine_table = site.table("err_cards", columns(CARDS.schema, batch_date=DAY))

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        has_card_num = F.col("card_num").isNotNull()
        updates_df = batch_df.where(has_card_num).withColumnRenamed(
            "batch_date", "first_batch"
        )
        merged_df = (
            updates_df.withColumn("last_batch", F.col("first_batch"))
            .unionByName(dimension_table.before(epoch, updates_df))
            .groupBy("card_num")
            .agg(
                F.max(F.struct("last_batch", *CARDS.attributes)).alias("newest"),
                F.min("first_batch").alias("first_batch"),
            )
            .select("card_num", "newest.*", "first_batch")
        )
        write_tables_concurrently(
            epoch,
            {
                dimension_table: merged_df,
                quarantine_table: batch_df.where(~has_card_num),
            },
        )

    site.drain_into(site.arriving(CARDS), process_batch)
    return dimension_table.read()
