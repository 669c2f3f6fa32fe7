"""Input readers and output formatting shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.fraud.mart import BankTables, filter_debits
from debitwatch.functions.times import INITIAL_WATERMARK, timestamp_literal
from debitwatch.schemas import BLACKLIST, MASTER_FEEDS, TERMINALS, TRANSACTIONS, Feed
from debitwatch.sources.deliveries import read_deliveries, read_feed
from debitwatch.storage import exists
from debitwatch.warehouse.loader import Loader
from debitwatch.warehouse.log import LOG_TABLE
from debitwatch.warehouse.store import Warehouse

MART_FEEDS = (TRANSACTIONS, TERMINALS, *MASTER_FEEDS)


def load_bank(spark: SparkSession, data_dir: str, feeds: Sequence[Feed]) -> BankTables:
    """Return the fact and dimension tables produced by an insert-only load of all batches.

    If ``data_dir`` points to an existing insert-only warehouse, its stored tables are read instead.
    """
    if exists(spark, f"{data_dir}/{LOG_TABLE}"):
        loader = Loader(Warehouse(spark, data_dir), feeds)
        required_tables = (
            loader.mode.table(feed) for feed in feeds if feed is not BLACKLIST
        )
        if not all(
            map(loader.warehouse.completed, [*required_tables, *loader.reports])
        ):
            raise LookupError(f"{data_dir} holds no insert-only load of {list(feeds)}")
        return loader.bank()
    return BankTables.from_deliveries(read_deliveries(spark, data_dir, feeds))


def read_delivered_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source debits with a card number, including late-arriving and duplicate rows."""
    return filter_debits(read_feed(spark, data_dir, TRANSACTIONS))


def card_number() -> Column:
    """Return the card join key aliased to its output name, ``card_num``."""
    return F.col("card_key").alias("card_num")


def format_audit_timestamps(dimension: DataFrame) -> DataFrame:
    """Cast audit timestamps to strings, since the year 9999 is out of bounds for pandas."""
    return dimension.withColumns(
        {c: F.col(c).cast("string") for c in ("create_dt", "update_dt")}
    )


def watermark_or_initial(watermark: Column | str) -> Column:
    """Return the watermark, defaulting to ``INITIAL_WATERMARK`` before the first transaction."""
    return F.coalesce(watermark, timestamp_literal(INITIAL_WATERMARK))
