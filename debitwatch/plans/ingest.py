"""Inbox ingestion jobs: discover pending batches, parse their files and quarantine invalid data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.schemas import BLACKLIST, TERMINALS
from debitwatch.sources.deliveries import read_inbox_lines, read_inbox_workbooks
from debitwatch.sources.inbox import group_files_into_batches, list_files
from debitwatch.sources.transaction_files import bad_lines, good_lines, parse_lines
from debitwatch.sources.workbooks import (
    parse_blacklist_rows,
    terminal_rows,
    unpack_workbooks,
    get_unreadable_workbooks,
)
from debitwatch.storage import materialize
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import (
    INBOX_BAD_BLACKLISTS,
    INBOX_BAD_LINES,
    INBOX_BAD_TERMINALS,
)


def discover_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pending files into batches by folder and date, with completeness and load order."""
    data_line_count = F.count_if(F.col("line_no") > 1).alias("data_lines")
    text_files = (
        read_inbox_lines(spark, data_dir).groupBy("file_path").agg(data_line_count)
    )
    files = list_files(text_files, read_inbox_workbooks(spark, data_dir))
    return group_files_into_batches(files, F.max("data_lines").alias("data_lines"))


def read_transaction_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse pending text files into typed transactions and quarantine invalid lines."""
    parsed = materialize(parse_lines(read_inbox_lines(spark, data_dir)), "parsed-lines")
    Warehouse(spark, warehouse_dir).replace(INBOX_BAD_LINES, bad_lines(parsed))
    return good_lines(parsed)


def quarantine_transaction_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid pending lines with a rejection reason so they can be fixed and resent."""
    rejected = bad_lines(parse_lines(read_inbox_lines(spark, data_dir)))
    return Warehouse(spark, warehouse_dir).replace(INBOX_BAD_LINES, rejected)


def read_terminal_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read terminals from pending workbooks and quarantine unreadable workbooks."""
    cells = unpack_workbooks(read_inbox_workbooks(spark, data_dir), TERMINALS)
    Warehouse(spark, warehouse_dir).replace(
        INBOX_BAD_TERMINALS, get_unreadable_workbooks(cells)
    )
    return terminal_rows(cells)


def read_blacklist_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read blacklisted passports from pending workbooks and quarantine unreadable workbooks."""
    cells = unpack_workbooks(read_inbox_workbooks(spark, data_dir), BLACKLIST)
    Warehouse(spark, warehouse_dir).replace(
        INBOX_BAD_BLACKLISTS, get_unreadable_workbooks(cells)
    )
    return parse_blacklist_rows(cells)
