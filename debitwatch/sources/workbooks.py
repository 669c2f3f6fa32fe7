"""Terminal and blacklist workbook sources. Tasks extract cells; Spark maps them to typed columns."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.functions.times import day_literal, parse_date
from debitwatch.schemas import BLACKLIST, TERMINALS, Feed
from debitwatch.sources import xlsx
from debitwatch.sources.inbox import daily_files, file_date
from debitwatch.storage import materialize

cloudpickle.register_pickle_by_value(xlsx)

SHEET_NAMES = {TERMINALS: "terminals", BLACKLIST: "blacklist"}

# Excel stores dates as the number of days since this epoch.
_EXCEL_EPOCH = date(1899, 12, 30)
_LINEAGE_COLUMNS = ("file_path", "row_no", "batch_date")


def unpack_workbooks(workbooks_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract cells from a feed's daily workbooks, with one error row per unreadable workbook.

    Parsing costs far more than reading the files, so they are rebalanced across tasks first, and
    the result is materialized once for all downstream consumers.
    """
    scan_fn = partial(
        xlsx.scan_sheets, sheet=SHEET_NAMES[feed], width=len(feed.source_schema)
    )
    cells_df = (
        daily_files(workbooks_df, feed)
        .select("file_path", "content")
        .hint("rebalance", "file_path")
        .mapInArrow(scan_fn, xlsx.CELLS_DDL)
    )
    return materialize(
        cells_df.withColumn("batch_date", file_date(feed)), f"{feed.name}-cells"
    )


def get_unreadable_workbooks(cells_df: DataFrame) -> DataFrame:
    """Return the workbooks that can't be opened or are missing the expected sheet."""
    return cells_df.where(F.col("reason").isNotNull()).select(
        "file_path", "batch_date", "reason"
    )


def terminal_rows(cells_df: DataFrame) -> DataFrame:
    """Map extracted cells to the terminal source columns by position."""
    indexed_names = enumerate(TERMINALS.source_schema.names)
    return _drop_header(cells_df).select(
        *_LINEAGE_COLUMNS, *(F.col("cells")[i].alias(n) for i, n in indexed_names)
    )


def parse_blacklist_rows(cells_df: DataFrame) -> DataFrame:
    """Parse extracted cells into blacklist entries. ``bad_date`` flags unparseable dates."""
    raw_date = F.col("cells")[0]
    passport = F.col("cells")[1]
    entry_dt = F.when(F.col("is_number")[0], _parse_serial_date(raw_date)).otherwise(
        parse_date(raw_date)
    )
    return _drop_header(cells_df).select(
        *_LINEAGE_COLUMNS,
        passport.alias("passport_num"),
        entry_dt.alias("entry_dt"),
        (raw_date.isNotNull() & entry_dt.isNull()).alias("bad_date"),
    )


def _drop_header(cells_df: DataFrame) -> DataFrame:
    return cells_df.where(F.col("row_no") > 1)


def _parse_serial_date(raw_value: Column) -> Column:
    serial = raw_value.try_cast("double").try_cast("int")
    is_in_range = serial.between(
        (date.min - _EXCEL_EPOCH).days, (date.max - _EXCEL_EPOCH).days
    )
    return F.when(is_in_range, F.date_add(day_literal(_EXCEL_EPOCH), serial))
