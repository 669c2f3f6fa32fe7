"""Compact the daily partitions of closed months into fewer files.

Each month is written to a new directory and validated against its daily partitions. A single
control table entry then switches readers over atomically, so they see each row exactly once even
if the job is interrupted. Rows keep their ``batch_date``, so as-of reads and replays are
unaffected.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import groupby
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from debitwatch.session import run_concurrently
from debitwatch.storage import glob_paths, total_bytes
from debitwatch.warehouse.log import LogEntry
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import (
    CARD_DEBIT_DAYS,
    FACTS,
    INSERT_ONLY_DIMENSIONS,
    Table,
)

GROWING_TABLES = (*FACTS.values(), *INSERT_ONLY_DIMENSIONS.values(), CARD_DEBIT_DAYS)
FILE_BYTES = 256 * 2**20


class CompactionError(RuntimeError):
    """A compacted month does not match its daily partitions, which remain in use."""


def compact_months(warehouse: Warehouse, open_day: date | None = None) -> list[str]:
    """Compact all months before the month of ``open_day`` (default: the latest loaded day).

    Superseded partitions are deleted only if this ``warehouse`` instance wrote them. Directories
    from earlier runs are never deleted; their paths are returned instead. New readers don't need
    them, so their owner may delete them, but only before the next load, since a replay would
    write to them again.
    """
    open_day = open_day or max(
        warehouse.completed_dates(GROWING_TABLES), default=date.min
    )
    rewrites = []
    for table in GROWING_TABLES:
        compacted = warehouse.consolidated(table)
        for month, month_entries in groupby(
            warehouse.completed(table), lambda e: e.batch_date.replace(day=1)
        ):
            days = list(month_entries)
            if month < open_day.replace(day=1) and any(
                e.batch_date not in compacted for e in days
            ):
                rewrites.append(partial(_rewrite_month, warehouse, table, month, days))
    warehouse.log.append(run_concurrently(warehouse.spark, rewrites))

    superseded = [
        path
        for table in GROWING_TABLES
        for path in _list_superseded_folders(warehouse, table)
    ]
    return [path for path in superseded if not warehouse.own_folders.remove(path)]


def _rewrite_month(
    warehouse: Warehouse, table: Table, month: date, days: list[LogEntry]
) -> LogEntry:
    entry = LogEntry(
        table_name=table.months_name,
        batch_date=month,
        rows_received=sum(day.rows_received for day in days),
        rows_written=sum(day.rows_written for day in days),
        batch_max=None,
        old_mark=days[0].old_mark,
        max_update_dt=days[-1].max_update_dt,
        write_no=warehouse.log.next_write_no,
    )
    spark = warehouse.spark
    path = warehouse.month_path(entry)
    rows = warehouse.read_days(
        table, [day.batch_date for day in days if day.rows_written]
    )
    num_files = max(1, ceil(total_bytes(spark, rows.inputFiles()) / FILE_BYTES))
    rows.coalesce(num_files).write.mode("overwrite").parquet(path)
    output_checksum = _checksum(spark.read.schema(rows.schema).parquet(path))
    if output_checksum != _checksum(rows) or output_checksum.rows != entry.rows_written:
        raise CompactionError(
            f"{path} doesn't hold the rows that {table.name} loaded that month"
        )
    return entry


def _checksum(rows: DataFrame) -> Row:
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(38, 0)"
    )
    return rows.agg(F.count("*").alias("rows"), F.sum(row_hash)).first()


def _list_superseded_folders(warehouse: Warehouse, table: Table) -> list[str]:
    """List daily partitions that have been compacted, plus stale or orphaned monthly versions."""
    compacted = warehouse.consolidated(table)
    active_names = {path.rpartition("/")[2] for path in compacted.values()}
    version_paths = glob_paths(
        warehouse.spark, f"{warehouse.folder}/{table.months_name}/*"
    )
    stale_paths = [
        path for path in version_paths if path.rpartition("/")[2] not in active_names
    ]
    return warehouse.day_folders(table, compacted) + stale_paths
