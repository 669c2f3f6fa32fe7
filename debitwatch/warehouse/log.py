"""Control table that tracks the load status and watermark for each table and batch date."""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from debitwatch.schemas import COUNT, DAY, FLAG, TEXT, TIME, columns
from debitwatch.storage import create_small_df, read_parquet

LOG_TABLE = "stg_meta"
LOG_SCHEMA = columns(
    table_name=TEXT,
    batch_date=DAY,
    rows_received=COUNT,
    rows_written=COUNT,
    batch_max=TIME,
    old_mark=TIME,
    max_update_dt=TIME,
    is_complete=FLAG,
)


@dataclass(frozen=True)
class LogEntry:
    """The load status of one table for one batch date.

    Attributes:
        table_name: the target table.
        batch_date: the date of the batch.
        rows_received: the number of rows delivered by the table's feed that day.
        rows_written: the number of rows in the day's partition, or ``None`` if the batch was
            merged into a later snapshot and has no partition of its own.
        batch_max: the latest transaction time in the batch.
        old_mark: the watermark before the batch.
        max_update_dt: the watermark after the batch.
        is_complete: false if the batch has been invalidated and must be reloaded.
        write_no: the sequence number of the log write that contains this entry.
    """

    table_name: str
    batch_date: date
    rows_received: int
    rows_written: int | None
    batch_max: datetime | None
    old_mark: datetime | None
    max_update_dt: datetime | None
    is_complete: bool = True
    write_no: int = 0


class LoadLog:
    """An append-only log where the latest entry per table and batch date takes precedence.

    Each write is a single small file, so its entries are committed atomically. The log grows with
    the number of days, not with data volume. It is read only once, which assumes a single writer.
    """

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._spark = spark
        self._folder = log_dir
        self._entries: dict[str, dict[date, LogEntry]] = {}
        log_rows = read_parquet(
            spark, log_dir, columns(LOG_SCHEMA, write_no=COUNT)
        ).collect()
        self._remember(
            LogEntry(*row) for row in sorted(log_rows, key=lambda row: row.write_no)
        )
        self.next_write_no = 1 + max((row.write_no for row in log_rows), default=0)

    def entries(self, table_name: str) -> list[LogEntry]:
        """Return a table's latest entry for each batch date, in date order."""
        return [entry for _, entry in sorted(self._entries.get(table_name, {}).items())]

    def completed(self, table_name: str) -> list[LogEntry]:
        """Return the entries for a table's completed batches, in date order."""
        return [entry for entry in self.entries(table_name) if entry.is_complete]

    def withdrawn(self, table_name: str) -> list[LogEntry]:
        """Return the entries for a table's invalidated batches that are awaiting a reload."""
        return [entry for entry in self.entries(table_name) if not entry.is_complete]

    def days_of(self, *table_names: str) -> DataFrame:
        """Return the completed batches of the given tables, one row per table and batch date."""
        records = [
            asdict(entry) for name in table_names for entry in self.completed(name)
        ]
        return create_small_df(self._spark, records, LOG_SCHEMA)

    def append(self, entries: Iterable[LogEntry]) -> None:
        """Append entries to the log atomically."""
        entries = [replace(entry, write_no=self.next_write_no) for entry in entries]
        if not entries:
            return
        entries_df = create_small_df(
            self._spark, [asdict(entry) for entry in entries], LOG_SCHEMA
        )
        partition_path = f"{self._folder}/write_no={self.next_write_no}"
        entries_df.coalesce(1).write.mode("overwrite").parquet(partition_path)
        self._remember(entries)
        self.next_write_no += 1

    def withdraw(self, entries: Iterable[LogEntry]) -> None:
        """Invalidate the given batches, hiding them from readers until they are reloaded."""
        self.append(replace(entry, is_complete=False) for entry in entries)

    def without(self, entries: Iterable[LogEntry]) -> LoadLog:
        """Return an in-memory copy of the log with the given batches invalidated."""
        log_copy = copy(self)
        log_copy._entries = {
            name: dict(by_date) for name, by_date in self._entries.items()
        }
        log_copy._remember(replace(entry, is_complete=False) for entry in entries)
        return log_copy

    def _remember(self, entries: Iterable[LogEntry]) -> None:
        for entry in entries:
            self._entries.setdefault(entry.table_name, {})[entry.batch_date] = entry
