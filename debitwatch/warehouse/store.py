"""Read and write the warehouse: plain Parquet tables under one root directory.

A load writes only the partitions for its own batch dates, then commits them to the control table.
Readers see only committed batches, so a partial load is invisible, and a retry overwrites any
files it left behind.

Batch dates are tracked per table. A table loaded from a feed holds only the dates on which that
feed delivered data, so jobs that load different tables can share a directory and run in any order.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from debitwatch.functions.times import is_in_dates
from debitwatch.operators.joins import union_all
from debitwatch.operators.marks import BatchCalendar, DailyBatch
from debitwatch.schemas import DAY, columns
from debitwatch.session import default_setting
from debitwatch.storage import (
    OwnedFolders,
    create_empty_df,
    exists,
    unique_dir_path,
    make_dir,
    read_parquet,
)
from debitwatch.warehouse.log import LOG_TABLE, LoadLog, LogEntry
from debitwatch.warehouse.tables import Layout, Table

# Keeping a writer open for each date partition lets a task write its rows without sorting them.
_CONCURRENT_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "32")


class Warehouse:
    """The tables under one root directory, by default a new one inside the shared directory.

    An instance sees the batches committed before it was opened, plus those it loads itself, so
    reads are consistent across tables. Open a new instance to see later loads.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = root_dir or unique_dir_path(spark, "warehouse")
        self.log = LoadLog(spark, f"{self.folder}/{LOG_TABLE}")
        self.own_folders = OwnedFolders(spark)

    def archive_dir(self, report: Table) -> str:
        """Return the archive directory for a report table's exports."""
        return f"{self.folder}/archive/{report.name}"

    def path(self, table: Table, batch_date: date | None = None) -> str:
        """Return the table path, or the partition path if a batch date is given."""
        table_path = f"{self.folder}/{table.name}"
        return f"{table_path}/batch_date={batch_date}" if batch_date else table_path

    def month_path(self, entry: LogEntry) -> str:
        """Return the path of a compacted month. Each compaction writes to a new path."""
        return f"{self.folder}/{entry.table_name}/{entry.batch_date:%Y-%m}_{entry.write_no}"

    def create(self, tables: Iterable[Table]) -> None:
        """Create empty directories for the control table and the given tables, if missing."""
        for name in (LOG_TABLE, *(table.name for table in tables)):
            make_dir(self.spark, f"{self.folder}/{name}")

    def without(self, entries: Iterable[LogEntry]) -> Warehouse:
        """Return a view of the warehouse with the given entries rolled back. Nothing is written."""
        preview = copy(self)
        preview.log = self.log.without(entries)
        return preview

    def completed(self, table: Table) -> list[LogEntry]:
        """Return the log entries of a table's committed batches, in date order."""
        return self.log.completed(table.name)

    def calendar(self, table: Table) -> BatchCalendar:
        """Return a table's committed batches with the watermarks used to load them."""
        return BatchCalendar(
            tuple(
                DailyBatch(
                    e.batch_date, e.batch_max, e.old_mark, {table.feed: e.rows_received}
                )
                for e in self.completed(table)
            )
        )

    def completed_dates(self, tables: Sequence[Table]) -> list[date]:
        """Return the sorted batch dates committed in any of the tables."""
        return sorted(
            {entry.batch_date for table in tables for entry in self.completed(table)}
        )

    def delivered_dates(self, table: Table) -> list[date]:
        """Return the sorted committed dates on which the table's feed delivered rows."""
        return [
            entry.batch_date for entry in self.completed(table) if entry.rows_received
        ]

    def current_dates(self, table: Table) -> set[date]:
        """Return the batch dates for which the table is up to date.

        A batch is stale if an upstream batch for the same or an earlier date was written after it.
        """
        upstream_writes = sorted(
            (e.batch_date, e.write_no) for t in table.inputs for e in self.completed(t)
        )
        upstream_dates = [batch_date for batch_date, _ in upstream_writes]
        max_write_nos = list(
            accumulate((write_no for _, write_no in upstream_writes), max, initial=0)
        )
        return {
            entry.batch_date
            for entry in self.completed(table)
            if entry.rows_received or not table.feed
            if entry.write_no
            >= max_write_nos[bisect_right(upstream_dates, entry.batch_date)]
        }

    def needed_days(self, table: Table, calendar: BatchCalendar) -> BatchCalendar:
        """Return the batches that are missing, stale or affected by pending upstream batches."""
        upstream_pending = (
            day for t in table.inputs for day in self.needed_days(t, calendar).dates
        )
        rebuild_from = min(upstream_pending, default=date.max)
        up_to_date = self.current_dates(table)
        batches = calendar.delivering(table.feed) if table.feed else calendar
        return batches.where(
            lambda b: b.batch_date >= rebuild_from or b.batch_date not in up_to_date
        )

    def lacks_snapshot(self, table: Table, as_of: date) -> bool:
        """Return whether the snapshot for ``as_of`` was skipped and merged into a later one."""
        row_counts = [
            e.rows_written for e in self.completed(table) if e.batch_date <= as_of
        ]
        return row_counts[-1:] == [None]

    def mark(self, table: Table, as_of: date = date.max) -> datetime | None:
        """Return the stored watermark, or None if no transaction time has been seen."""
        watermarks = [
            e.max_update_dt for e in self.completed(table) if e.batch_date <= as_of
        ]
        return watermarks[-1] if watermarks else None

    def read(
        self,
        table: Table,
        as_of: date = date.max,
        uncommitted_counts: Mapping[date, int | None] | None = None,
    ) -> DataFrame:
        """Read a table as of a batch date. If partitioned, its last column is ``batch_date``."""
        if table.layout is Layout.WHOLE:
            return read_parquet(self.spark, self.path(table), table.schema)
        row_counts = {e.batch_date: e.rows_written for e in self.completed(table)} | (
            uncommitted_counts or {}
        )
        visible_dates = sorted(day for day in row_counts if day <= as_of)
        if table.layout is Layout.SNAPSHOTS:
            visible_dates = visible_dates[-1:]
            if visible_dates and row_counts[visible_dates[0]] is None:
                raise LookupError(
                    f"{table.name} was loaded past {as_of} without a snapshot of it"
                )
        return self.read_days(table, [day for day in visible_dates if row_counts[day]])

    def read_days(self, table: Table, dates: Sequence[date]) -> DataFrame:
        """Read the given batch dates from a table, whether or not they are committed."""
        schema = columns(table.schema, batch_date=DAY)
        compacted_paths = self.consolidated(table)
        dfs = [create_empty_df(self.spark, schema)]
        if partition_paths := self.day_folders(
            table, [day for day in dates if day not in compacted_paths]
        ):
            dfs = [
                self.spark.read.load(
                    partition_paths, "parquet", schema, basePath=self.path(table)
                )
            ]
        if compacted_dates := [day for day in dates if day in compacted_paths]:
            compacted_df = self.spark.read.load(
                sorted({compacted_paths[day] for day in compacted_dates}),
                "parquet",
                schema,
            )
            dfs.append(compacted_df.where(is_in_dates("batch_date", compacted_dates)))
        return union_all(dfs)

    def consolidated(self, table: Table) -> dict[date, str]:
        """Map each compacted date to its monthly path, excluding dates replayed since then."""
        month_entries = {
            month_entry.batch_date: month_entry
            for month_entry in self.log.completed(table.months_name)
        }
        return {
            entry.batch_date: self.month_path(month_entry)
            for entry in self.completed(table)
            if (month_entry := month_entries.get(entry.batch_date.replace(day=1)))
            if month_entry.write_no > entry.write_no
        }

    def day_folders(self, table: Table, dates: Iterable[date]) -> list[str]:
        """Return the existing partition paths for the dates. An empty batch may not have one."""
        paths = (self.path(table, day) for day in dates)
        return [path for path in paths if exists(self.spark, path)]

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and return its new contents."""
        conform_schema(df, table).write.mode("overwrite").parquet(self.path(table))
        return self.read(table)


class LoadTransaction:
    """A set of writes for consecutive batches that become visible atomically at ``commit``."""

    def __init__(self, warehouse: Warehouse, calendar: BatchCalendar) -> None:
        self.warehouse = warehouse
        self.calendar = calendar
        self._written: dict[Table, dict[date, int | None]] = {}

    def days_of(self, table: Table) -> BatchCalendar:
        """Return this load's pending batches for a table. Its other batches are left unchanged."""
        return self.warehouse.needed_days(table, self.calendar)

    def write(
        self, table: Table, df: DataFrame, batches: BatchCalendar | None = None
    ) -> int:
        """Write the given or pending batches by ``batch_date`` and return the row count."""
        return self._write_days(table, df, (batches or self.days_of(table)).dates)

    def write_snapshot(self, table: Table, df: DataFrame) -> int:
        """Write a full snapshot of the table as of its last pending batch."""
        batches = self.days_of(table)
        self.pass_over(table, batches.backlog())
        return self._write_days(table, df, batches.latest().dates)

    def pass_over(self, table: Table, batches: BatchCalendar) -> None:
        """Mark batches as loaded without writing snapshots for them."""
        self._written.setdefault(table, {}).update(dict.fromkeys(batches.dates))

    def sizes(self, table: Table) -> dict[date, int]:
        """Return the row count of each partition written by this load."""
        return {
            day: n for day, n in self._written.get(table, {}).items() if n is not None
        }

    def read(self, table: Table, as_of: date | None = None) -> DataFrame:
        """Read a table with this load's uncommitted writes, by default as of its last batch."""
        return self.warehouse.read(
            table, as_of or self.calendar.dates[-1], self._written.get(table)
        )

    def read_before(self, table: Table) -> DataFrame:
        """Read a table as of the day before its first pending batch."""
        return self.warehouse.read(
            table, self.days_of(table).dates[0] - date.resolution
        )

    def commit(self, *extra_entries: LogEntry) -> None:
        """Commit every table's written batches and their watermarks to the control table."""
        entries = (
            LogEntry(
                table_name=table.name,
                batch_date=batch.batch_date,
                rows_received=batch.received.get(table.feed, 0),
                rows_written=row_counts[batch.batch_date],
                batch_max=batch.batch_max,
                old_mark=batch.old_mark,
                max_update_dt=batch.new_mark,
            )
            for table, row_counts in self._written.items()
            for batch in self.calendar
            if batch.batch_date in row_counts
        )
        self.warehouse.log.append([*entries, *extra_entries])

    def _write_days(self, table: Table, df: DataFrame, dates: Sequence[date]) -> int:
        warehouse = self.warehouse
        observation = Observation()
        if not dates:
            return 0
        warehouse.own_folders.claim(warehouse.path(table, day) for day in dates)
        if len(dates) == 1:
            observed_df = conform_schema(df, table).observe(
                observation, F.count("*").alias(str(dates[0]))
            )
            observed_df.write.mode("overwrite").parquet(warehouse.path(table, dates[0]))
        else:
            # Clear existing partitions first: dynamic overwrite would keep rows from an aborted
            # load if their batch is now empty.
            for partition_path in warehouse.day_folders(table, dates):
                create_empty_df(warehouse.spark, table.schema).write.mode(
                    "overwrite"
                ).parquet(partition_path)
            count_exprs = (
                F.count_if(is_in_dates("batch_date", [d])).alias(str(d)) for d in dates
            )
            observed_df = conform_schema(df, table, "batch_date").observe(
                observation, *count_exprs
            )
            writer = observed_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            with default_setting(warehouse.spark, *_CONCURRENT_WRITERS_SETTING):
                writer.partitionBy("batch_date").parquet(warehouse.path(table))
        metrics = observation.get
        row_counts = {day: metrics.get(str(day), 0) for day in dates}
        self._written.setdefault(table, {}).update(row_counts)
        return sum(row_counts.values())


def conform_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select and cast columns to match the table schema, followed by ``extra_cols``."""
    input_schema = df.schema
    typed_cols = (
        (
            c.name
            if input_schema[c.name].dataType == c.dataType
            else F.col(c.name).cast(c.dataType)
        )
        for c in table.schema
    )
    return df.select(*typed_cols, *extra_cols)
