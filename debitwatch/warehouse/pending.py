"""Find pending batches and their watermarks, and reject loads that would be unsafe."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from debitwatch.functions.times import is_in_dates
from debitwatch.operators.marks import BatchCalendar, DailyBatch, advance_watermark
from debitwatch.schemas import BLACKLIST, TRANSACTIONS, Feed, FeedRows
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import FACTS, Table

logger = logging.getLogger(__name__)


class LoadRefusedError(ValueError):
    """An unsafe load was rejected without modifying any fact or dimension table."""


class OutOfOrderError(LoadRefusedError):
    """A batch arrived after later batches were loaded. Loading it requires a replay."""

    def __init__(self, batch_date: date, latest_loaded: date) -> None:
        super().__init__(
            f"the batch of {batch_date} is older than the loaded batch of {latest_loaded}; "
            f"replay the warehouse from {batch_date}"
        )
        self.batch_date = batch_date


class IncompleteReplayError(LoadRefusedError):
    """A replay is missing some of the input used by the original load."""


def get_pending_days(
    warehouse: Warehouse,
    feed_dfs: FeedRows,
    tables: Sequence[Table],
    expected_dates: Sequence[date] = (),
    event_time_cols: Mapping[Feed, Column] | None = None,
) -> BatchCalendar:
    """Return the incoming and stored batches, starting at the earliest that any table needs.

    Args:
        warehouse: the target warehouse. Its stored transaction watermark always applies.
        feed_dfs: the input DataFrame for each feed.
        tables: the tables to load.
        expected_dates: batch dates to include even if no feed has rows for them.
        event_time_cols: the columns that advance the watermark; defaults to the transaction time.

    Raises:
        OutOfOrderError: if a table would have to load a batch older than one it already holds.
        IncompleteReplayError: if a rolled-back batch is missing or has fewer rows than before.
    """

    def get_rows_to_count(feed: Feed) -> DataFrame:
        """Exclude loaded batches except the latest, which is recounted to detect late rows."""
        feed_tables = [table for table in tables if table.feed is feed] or tables
        loaded_dates = sorted(
            set.intersection(*map(warehouse.current_dates, feed_tables))
        )
        return feed_dfs[feed].where(~is_in_dates("batch_date", loaded_dates[:-1]))

    incoming = BatchCalendar.of(
        {feed: get_rows_to_count(feed) for feed in feed_dfs}, clocks=event_time_cols
    )
    calendar = _with_stored_days(warehouse, tables, incoming, expected_dates)
    pending = {table: warehouse.needed_days(table, calendar) for table in tables}
    for table, batches in pending.items():
        if batches and not table.inputs:
            _check_order(warehouse, table, batches)
            check_replay_complete(warehouse, table, batches, through=batches.dates[-1])
    start_date = min(
        (day for batches in pending.values() for day in batches.dates), default=date.max
    )
    return calendar.where(lambda batch: batch.batch_date >= start_date)


def check_replay_complete(
    warehouse: Warehouse, table: Table, batches: BatchCalendar, through: date = date.max
) -> None:
    """Raise if a rolled-back batch would be skipped or reloaded from fewer rows than before."""
    received_counts = {
        batch.batch_date: batch.received.get(table.feed, 0) for batch in batches
    }
    for entry in warehouse.log.withdrawn(table.name):
        row_count = received_counts.get(entry.batch_date, 0)
        if entry.batch_date <= through and row_count < entry.rows_received:
            raise IncompleteReplayError(
                f"{table.name} was loaded from {entry.rows_received} rows of {entry.batch_date}, "
                f"but only {row_count} are there now"
            )


def _with_stored_days(
    warehouse: Warehouse,
    tables: Sequence[Table],
    incoming: BatchCalendar,
    expected_dates: Sequence[date],
) -> BatchCalendar:
    """Merge incoming and stored batches. Stored metadata takes precedence for the same date."""
    received_counts = {
        day: {} for day in (*expected_dates, *warehouse.completed_dates(tables))
    }
    received_counts |= {batch.batch_date: dict(batch.received) for batch in incoming}
    for table in (table for table in tables if not table.inputs):
        for entry in (
            entry for entry in warehouse.completed(table) if entry.rows_received
        ):
            if (
                received_counts[entry.batch_date].get(table.feed, 0)
                > entry.rows_received
            ):
                logger.warning(
                    "%s of %s came late and wait for a replay",
                    table.feed.name,
                    entry.batch_date,
                )
            received_counts[entry.batch_date][table.feed] = entry.rows_received

    fact = FACTS[TRANSACTIONS]
    watermark_tables = [fact] if fact in tables else [*tables, fact]
    log_entries = {
        entry.batch_date: entry
        for table in watermark_tables
        for entry in warehouse.completed(table)
    }
    max_event_times = {batch.batch_date: batch.batch_max for batch in incoming}
    batches = []
    watermark = None
    for batch_date in sorted(received_counts.keys() | log_entries.keys()):
        batch_max = max_event_times.get(batch_date)
        if entry := log_entries.get(batch_date):
            batch_max = entry.batch_max or batch_max
            watermark = advance_watermark(watermark, entry.old_mark)
        if batch_date in received_counts:
            batches.append(
                DailyBatch(
                    batch_date, batch_max, watermark, received_counts[batch_date]
                )
            )
        watermark = advance_watermark(watermark, batch_max)
    return BatchCalendar(tuple(batches))


def _check_order(warehouse: Warehouse, table: Table, batches: BatchCalendar) -> None:
    """Raise if the batches are out of order for the table.

    Transactions are also out of order if they would advance a stored blacklist batch's watermark.
    """
    conflicting_dates = [
        day for day in warehouse.current_dates(table) if day > batches.dates[0]
    ]
    if table is FACTS[TRANSACTIONS]:
        conflicting_dates += (
            entry.batch_date
            for entry in warehouse.completed(FACTS[BLACKLIST])
            if advance_watermark(entry.old_mark, batches.before(entry.batch_date).mark)
            != entry.old_mark
        )
    if conflicting_dates:
        raise OutOfOrderError(batches.dates[0], max(conflicting_dates))
