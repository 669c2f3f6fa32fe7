"""The batch calendar and the high watermark that determines which fact rows are loaded.

A batch's watermark is the latest transaction time in all earlier batches, so it never decreases.
The calendar holds one entry per day regardless of data volume, and embeds its values in query
plans as literals, so any number of batches can be filtered in one scan without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.functions.times import (
    date_array,
    day_start,
    is_in_dates,
    timestamp_literal,
)
from debitwatch.operators.joins import union_all
from debitwatch.schemas import TRANSACTIONS, Feed, FeedRows


@dataclass(frozen=True)
class DailyBatch:
    """Metadata for one day's batch.

    Attributes:
        batch_date: the date of the files and extracts.
        batch_max: the latest transaction time in the batch, before filtering.
        old_mark: the watermark that the batch's rows must exceed; None before the first transaction.
        received: the row count of each non-empty feed.
    """

    batch_date: date
    batch_max: datetime | None
    old_mark: datetime | None
    received: Mapping[Feed, int]

    @property
    def new_mark(self) -> datetime | None:
        """The watermark after this batch is loaded."""
        return advance_watermark(self.old_mark, self.batch_max)

    @property
    def start(self) -> datetime:
        """Midnight at the start of the batch date."""
        return datetime.combine(self.batch_date, time.min)

    @property
    def stamp(self) -> datetime:
        """The timestamp used for this batch in audit columns and exports."""
        return self.batch_max or self.start


def advance_watermark(
    watermark: datetime | None, batch_max: datetime | None
) -> datetime | None:
    """Return the later timestamp. An empty or stale batch leaves the watermark unchanged."""
    return max(filter(None, (watermark, batch_max)), default=None)


@dataclass(frozen=True)
class BatchCalendar:
    """Daily batches in date order."""

    days: tuple[DailyBatch, ...]

    @classmethod
    def of(
        cls, feed_rows: FeedRows, clocks: Mapping[Feed, Column] | None = None
    ) -> BatchCalendar:
        """Build a calendar of the dates on which any feed has rows, in one column-pruned scan.

        Args:
            feed_rows: the rows of each feed.
            clocks: the event-time columns that advance the watermark; defaults to transaction time.
        """
        if not feed_rows:
            return cls(())
        clocks = clocks or {TRANSACTIONS: F.col("trans_date")}
        feeds_by_name = {feed.name: feed for feed in feed_rows}
        event_times = union_all(
            rows.select(
                "batch_date",
                F.lit(feed.name).alias("feed"),
                clocks.get(feed, timestamp_literal(None)).alias("time"),
            )
            for feed, rows in feed_rows.items()
        )
        batch_stats = event_times.groupBy("batch_date", "feed").agg(
            F.count("*").alias("rows"), F.max("time").alias("latest")
        )
        batches, watermark = [], None
        for batch_date, group in groupby(
            sorted(batch_stats.collect()), lambda row: row.batch_date
        ):
            feed_stats = list(group)
            batch_max = max(
                (row.latest for row in feed_stats if row.latest), default=None
            )
            row_counts = {feeds_by_name[row.feed]: row.rows for row in feed_stats}
            batches.append(DailyBatch(batch_date, batch_max, watermark, row_counts))
            watermark = batches[-1].new_mark
        return cls(tuple(batches))

    def __iter__(self) -> Iterator[DailyBatch]:
        return iter(self.days)

    def __len__(self) -> int:
        return len(self.days)

    @property
    def dates(self) -> list[date]:
        """The batch dates in order."""
        return [batch.batch_date for batch in self]

    @property
    def mark(self) -> datetime | None:
        """The watermark after the last batch. No loaded transaction is later."""
        return self.days[-1].new_mark if self else None

    def where(self, predicate: Callable[[DailyBatch], bool]) -> BatchCalendar:
        """Filter the batches, preserving each one's watermark from the full calendar."""
        return BatchCalendar(tuple(filter(predicate, self)))

    def delivering(self, feed: Feed) -> BatchCalendar:
        """Return the batches in which ``feed`` has rows."""
        return self.where(lambda batch: feed in batch.received)

    def through_last(self, feed: Feed) -> BatchCalendar:
        """Return the batches up to and including the last one in which ``feed`` has rows."""
        last = self.delivering(feed).dates[-1:]
        return self.where(lambda batch: bool(last) and batch.batch_date <= last[0])

    def before(self, cutoff: date) -> BatchCalendar:
        """Return the batches dated before ``cutoff``."""
        return self.where(lambda batch: batch.batch_date < cutoff)

    def split_after(self, dates: Collection[date]) -> list[BatchCalendar]:
        """Split into consecutive calendars, each ending on one of ``dates`` or the last batch."""
        ends = [
            n for n, day in enumerate(self.dates, 1) if day in dates or n == len(self)
        ]
        return [
            BatchCalendar(self.days[start:end]) for start, end in pairwise([0, *ends])
        ]

    def one_by_one(self) -> list[BatchCalendar]:
        """Return a separate calendar for each batch."""
        return [BatchCalendar((batch,)) for batch in self]

    def earliest(self) -> BatchCalendar:
        """Return a calendar with only the first batch."""
        return BatchCalendar(self.days[:1])

    def backlog(self) -> BatchCalendar:
        """Return a calendar with all batches except the last."""
        return BatchCalendar(self.days[:-1])

    def latest(self) -> BatchCalendar:
        """Return a calendar with only the last batch."""
        return BatchCalendar(self.days[-1:])

    def backlog_then_latest(self) -> list[BatchCalendar]:
        """Split into up to two passes, so tables are readable before and after the last batch."""
        return [calendar for calendar in (self.backlog(), self.latest()) if calendar]

    def covers(self) -> Column:
        """Return a predicate for rows whose ``batch_date`` is in the calendar."""
        return is_in_dates("batch_date", self.dates)

    def per_day(self, get_timestamp: Callable[[DailyBatch], datetime | None]) -> Column:
        """Look up a timestamp by ``batch_date``. Only valid for rows that the calendar covers."""
        if len(self) <= 1:
            return timestamp_literal(get_timestamp(self.days[0]) if self else None)
        timestamps = F.array(
            *(timestamp_literal(get_timestamp(batch)) for batch in self)
        )
        return F.map_from_arrays(date_array(self.dates), timestamps)[
            F.col("batch_date")
        ]

    def old_mark(self) -> Column:
        """Return the watermark that applies to each row's batch."""
        return self.per_day(lambda batch: batch.old_mark)

    def passes(self, event_time: Column) -> Column:
        """Return whether ``event_time`` is after its batch's watermark, or there is no watermark."""
        watermark = self.old_mark()
        return watermark.isNull() | (event_time.isNotNull() & (event_time > watermark))


def filter_new_transactions(
    transactions: DataFrame, calendar: BatchCalendar
) -> DataFrame:
    """Return the transactions that are later than their batch's watermark."""
    return transactions.where(calendar.passes(F.col("trans_date")))


def filter_new_blacklist_entries(
    blacklist: DataFrame, calendar: BatchCalendar
) -> DataFrame:
    """Return the blacklist entries dated after their batch's transaction watermark."""
    return blacklist.where(calendar.passes(day_start("entry_dt")))
