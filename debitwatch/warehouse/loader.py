"""Warehouse load: stage, validate, write, report, export, and only then advance the watermark.

Initial loads, nightly loads, backfills and replays all run the same steps over a calendar of one
or more days.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.fraud.mart import BankTables, filter_debits
from debitwatch.fraud.report import (
    aggregate_card_days,
    build_daily_status_reports,
    status_report,
)
from debitwatch.functions.times import day_literal
from debitwatch.operators.insert_only import (
    filter_by_watermark,
    select_rows_to_insert,
    with_audit_columns,
)
from debitwatch.operators.marks import BatchCalendar, DailyBatch
from debitwatch.operators.slowly_changing import scd1_merge
from debitwatch.operators.snapshots import deduplicate_snapshots, find_discarded_rows
from debitwatch.schemas import (
    ALL_FEEDS,
    BLACKLIST,
    MASTER_FEEDS,
    TRANSACTIONS,
    Feed,
    FeedRows,
)
from debitwatch.session import run_concurrently
from debitwatch.storage import materialize
from debitwatch.warehouse import tables
from debitwatch.warehouse.conversion import convert_dimensions
from debitwatch.warehouse.daily_behaviour import write_all_rules_report
from debitwatch.warehouse.export import export_report
from debitwatch.warehouse.lengths import OverlongPolicy
from debitwatch.warehouse.log import LogEntry
from debitwatch.warehouse.pending import check_replay_complete, get_pending_days
from debitwatch.warehouse.store import LoadTransaction, Warehouse
from debitwatch.warehouse.tables import Layout, Table

logger = logging.getLogger(__name__)

REPORT_FEEDS = (TRANSACTIONS, BLACKLIST, *MASTER_FEEDS)

RowsByTable = Mapping[Table, DataFrame]
"""Rows for additional tables, committed together with the load of their ``batch_date``."""


@dataclass(frozen=True)
class DimensionMode:
    """A dimension update strategy. Each mode has its own dimension and report tables."""

    dimensions: Mapping[Feed, Table]
    report: Table
    applies_deletions: bool = False

    def table(self, feed: Feed) -> Table:
        """Return the target fact or dimension table for a feed."""
        return tables.FACTS.get(feed) or self.dimensions[feed]


INSERT_ONLY = DimensionMode(tables.INSERT_ONLY_DIMENSIONS, tables.REPORT)
"""Keep each dimension record as it was first delivered."""

UPSERT = DimensionMode(tables.UPSERTED_DIMENSIONS, tables.UPSERTED_REPORT)
"""Insert new records and overwrite changed ones."""

SCD1 = DimensionMode(
    tables.TYPE1_DIMENSIONS, tables.TYPE1_REPORT, applies_deletions=True
)
"""Upsert records and soft-delete those missing from the source."""


@dataclass(frozen=True)
class Loader:
    """Loads feeds into a warehouse.

    Attributes:
        warehouse: the target warehouse.
        feeds: the feeds to load. The fraud report is also built if they include all its inputs.
        mode: the dimension update strategy.
        overlong: the policy for strings that exceed their column's maximum length.
        all_rules: whether to also build the report covering all four fraud types. Requires all
            six feeds and insert-only dimensions.
    """

    warehouse: Warehouse
    feeds: Sequence[Feed] = ALL_FEEDS
    mode: DimensionMode = INSERT_ONLY
    overlong: OverlongPolicy = OverlongPolicy.RECORD
    all_rules: bool = False

    def __post_init__(self) -> None:
        if self.all_rules and (
            self.mode is not INSERT_ONLY or set(self.feeds) != set(ALL_FEEDS)
        ):
            raise ValueError(
                "the four-type report needs an insert-only load of all feeds"
            )

    @property
    def reports(self) -> list[Table]:
        """The report tables to build and export; empty if a required feed is missing."""
        if not set(REPORT_FEEDS) <= set(self.feeds):
            return []
        return [
            self.mode.report,
            *([tables.DAILY_ALL_RULES_REPORT] if self.all_rules else []),
        ]

    @property
    def feed_tables(self) -> list[Table]:
        """The fact and dimension tables for the configured feeds."""
        return [self.mode.table(feed) for feed in self.feeds]

    @property
    def targets(self) -> list[Table]:
        """All target tables of a load."""
        summaries = [tables.CARD_DEBIT_DAYS] if self.reports else []
        if self.all_rules:
            summaries += [tables.OPEN_DEBITS, tables.CARD_STATES]
        return [*self.feed_tables, *summaries, *self.reports]

    def create_tables(self) -> None:
        """Create the staging, warehouse, control and report tables if they do not exist."""
        self.warehouse.create(
            [*(tables.STAGING[feed] for feed in self.feeds), *self.targets]
        )

    def create_views(self, as_of: date = date.max) -> None:
        """Register each target table as a Spark SQL temp view of the same name."""
        for table in self.targets:
            self.warehouse.read(table, as_of).createOrReplaceTempView(table.name)

    def read(self, feed: Feed, as_of: date = date.max) -> DataFrame:
        """Read a feed's fact or dimension table as of the end of the given day."""
        return self.warehouse.read(self.mode.table(feed), as_of)

    def bank(self, as_of: date = date.max) -> BankTables:
        """Read the facts and dimensions as input for the mart and the fraud rules."""
        dfs_by_feed = {feed: self.read(feed, as_of) for feed in self.feeds}
        return BankTables(
            dfs_by_feed, self.warehouse.mark(tables.FACTS[TRANSACTIONS], as_of)
        )

    def pending(
        self, deliveries: FeedRows, expected_dates: Sequence[date] = ()
    ) -> BatchCalendar:
        """Return the days that any target table has yet to load. Raises on an out-of-order day."""
        event_times = {
            TRANSACTIONS: F.when(
                self.overlong.admits(TRANSACTIONS), F.col("trans_date")
            )
        }
        return get_pending_days(
            self.warehouse, deliveries, self.targets, expected_dates, event_times
        )

    def catch_up(self, deliveries: FeedRows, days: BatchCalendar | None = None) -> None:
        """Load ``days`` (default: all pending): the backlog in one pass, then the latest day."""
        for chunk in (
            self.pending(deliveries) if days is None else days
        ).backlog_then_latest():
            self.load_backlog(deliveries, chunk)

    def load_night(self, deliveries: FeedRows, days: BatchCalendar) -> None:
        """Like ``catch_up``, but the latest day goes through staging."""
        self.load_backlog(deliveries, days.backlog())
        self.load_day(deliveries, days.latest())

    def load_backlog(
        self, deliveries: FeedRows, days: BatchCalendar, also: RowsByTable | None = None
    ) -> None:
        """Load any number of days in one pass, bypassing staging."""
        self.write_backlog(deliveries, days, also).commit()

    def write_backlog(
        self, deliveries: FeedRows, days: BatchCalendar, also: RowsByTable | None = None
    ) -> LoadTransaction:
        """Write the given days without committing, so they can be inspected first."""
        load = LoadTransaction(self.warehouse, days)
        if days:
            self._write(load, deliveries, self._accepted(deliveries, days), also or {})
        return load

    def load_day(
        self, deliveries: FeedRows, day: BatchCalendar, also: RowsByTable | None = None
    ) -> None:
        """Load one day through staging. Feeds not in ``deliveries`` keep their staged rows."""
        if day:
            load = LoadTransaction(self.warehouse, day)
            staged = self._reload_staging(self._accepted(deliveries, day), day)
            self._write(load, deliveries, staged, also or {})
            load.commit()

    def replay(
        self,
        deliveries: FeedRows,
        since: date,
        also: RowsByTable | None = None,
        expected_dates: Sequence[date] = (),
    ) -> None:
        """Reload the given feeds from ``since`` onward. Other feeds keep their stored rows.

        A dimension with no snapshot for the previous day rolls back to its nearest earlier one.
        Nothing changes unless the deliveries cover every invalidated day with at least as many
        rows as before.
        """
        warehouse = self.warehouse
        targets = [
            *(t for t in self.targets if t.inputs or t.feed in deliveries),
            *(also or ()),
        ]
        entries_by_table = {
            table: self._days_to_repeat(table, since) for table in targets
        }
        entries = [
            entry
            for table_entries in entries_by_table.values()
            for entry in table_entries
        ]
        dry_run = replace(self, warehouse=warehouse.without(entries))
        days = dry_run.pending(
            deliveries, [*expected_dates, *(e.batch_date for e in entries)]
        )
        for table in entries_by_table.keys() & self.feed_tables:
            check_replay_complete(dry_run.warehouse, table, days)
        warehouse.log.withdraw(entries)
        snapshot_dates = {
            entry.batch_date
            for table in targets
            if table.layout is Layout.SNAPSHOTS and self.mode is not INSERT_ONLY
            for entry in entries_by_table[table]
            if entry.rows_written is not None
        }
        for chunk in days.split_after(snapshot_dates):
            self.load_backlog(deliveries, chunk, also)

    def _days_to_repeat(self, table: Table, since: date) -> list[LogEntry]:
        entries = self.warehouse.completed(table)
        partition_dates = (
            e.batch_date
            for e in entries
            if e.batch_date < since and e.rows_written is not None
        )
        base_date = max(partition_dates, default=date.min)
        return [entry for entry in entries if entry.batch_date > base_date]

    def _write(
        self,
        load: LoadTransaction,
        deliveries: FeedRows,
        accepted: FeedRows,
        also: RowsByTable,
    ) -> None:
        days = {
            f: pending
            for f in accepted
            if (pending := load.days_of(self.mode.table(f)))
        }
        incoming = {
            feed: accepted[feed].where(pending.covers())
            for feed, pending in days.items()
        }
        side_writes = self.overlong.check(load, days, deliveries, incoming)
        for table, rows in also.items():
            side_writes.append(
                partial(load.write, table, rows.where(load.days_of(table).covers()))
            )
        if self.mode is not INSERT_ONLY:
            dimensions = (
                table for table in self.feed_tables if table.layout is Layout.SNAPSHOTS
            )
            first_merge_dates = {
                t: min(load.days_of(t).dates, default=date.max) for t in dimensions
            }
            convert_dimensions(self.warehouse, first_merge_dates)
        self._withdraw_outdated(load)
        writes = {
            feed: partial(self._store, load, feed, rows)
            for feed, rows in incoming.items()
        }
        if TRANSACTIONS in writes:
            side_writes.insert(0, writes.pop(TRANSACTIONS))

        def write_remaining_tables_and_report() -> None:
            self._together(
                partial(self._summarize_debits, load, incoming), *writes.values()
            )
            if self.reports and load.days_of(self.mode.report):
                self._replace_report(load)

        self._together(write_remaining_tables_and_report, *side_writes)
        if self.all_rules:
            write_all_rules_report(load)
        self._export_reports(load)

    def _withdraw_outdated(self, load: LoadTransaction) -> None:
        """Hide summaries and reports made stale by a late-arriving feed until they are rebuilt."""
        stale = []
        for table in self.targets:
            rebuild_dates = set(load.days_of(table).dates) if table.inputs else ()
            stale += (
                e
                for e in self.warehouse.completed(table)
                if e.batch_date in rebuild_dates
            )
        self.warehouse.log.withdraw(stale)

    def _accepted(self, deliveries: FeedRows, days: BatchCalendar) -> FeedRows:
        return {
            feed: filter_by_watermark(
                feed, rows.where(self.overlong.admits(feed)), days
            )
            for feed, rows in deliveries.items()
            if feed in self.feeds
        }

    def _reload_staging(self, accepted: FeedRows, day: BatchCalendar) -> FeedRows:
        (batch_date,) = day.dates
        staged_dfs = self._together(
            *(
                partial(self.warehouse.replace, tables.STAGING[f], accepted[f])
                for f in accepted
            )
        )
        dated_dfs = (
            df.withColumn("batch_date", day_literal(batch_date)) for df in staged_dfs
        )
        return dict(zip(accepted, dated_dfs, strict=True))

    def _store(self, load: LoadTransaction, feed: Feed, rows: DataFrame) -> None:
        table = self.mode.table(feed)
        if table.layout is Layout.INCREMENTS:
            self._insert_new_rows(load, table, rows)
        else:
            self._merge_members(load, table, rows)

    def _insert_new_rows(
        self, load: LoadTransaction, table: Table, rows: DataFrame
    ) -> None:
        days, new_rows = load.days_of(table), rows
        if len(days) > 1 or self.warehouse.completed(table):
            new_rows = select_rows_to_insert(table.feed, rows, load.read_before(table))
        if table.schema != table.feed.schema:
            new_rows = with_audit_columns(
                new_rows, days.per_day(self._audit_time(load, table))
            )
        num_inserted = load.write(table, new_rows)
        num_dropped = sum(day.received[table.feed] for day in days) - num_inserted
        logger.info(
            "%s: %d rows inserted, %d dropped", table.name, num_inserted, num_dropped
        )

    def _merge_members(
        self, load: LoadTransaction, table: Table, rows: DataFrame
    ) -> None:
        feed = table.feed
        days = load.days_of(table)
        audit_time = self._audit_time(load, table)
        deduped = materialize(deduplicate_snapshots(rows, feed), f"counted-{feed.name}")
        dim_df = load.read_before(table)
        quarantined_df = find_discarded_rows(rows, deduped, feed)
        audit_times = {day.batch_date: audit_time(day) for day in days}
        dim_df = scd1_merge(
            dim_df, deduped, feed.key, audit_times, self.mode.applies_deletions
        )
        self._together(
            partial(load.write_snapshot, table, dim_df),
            partial(load.write, tables.QUARANTINED_ROWS[feed], quarantined_df, days),
        )

    def _audit_time(
        self, load: LoadTransaction, table: Table
    ) -> Callable[[DailyBatch], datetime]:
        """Return an audit time function: batch start for a feed's first delivery, else its end."""
        first_date = min(
            self.warehouse.delivered_dates(table) + load.days_of(table).dates
        )
        return lambda day: day.start if day.batch_date == first_date else day.stamp

    def _summarize_debits(self, load: LoadTransaction, incoming: FeedRows) -> None:
        """Aggregate debits per card and day.

        Days that another job loaded without a summary are read from the fact table.
        """
        if self.reports and (days := load.days_of(tables.CARD_DEBIT_DAYS)):
            fact = tables.FACTS[TRANSACTIONS]
            loaded_dates = sorted(
                self.warehouse.current_dates(fact).intersection(days.dates)
            )
            transactions = self.warehouse.read_days(fact, loaded_dates)
            if TRANSACTIONS in incoming:
                transactions = transactions.unionByName(incoming[TRANSACTIONS])
            load.write(
                tables.CARD_DEBIT_DAYS, aggregate_card_days(filter_debits(transactions))
            )

    def _replace_report(self, load: LoadTransaction) -> None:
        report = self.mode.report
        latest_date = load.calendar.dates[-1]
        if any(
            self.warehouse.lacks_snapshot(table, latest_date) for table in report.inputs
        ):
            # Another job merged the dimensions past this date, so defer the report to a later pass.
            load.pass_over(report, load.days_of(report))
            return
        inputs = {
            feed: load.read(self.mode.table(feed))
            for feed in (BLACKLIST, *MASTER_FEEDS)
        }
        bank = BankTables(inputs, load.calendar.mark)
        card_days = load.read(tables.CARD_DEBIT_DAYS)
        dates = load.days_of(report).dates
        if self.mode is INSERT_ONLY and (
            len(dates) > 1 or self.warehouse.completed(report)
        ):
            load.write(
                report,
                build_daily_status_reports(
                    bank, card_days, load.read_before(report), dates
                ),
            )
        else:
            # A renewed passport invalidates past events, so reports over mutable dimensions are
            # always fully recomputed.
            load.write_snapshot(report, status_report(bank, card_days))

    def _export_reports(self, load: LoadTransaction) -> None:
        def export(report: Table, day: DailyBatch) -> None:
            report_df = self.warehouse.read_days(report, [day.batch_date])
            row_count = load.sizes(report)[day.batch_date]
            path = export_report(
                report_df, self.warehouse.archive_dir(report), day, row_count
            )
            logger.info("exported %s", path)

        self._together(
            *(
                partial(export, report, day)
                for report in self.reports
                for day in load.calendar
                if day.batch_date in load.sizes(report)
            )
        )

    def _together(self, *actions: Callable) -> list:
        return run_concurrently(self.warehouse.spark, actions)
