"""Data mart joining clients, accounts, cards, transactions and terminals."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.functions.identity import card_prefix, card_trimmed, full_name
from debitwatch.functions.operations import is_debit
from debitwatch.operators.insert_only import filter_by_watermark, select_rows_to_insert
from debitwatch.operators.joins import (
    hint_lookup_join,
    anti_join_children,
    left_join_children,
    skew_join,
    union_all,
)
from debitwatch.operators.marks import BatchCalendar
from debitwatch.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DAY,
    FACT_FEEDS,
    MONEY,
    TERMINALS,
    TEXT,
    TIME,
    TRANSACTIONS,
    Feed,
    FeedRows,
    columns,
)
from debitwatch.storage import materialize

MART_SCHEMA = columns(
    client_id=TEXT,
    fio=TEXT,
    passport_num=TEXT,
    passport_valid_to=DAY,
    phone=TEXT,
    acc_valid_to=DAY,
    card_num=TEXT,
    trans_id=TEXT,
    trans_date=TIME,
    oper_type=TEXT,
    amt=MONEY,
    oper_result=TEXT,
    terminal=TEXT,
    terminal_city=TEXT,
)


@dataclass(frozen=True)
class BankTables:
    """Loaded fact and dimension tables, with each row tagged by its load ``batch_date``.

    Attributes:
        tables: the loaded rows of each feed.
        mark: the watermark, i.e. the latest timestamp of any loaded transaction.
        stored_holders: the ``holders``, if they have been materialized for reuse.
    """

    tables: FeedRows
    mark: datetime | None
    stored_holders: DataFrame | None = None

    @classmethod
    def from_deliveries(cls, deliveries: FeedRows) -> BankTables:
        """Compute the result of an insert-only load of the deliveries without persisting it."""
        facts = {feed: df for feed, df in deliveries.items() if feed in FACT_FEEDS}
        calendar = BatchCalendar.of(facts)
        accepted = {
            **deliveries,
            **{f: filter_by_watermark(f, facts[f], calendar) for f in facts},
        }
        return cls(
            {feed: select_rows_to_insert(feed, accepted[feed]) for feed in accepted},
            calendar.mark,
        )

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self.tables[feed]

    @property
    def holders(self) -> DataFrame:
        """One row per matching card, account and client."""
        return (
            build_card_holders(self.tables)
            if self.stored_holders is None
            else self.stored_holders
        )

    def with_distinct_holders(self) -> BankTables:
        """Return a copy with materialized distinct holders, for callers that ignore duplicates."""
        return replace(
            self, stored_holders=materialize(self.holders.distinct(), "holders")
        )


def with_card_key(transactions: DataFrame) -> DataFrame:
    """Replace the raw card number with the join key ``card_key``."""
    return transactions.withColumn("card_key", card_trimmed()).drop("card_num")


def filter_debits(transactions: DataFrame) -> DataFrame:
    """Return payments and withdrawals with a non-null card number, keyed by ``card_key``."""
    return with_card_key(transactions.where(is_debit() & F.col("card_num").isNotNull()))


def build_card_holders(tables: FeedRows, same_day: bool = False) -> DataFrame:
    """Inner join clients, accounts and cards. Duplicate rows fan out.

    ``batch_date`` is the latest delivery date of the three rows. With ``same_day``, only rows
    from the same batch are joined, which gives a daily snapshot of the holders.
    """
    clients, accounts, cards = _links(tables)
    if same_day:
        client_accounts = skew_join(clients, accounts, ["client_id", "batch_date"])
        return skew_join(client_accounts, cards, ["account_num", "batch_date"])
    client_accounts = skew_join(
        clients.withColumnRenamed("batch_date", "client_since"),
        accounts.withColumnRenamed("batch_date", "account_since"),
        "client_id",
    )
    return (
        skew_join(client_accounts, cards, "account_num")
        .withColumn(
            "batch_date", F.greatest("client_since", "account_since", "batch_date")
        )
        .drop("client_since", "account_since")
    )


def _links(tables: FeedRows) -> tuple[DataFrame, DataFrame, DataFrame]:
    clients = tables[CLIENTS].select(
        "client_id",
        full_name().alias("fio"),
        "passport_num",
        "passport_valid_to",
        "phone",
        "batch_date",
    )
    accounts = tables[ACCOUNTS].select(
        "account_num",
        F.col("valid_to").alias("acc_valid_to"),
        F.col("client").alias("client_id"),
        "batch_date",
    )
    cards = tables[CARDS].select(
        "card_num", card_prefix().alias("card_key"), "account_num", "batch_date"
    )
    return clients, accounts, cards


def with_cities(operations: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return one row per operation and ``terminal_city``, which is null for unknown terminals.

    ``terminal_rows`` is the number of rows a plain left join would produce. Duplicate terminals
    are pre-aggregated because the right side of a left join can't be split to handle skew.
    """
    grouped = terminals.groupBy(F.col("terminal_id").alias("terminal"), "terminal_city")
    city_lookup = hint_lookup_join(
        materialize(grouped.agg(F.count("*").alias("terminal_rows")), "cities")
    )
    return operations.join(city_lookup, "terminal", "left").fillna(1, "terminal_rows")


def join_terminals(operations: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``terminal_city``, null for an unknown terminal. Duplicate terminals fan out."""
    copy_no = F.explode(F.sequence(F.lit(1), "terminal_rows"))
    exploded = with_cities(operations, terminals).withColumn("copy_no", copy_no)
    return exploded.drop("terminal_rows", "copy_no")


def with_current_city(operations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the city from each terminal's latest snapshot, preserving the row count."""
    latest_city = F.max(F.struct("batch_date", "terminal_city"))["terminal_city"].alias(
        "terminal_city"
    )
    city_lookup = snapshots.groupBy(F.col("terminal_id").alias("terminal")).agg(
        latest_city
    )
    return skew_join(
        operations,
        hint_lookup_join(materialize(city_lookup, "cities")),
        "terminal",
        "left",
    )


def build_mart(bank: BankTables) -> DataFrame:
    """Join all clients with their accounts, cards, operations and cities, keeping inactive ones.

    The three dimensions are joined first and the fact table last, to avoid shuffling the wide
    output rows.
    """
    clients, accounts, cards = (df.drop("batch_date") for df in _links(bank.tables))
    client_accounts = left_join_children(clients, accounts, "client_id")
    holders = materialize(
        left_join_children(client_accounts, cards, "account_num"), "holders"
    )
    operations = with_card_key(bank[TRANSACTIONS])
    active = join_terminals(operations, bank[TERMINALS]).join(
        hint_lookup_join(holders), "card_key"
    )
    inactive = anti_join_children(holders, operations, "card_key")
    return union_all([active, inactive]).select(*MART_SCHEMA.names)
