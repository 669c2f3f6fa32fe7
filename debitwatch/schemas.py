"""Explicit schemas for the six daily feeds and the raw inputs. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
COUNT = LongType()
FLAG = BooleanType()
BYTES = BinaryType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [column for schema in base_schemas for column in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True, eq=False, repr=False)
class Feed:
    """The definition of a daily input feed.

    Attributes:
        name: the feed's name in the warehouse.
        source: the source table name.
        key: the warehouse name of the business key column. No source enforces this key.
        source_schema: the source columns in order, excluding ``batch_date``.
        max_lengths: the maximum length, in characters, of each source string column.
        renames: the source-to-warehouse name mapping for renamed columns.
        column_order: the warehouse column order, if it differs from the source.
    """

    name: str
    source: str
    key: str
    source_schema: StructType
    max_lengths: Mapping[str, int]
    renames: Mapping[str, str] = field(default_factory=dict)
    column_order: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    def warehouse_name(self, source_column: str) -> str:
        """Return the warehouse name of a source column."""
        return self.renames.get(source_column, source_column)

    @property
    def schema(self) -> StructType:
        """The schema with warehouse column names and order, excluding ``batch_date``."""
        ordered_names = self.column_order or self.source_schema.names
        return columns(
            **{
                self.warehouse_name(name): self.source_schema[name].dataType
                for name in ordered_names
            }
        )

    @property
    def attributes(self) -> list[str]:
        """The warehouse names of the non-key columns, in source order."""
        names = map(self.warehouse_name, self.source_schema.names)
        return [name for name in names if name != self.key]


FeedRows = Mapping[Feed, DataFrame]
"""Rows per feed, in warehouse columns followed by ``batch_date``."""

TRANSACTIONS = Feed(
    name="transactions",
    source="card_transactions",
    key="trans_id",
    source_schema=columns(
        trans_id=TEXT,
        trans_date=TIME,
        amt=MONEY,
        card_num=TEXT,
        oper_type=TEXT,
        oper_result=TEXT,
        terminal=TEXT,
    ),
    max_lengths=dict(
        trans_id=20, card_num=20, oper_type=12, oper_result=10, terminal=12
    ),
    column_order=(
        "trans_id",
        "trans_date",
        "card_num",
        "oper_type",
        "amt",
        "oper_result",
        "terminal",
    ),
)

BLACKLIST = Feed(
    name="blacklist",
    source="passport_blacklist",
    key="passport_num",
    source_schema=columns(entry_dt=DAY, passport_num=TEXT),
    max_lengths=dict(passport_num=30),
    column_order=("passport_num", "entry_dt"),
)

TERMINALS = Feed(
    name="terminals",
    source="terminal_snapshots",
    key="terminal_id",
    source_schema=columns(
        terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
    ),
    max_lengths=dict(
        terminal_id=10, terminal_type=10, terminal_city=30, terminal_address=120
    ),
)

CLIENTS = Feed(
    name="clients",
    source="bank_clients",
    key="client_id",
    source_schema=columns(
        client_id=TEXT,
        last_name=TEXT,
        first_name=TEXT,
        patronymic=TEXT,
        date_of_birth=DAY,
        passport_num=TEXT,
        passport_valid_to=DAY,
        phone=TEXT,
    ),
    max_lengths=dict(
        client_id=10,
        last_name=20,
        first_name=20,
        patronymic=20,
        passport_num=18,
        phone=16,
    ),
)

ACCOUNTS = Feed(
    name="accounts",
    source="bank_accounts",
    key="account_num",
    source_schema=columns(account=TEXT, valid_to=DAY, client=TEXT),
    max_lengths=dict(account=20, client=10),
    renames={"account": "account_num"},
)

CARDS = Feed(
    name="cards",
    source="bank_cards",
    key="card_num",
    source_schema=columns(card_num=TEXT, account=TEXT, create_dt=TIME, update_dt=TIME),
    max_lengths=dict(card_num=20, account=20),
    renames={"account": "account_num"},
)

FACT_FEEDS = (TRANSACTIONS, BLACKLIST)
MASTER_FEEDS = (CLIENTS, ACCOUNTS, CARDS)
DIMENSION_FEEDS = (TERMINALS, *MASTER_FEEDS)
ALL_FEEDS = (*FACT_FEEDS, *DIMENSION_FEEDS)

LINES_SCHEMA = columns(file_path=TEXT, line_no=COUNT, line_text=TEXT)
WORKBOOKS_SCHEMA = columns(file_path=TEXT, content=BYTES)
ARRIVALS_SCHEMA = columns(file_path=TEXT, arrived_at=TIME)
REVIEWS_SCHEMA = columns(review_id=COUNT, trans_id=TEXT, is_fraud=FLAG)

REPORT_SCHEMA = columns(
    event_dt=TIME, passport=TEXT, fio=TEXT, phone=TEXT, event_type=TEXT, report_dt=TIME
)
