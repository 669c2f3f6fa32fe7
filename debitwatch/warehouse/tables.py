"""Schemas and storage layouts of all tables written by the batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import ArrayType, DoubleType, StructType

from debitwatch.fraud.behaviour import CARD_STATE_SCHEMA
from debitwatch.fraud.mart import MART_SCHEMA
from debitwatch.fraud.report import CARD_DAYS_SCHEMA
from debitwatch.operators.slowly_changing import SCD1_AUDIT_SCHEMA, SCD2_AUDIT_SCHEMA
from debitwatch.schemas import (
    ALL_FEEDS,
    BLACKLIST,
    BYTES,
    COUNT,
    DAY,
    DIMENSION_FEEDS,
    MASTER_FEEDS,
    MONEY,
    MONEY_SUM,
    REPORT_SCHEMA,
    TERMINALS,
    TEXT,
    TIME,
    TRANSACTIONS,
    Feed,
    columns,
)


class Layout(Enum):
    """How a table's Parquet files are partitioned on disk."""

    WHOLE = auto()
    """Unpartitioned; every write is a full overwrite."""

    INCREMENTS = auto()
    """Partitioned by ``batch_date``; each partition holds the rows added by that batch."""

    SNAPSHOTS = auto()
    """Partitioned by ``batch_date``; each partition holds a full snapshot as of that date."""


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    Attributes:
        feed: the source feed that determines its batch dates, if there is exactly one.
        inputs: the upstream tables it is derived from. A change to an upstream batch makes this
            table stale from that date onward, and the next load rebuilds it.
    """

    name: str
    schema: StructType
    layout: Layout = Layout.WHOLE
    feed: Feed | None = None
    inputs: tuple[Table, ...] = ()

    @property
    def months_name(self) -> str:
        """The name used for the directory and log entries of the table's compacted months."""
        return f"{self.name}_months"


def _build_dimension_tables(
    prefix: str, schema_fn: Callable[[Feed], StructType], layout: Layout
) -> dict[Feed, Table]:
    return {
        feed: Table(f"{prefix}_{feed.name}", schema_fn(feed), layout, feed)
        for feed in DIMENSION_FEEDS
    }


def _insert_only_schema(feed: Feed) -> StructType:
    """Add audit columns to the feed schema, unless the source provides them (as for cards)."""
    if "create_dt" in feed.schema.names:
        return feed.schema
    return columns(feed.schema, create_dt=TIME, update_dt=TIME)


def _type1_schema(feed: Feed) -> StructType:
    """Build the SCD Type 1 schema, keeping source audit columns as ``source_*`` attributes."""
    renames = {name: f"source_{name}" for name in SCD1_AUDIT_SCHEMA.names}
    source_types = {
        renames.get(field.name, field.name): field.dataType for field in feed.schema
    }
    return columns(columns(**source_types), SCD1_AUDIT_SCHEMA)


def _type2_schema(feed: Feed) -> StructType:
    return columns(feed.schema, SCD2_AUDIT_SCHEMA)


# Staging tables hold the valid rows of the batch being loaded.
STAGING = {
    feed: Table(f"stg_{feed.name}", feed.schema, feed=feed) for feed in ALL_FEEDS
}
CONSUMED_FILES = Table("stg_consumed_files", columns(file_path=TEXT), Layout.INCREMENTS)
PENDING_FILES = Table("stg_waiting_files", columns(file_path=TEXT, batch_date=DAY))
CONTROL_TOTALS = Table(
    "stg_control_totals",
    columns(
        rows_loaded=COUNT,
        rows_dropped=COUNT,
        amt_loaded=MONEY_SUM,
        amt_dropped=MONEY_SUM,
    ),
    Layout.INCREMENTS,
    TRANSACTIONS,
)

# Fact tables, and an aggregate that lets the nightly report avoid a full transaction scan.
FACTS = {
    feed: Table(name, feed.schema, Layout.INCREMENTS, feed)
    for feed, name in (
        (TRANSACTIONS, "dwh_fact_transactions"),
        (BLACKLIST, "dwh_fact_passport_blacklist"),
    )
}
CARD_DEBIT_DAYS = Table(
    "dwh_agg_card_debit_days",
    CARD_DAYS_SCHEMA,
    Layout.INCREMENTS,
    TRANSACTIONS,
    (FACTS[TRANSACTIONS],),
)
MERGED_TRANSACTIONS = Table(
    "upsert_fact_transactions",
    columns(TRANSACTIONS.schema, first_batch=DAY),
    Layout.INCREMENTS,
    TRANSACTIONS,
)
SUPERSEDED_TRANSACTIONS = Table(
    "upsert_fact_superseded",
    columns(trans_id=TEXT, stored_on=DAY, first_batch=DAY),
    Layout.INCREMENTS,
)

# Dimension tables, one set per load strategy.
INSERT_ONLY_DIMENSIONS = _build_dimension_tables(
    "dwh_dim", _insert_only_schema, Layout.INCREMENTS
)
UPSERTED_DIMENSIONS = _build_dimension_tables(
    "upsert_dim", _type1_schema, Layout.SNAPSHOTS
)
TYPE1_DIMENSIONS = _build_dimension_tables("scd1_dim", _type1_schema, Layout.SNAPSHOTS)
TYPE2_DIMENSIONS = _build_dimension_tables("scd2_dim", _type2_schema, Layout.SNAPSHOTS)

# Daily report snapshots written by the loads.
REPORT, UPSERTED_REPORT, TYPE1_REPORT = (
    Table(
        name,
        REPORT_SCHEMA,
        Layout.SNAPSHOTS,
        inputs=(*FACTS.values(), *map(dimensions.get, MASTER_FEEDS)),
    )
    for name, dimensions in (
        ("rep_fraud", INSERT_ONLY_DIMENSIONS),
        ("rep_fraud_upsert", UPSERTED_DIMENSIONS),
        ("rep_fraud_scd1", TYPE1_DIMENSIONS),
    )
)

# The report covering all four event types, and state tables that avoid sorting the full history.
_DEBIT_LOCATION_INPUTS = (FACTS[TRANSACTIONS], INSERT_ONLY_DIMENSIONS[TERMINALS])
_DEBITS_SCHEMA = columns(
    card_key=TEXT,
    trans_date=TIME,
    trans_id=TEXT,
    amt=MONEY,
    oper_result=TEXT,
    terminal=TEXT,
)
OPEN_DEBITS = Table(
    "dwh_agg_open_debits",
    _DEBITS_SCHEMA,
    Layout.INCREMENTS,
    inputs=_DEBIT_LOCATION_INPUTS,
)
CARD_STATES = Table(
    "dwh_agg_card_states",
    CARD_STATE_SCHEMA,
    Layout.SNAPSHOTS,
    inputs=_DEBIT_LOCATION_INPUTS,
)
DAILY_ALL_RULES_REPORT = Table(
    "rep_fraud_daily_all_rules",
    REPORT_SCHEMA,
    Layout.SNAPSHOTS,
    inputs=(REPORT, CARD_STATES),
)

# Reports and marts built on demand.
CURRENT_REPORT = Table("rep_fraud_current", REPORT_SCHEMA)
ALL_RULES_REPORT = Table("rep_fraud_all_rules", REPORT_SCHEMA)
MART = Table("mart_transactions", MART_SCHEMA)
ACTIVE_CARD_SKETCHES = Table(
    "mart_active_card_sketches",
    columns(terminal_city=TEXT, trans_day=DAY, operation_count=COUNT, cards=BYTES),
)
MODEL_QUALITY = Table(
    "rep_model_quality",
    columns(fraud_labels=COUNT, clean_labels=COUNT, roc_area=DoubleType()),
)

# Quarantine tables: rejected input, partitioned by batch date.
_BAD_LINES_SCHEMA = columns(file_path=TEXT, line_no=COUNT, reason=TEXT, line_text=TEXT)
_BAD_WORKBOOKS_SCHEMA = columns(file_path=TEXT, reason=TEXT)
BAD_LINES = Table("err_transaction_lines", _BAD_LINES_SCHEMA, Layout.INCREMENTS)
BAD_WORKBOOKS = Table("err_workbooks", _BAD_WORKBOOKS_SCHEMA, Layout.INCREMENTS)
QUARANTINED_ROWS = {
    feed: Table(
        f"err_{feed.name}", columns(feed.schema, reason=TEXT), Layout.INCREMENTS
    )
    for feed in (TRANSACTIONS, *DIMENSION_FEEDS)
}
OVERLONG_ROWS = {
    feed: Table(
        f"err_overlong_{feed.name}",
        columns(feed.schema, overlong_columns=ArrayType(TEXT)),
        Layout.INCREMENTS,
    )
    for feed in ALL_FEEDS
}
OVERLONG_VALUES = Table(
    "err_overlong_values",
    columns(
        table_name=TEXT, key_value=TEXT, column_name=TEXT, value=TEXT, max_length=COUNT
    ),
    Layout.INCREMENTS,
)

# Validation errors for files currently in the inbox, whether or not they are ready to load.
INBOX_BAD_LINES = Table("inbox_bad_lines", _BAD_LINES_SCHEMA)
INBOX_BAD_TERMINALS = Table("inbox_bad_terminal_workbooks", _BAD_WORKBOOKS_SCHEMA)
INBOX_BAD_BLACKLISTS = Table("inbox_bad_blacklist_workbooks", _BAD_WORKBOOKS_SCHEMA)
