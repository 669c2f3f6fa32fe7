"""Builders for small test input tables. All names, passports, phones and cards are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from debitwatch.schemas import (
    ALL_FEEDS,
    ARRIVALS_SCHEMA,
    LINES_SCHEMA,
    REVIEWS_SCHEMA,
    WORKBOOKS_SCHEMA,
)
from debitwatch.sources.deliveries import (
    ARRIVALS_TABLE,
    LINES_TABLE,
    REVIEWS_TABLE,
    WORKBOOKS_TABLE,
    delivered_schema,
    table_path,
)

TABLES = {feed.name: (feed.source, delivered_schema(feed)) for feed in ALL_FEEDS} | {
    "lines": (LINES_TABLE, LINES_SCHEMA),
    "workbooks": (WORKBOOKS_TABLE, WORKBOOKS_SCHEMA),
    "arrivals": (ARRIVALS_TABLE, ARRIVALS_SCHEMA),
    "reviews": (REVIEWS_TABLE, REVIEWS_SCHEMA),
}

CARD_NUM = "0000 0000 0000 0001"
PASSPORT_NUM = "0000 000001"


def day(number: int) -> date:
    """Day 1 is 8 March 2024. On day 3, clocks in the tests' time zone skip from 02:00 to 03:00."""
    return date(2024, 3, 7) + timedelta(days=number)


def make_timestamp(number: int, time_of_day: str = "12:00:00") -> datetime:
    return datetime.fromisoformat(f"{day(number)} {time_of_day}")


def deliver(data_dir, **rows_by_table) -> str:
    """Append rows to each given table as one new Parquet file. Missing tables are created empty."""
    assert set(rows_by_table) <= set(TABLES)
    for name, (table, schema) in TABLES.items():
        path = Path(table_path(str(data_dir), table))
        if name in rows_by_table or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                rows_by_table.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, path / f"{uuid4().hex}.parquet")
    return str(data_dir)


def debit(batch=1, time_of_day="12:00:00", amt=100, **changes) -> dict:
    return {
        "trans_id": f"{batch} {time_of_day}",
        "trans_date": make_timestamp(batch, time_of_day),
        "amt": None if amt is None else Decimal(amt),
        "card_num": CARD_NUM,
        "oper_type": "PAYMENT",
        "oper_result": "SUCCESS",
        "terminal": "T1",
        "batch_date": day(batch),
    } | changes


def terminal(batch=1, terminal_id="T1", city="Азов", **changes) -> dict:
    return {
        "terminal_id": terminal_id,
        "terminal_type": "POS",
        "terminal_city": city,
        "terminal_address": "ул. Первая, 1",
        "batch_date": day(batch),
    } | changes


def make_blacklist_entry(batch=1, passport_num=PASSPORT_NUM, **changes) -> dict:
    entry = {
        "entry_dt": day(batch),
        "passport_num": passport_num,
        "batch_date": day(batch),
    }
    return entry | changes


def client(batch=1, client_id="1", **changes) -> dict:
    return {
        "client_id": client_id,
        "last_name": "Тестов",
        "first_name": "Тест",
        "patronymic": "Тестович",
        "date_of_birth": date(1990, 1, 1),
        "passport_num": PASSPORT_NUM,
        "passport_valid_to": None,
        "phone": "+0 000 000-00-01",
        "batch_date": day(batch),
    } | changes


def account(batch=1, number="A1", **changes) -> dict:
    return {
        "account": number,
        "valid_to": None,
        "client": "1",
        "batch_date": day(batch),
    } | changes


def card(batch=1, card_num=f"{CARD_NUM} ", **changes) -> dict:
    return {
        "card_num": card_num,
        "account": "A1",
        "create_dt": datetime(2020, 1, 1),
        "update_dt": None,
        "batch_date": day(batch),
    } | changes


def make_single_client_tables(**table_overrides) -> dict:
    """Return tables for one valid client, account and card, with the given overrides applied."""
    return {
        "clients": [client()],
        "accounts": [account()],
        "cards": [card()],
    } | table_overrides
