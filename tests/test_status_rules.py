"""Tests for the status rules (event types 1 and 2) and the report, using hand-computed cases."""

from collections import Counter

import pytest

from debitwatch.plans import evidence, loads, reports
from tests.compare import collect_rows
from tests.tables import (
    CARD_NUM,
    PASSPORT_NUM,
    account,
    make_timestamp,
    card,
    client,
    day,
    debit,
    deliver,
    make_blacklist_entry,
    make_single_client_tables,
)

EXPIRED_PASSPORT_CLIENTS = [client(passport_valid_to=day(1))]

CASES = {
    "a debit at the very start of the last day passes": (
        make_single_client_tables(
            clients=EXPIRED_PASSPORT_CLIENTS, transactions=[debit(1, "00:00:00")]
        ),
        [],
    ),
    "a second later it is flagged": (
        make_single_client_tables(
            clients=EXPIRED_PASSPORT_CLIENTS,
            transactions=[debit(1, "00:00:00"), debit(1, "00:00:01")],
        ),
        [("1", make_timestamp(1, "00:00:01"))],
    ),
    "documents without an end date never expire": (
        make_single_client_tables(transactions=[debit()]),
        [],
    ),
    "an expired account wins over a listed passport": (
        make_single_client_tables(
            accounts=[account(valid_to=day(1))],
            blacklist=[make_blacklist_entry()],
            transactions=[debit(1, "00:00:00"), debit(1, "00:00:01")],
        ),
        [("1", make_timestamp(1, "00:00:00")), ("2", make_timestamp(1, "00:00:01"))],
    ),
    "a deposit is never suspicious": (
        make_single_client_tables(
            clients=EXPIRED_PASSPORT_CLIENTS, transactions=[debit(oper_type="DEPOSIT")]
        ),
        [],
    ),
    "a rejected debit is": (
        make_single_client_tables(
            clients=EXPIRED_PASSPORT_CLIENTS, transactions=[debit(oper_result="REJECT")]
        ),
        [("1", make_timestamp(1))],
    ),
    "a null listing catches no null passport": (
        make_single_client_tables(
            clients=[client(passport_num=None)],
            blacklist=[make_blacklist_entry(1, None)],
            transactions=[debit()],
        ),
        [],
    ),
    "a debit without a time is flagged by a listing": (
        make_single_client_tables(
            blacklist=[make_blacklist_entry(), make_blacklist_entry()],
            transactions=[debit(trans_date=None)],
        ),
        [("1", None)],
    ),
    "a back-dated listing never loads": (
        make_single_client_tables(
            blacklist=[make_blacklist_entry(2, entry_dt=day(1))],
            transactions=[debit(1), debit(2)],
        ),
        [],
    ),
    "spaces around the number on a transaction are ignored": (
        make_single_client_tables(
            clients=EXPIRED_PASSPORT_CLIENTS,
            transactions=[debit(card_num=f" {CARD_NUM} ")],
        ),
        [("1", make_timestamp(1))],
    ),
    "a space before the number of a card is not": (
        make_single_client_tables(
            clients=EXPIRED_PASSPORT_CLIENTS,
            cards=[card(1, f" {CARD_NUM}")],
            transactions=[debit()],
        ),
        [],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_report_contains_expected_events(spark, tmp_path, case):
    tables, expected = CASES[case]
    report = reports.fraud_report(spark, deliver(tmp_path, **tables))
    assert collect_rows(report, "event_type", "event_dt") == Counter(expected)


def test_clients_sharing_passport_aggregate_to_one_row_with_per_column_max(
    spark, tmp_path
):
    other_card = "0000 0000 0000 0002"
    data_dir = deliver(
        tmp_path,
        clients=[
            client(1, "1", last_name="Я", patronymic=None),
            client(1, "2", phone="+9"),
        ],
        accounts=[account(1, "A1"), account(1, "A2", client="2")],
        cards=[card(), card(1, other_card, account="A2")],
        blacklist=[make_blacklist_entry()],
        transactions=[debit(1, "10:00:00"), debit(1, "11:00:00", card_num=other_card)],
    )
    latest_ts = make_timestamp(1, "11:00:00")
    assert collect_rows(reports.fraud_report(spark, data_dir)) == Counter(
        [(latest_ts, PASSPORT_NUM, "Я Тест ", "+9", "1", latest_ts)]
    )


def test_blacklist_entry_flags_earlier_debit_from_entry_date_onwards(spark, tmp_path):
    deposits = [debit(n, oper_type="DEPOSIT") for n in (2, 3, 4)]
    tables = make_single_client_tables(
        blacklist=[make_blacklist_entry(3)], transactions=[debit(1), *deposits]
    )
    daily_reports = loads.backfill_daily_reports(spark, deliver(tmp_path, **tables))
    assert collect_rows(daily_reports, "batch_date", "event_dt") == Counter(
        [(day(3), make_timestamp(1)), (day(4), make_timestamp(1))]
    )


def test_passport_renewal_applies_only_when_dimensions_track_changes(spark, tmp_path):
    data_dir = deliver(
        tmp_path,
        clients=[*EXPIRED_PASSPORT_CLIENTS, client(2, passport_valid_to=day(900))],
        accounts=[account(1), account(2)],
        cards=[card(1), card(2)],
        transactions=[debit(1), debit(2)],
    )
    point_in_time_events = evidence.point_in_time_status_events(spark, data_dir)
    assert collect_rows(reports.fraud_report(spark, data_dir), "event_dt") == Counter(
        [(make_timestamp(2),)]
    )
    assert reports.fraud_report_scd1(spark, data_dir).isEmpty()
    assert collect_rows(point_in_time_events, "trans_date", "reason") == Counter(
        [(make_timestamp(1), "passport_expired")]
    )


def test_empty_report_overwrites_existing_report(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    fraud_dir = deliver(
        tmp_path / "guilty",
        **make_single_client_tables(
            clients=EXPIRED_PASSPORT_CLIENTS, transactions=[debit()]
        ),
    )
    clean_dir = deliver(
        tmp_path / "innocent", **make_single_client_tables(transactions=[debit()])
    )
    assert reports.fraud_report(spark, fraud_dir, warehouse_dir).count() == 1
    assert reports.fraud_report(spark, clean_dir, warehouse_dir).count() == 0
