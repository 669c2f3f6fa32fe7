"""Edge-case tests for the audit and analysis jobs, using small inputs and hand-computed results."""

from collections import Counter
from datetime import date

import pytest

from debitwatch.plans.catalog import JOBS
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
    terminal,
)

TERMINALS_IN_TWO_CITIES = [terminal(1, "T1", "Азов"), terminal(1, "T2", "Бор")]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job and asserts its output, optionally on selected columns."""

    def assert_job_output(job_name, tables, expected, *columns):
        assert collect_rows(
            JOBS[job_name](spark, deliver(tmp_path, **tables)), *columns
        ) == Counter(expected)

    return assert_job_output


def reviews(**verdicts):
    indexed_verdicts = enumerate(verdicts.items())
    return [
        {"review_id": n, "trans_id": trans_id, "is_fraud": is_fraud}
        for n, (trans_id, is_fraud) in indexed_verdicts
    ]


def test_mart_keeps_inactive_clients_and_fans_out_on_duplicate_keys(check):
    tables = make_single_client_tables(
        clients=[client(patronymic=None), client(1, "idle", first_name=None)],
        terminals=[terminal(), terminal(), terminal(2, city="Бор")],
        transactions=[
            debit(card_num=f" {CARD_NUM}"),
            debit(2, terminal="?"),
            debit(card_num="?"),
        ],
    )
    expected = [
        *[("1", "Тестов Тест ", make_timestamp(1), "Азов")] * 2,
        ("1", "Тестов Тест ", make_timestamp(2), None),
        ("idle", "Тестов  Тестович", None, None),
    ]
    check(
        "transaction_mart",
        tables,
        expected,
        "client_id",
        "fio",
        "trans_date",
        "terminal_city",
    )


def test_late_transactions_get_first_matching_reason(check):
    late_rows = [
        debit(1),
        debit(1, amt=5),
        debit(1, "11:59:00"),
        debit(1, trans_date=None),
    ]
    second_batch = [
        row | {"batch_date": day(2)} for row in [*late_rows, debit(1, "12:00:01")]
    ]
    expected = [("resent", 0), ("changed", 0), ("lost", 60), ("no_time", None)]
    tables = {"transactions": [debit(1), *second_batch]}
    check("late_transactions", tables, expected, "reason", "seconds_behind")


def test_blacklist_entry_at_watermark_is_reported_as_missed(check):
    tables = {
        "transactions": [debit(2, "00:00:00", batch_date=day(1))],
        "blacklist": [
            make_blacklist_entry(2),
            make_blacklist_entry(2, "rescued"),
            make_blacklist_entry(3, "rescued"),
        ],
        "clients": [client(1, "gone"), client(2, "1"), client(2, "1"), client(2, "2")],
    }
    check("missed_blacklist_entries", tables, [(PASSPORT_NUM, day(2), day(2), 2)])


def test_client_change_feed_emits_update_delete_and_reinsert(check):
    history = [
        client(1, patronymic=None),
        client(2, patronymic="", phone="9"),
        client(4),
    ]
    expected = [
        (day(2), "1", "update", ("patronymic", "phone")),
        (day(3), "1", "delete", ()),
        (day(4), "1", "insert", ()),
    ]
    check("client_change_feed", {"clients": [*history, client(3, None)]}, expected)


def test_card_changes_are_captured_only_after_latest_update_timestamp(check):
    before = [
        card(1, card_num, update_dt=make_timestamp(1))
        for card_num in ("stamped", "silent", "same")
    ]
    after = [
        card(2, "stamped", update_dt=make_timestamp(1, "12:00:01")),
        card(2, "silent", update_dt=make_timestamp(1), account="A2"),
        card(2, "same", update_dt=make_timestamp(1)),
    ]
    columns = ("card_num", "is_captured", "is_different")
    expected = [("stamped", True, True), ("silent", False, True)]
    check("capture_card_changes", {"cards": before + after}, expected, *columns)


def test_as_of_join_ignores_future_terminal_snapshots(check):
    tables = {
        "terminals": [
            terminal(2, city="Азов"),
            terminal(4, city="Бор"),
            terminal(4, city=None),
        ],
        "transactions": [
            debit(1),
            debit(3, "23:59:59"),
            debit(4, "00:00:00"),
            debit(9),
        ],
    }
    expected = [(None, None), (day(2), "Азов"), (day(4), "Бор"), (day(4), "Бор")]
    check(
        "transactions_with_terminal_as_of",
        tables,
        expected,
        "snapshot_date",
        "terminal_city",
    )


def test_lengths_are_counted_in_characters(check):
    entries = [
        make_blacklist_entry(1, passport_num)
        for passport_num in ("я" * 30, "я" * 30 + " ", "", None, "\t")
    ]
    expected = [("passport_blacklist", day(1), "passport_num", 5, 1, 1, 1, 31)]
    check("validate_feed_columns", {"blacklist": entries}, expected)


def test_keys_conflict_only_within_a_batch(check):
    duplicate_rows = [
        account(1, "twice"),
        account(1, "twice"),
        account(2, "twice"),
        account(1, "twice "),
    ]
    conflicting_rows = [
        account(1, "rival"),
        account(1, "rival", client=None),
        account(1, None),
    ]
    expected = [
        ("twice", "repeated", 2, 1),
        ("rival", "conflicting", 2, 2),
        (None, "null_key", 1, 1),
    ]
    columns = ("key_value", "problem", "row_count", "version_count")
    check(
        "dimension_key_conflicts",
        {"accounts": duplicate_rows + conflicting_rows},
        expected,
        *columns,
    )


def test_reverted_change_is_not_reported_as_stale(check):
    accounts = [
        account(1),
        account(2, client="2"),
        account(3, valid_to=date(2030, 1, 2)),
    ]
    expected = [("bank_accounts", "A1", "valid_to", None, "2030-01-02")]
    check("stale_dimension_audit", {"accounts": accounts}, expected)


def test_referential_integrity_requires_parent_in_same_batch(check):
    tables = make_single_client_tables(
        terminals=[terminal(), terminal(1, None), terminal(2)],
        transactions=[
            debit(1),
            debit(1, terminal=None),
            debit(2),
            debit(2, card_num=f"{CARD_NUM} "),
        ],
    )
    expected = [
        ("transaction_terminal", day(1), None, 1),
        ("transaction_card", day(2), CARD_NUM, 2),
    ]
    check("referential_integrity_audit", tables, expected)


def test_classifies_duplicate_ids_as_copies_corrections_or_collisions(check):
    overrides_by_id = {
        "copy": {},
        "correction": {"amt": None},
        "collision": {"card_num": f"{CARD_NUM} "},
    }
    originals = [
        debit(trans_id=trans_id)
        for trans_id in [*overrides_by_id, "single", None, None]
    ]
    duplicates = [
        debit(trans_id=trans_id, batch_date=day(2), **overrides)
        for trans_id, overrides in overrides_by_id.items()
    ]
    expected = [
        (trans_id, 2, 1 + len(overrides), day(1), day(2), trans_id)
        for trans_id, overrides in overrides_by_id.items()
    ]
    check(
        "repeated_transaction_ids", {"transactions": originals + duplicates}, expected
    )


def test_exposure_separates_paid_and_blocked_amounts(check):
    results = [(100, "SUCCESS"), (-30, "SUCCESS"), (7, "PIN_REJECT"), (1000, "reject")]
    debits = [
        *(debit(amt=amt, oper_result=result) for amt, result in results),
        debit(2),
    ]
    tables = make_single_client_tables(
        accounts=[account(valid_to=day(2))], blacklist=[make_blacklist_entry()]
    )
    expected = [(day(1), "Азов", "1", 4, 1, 70, 7), (day(2), "Азов", "2", 1, 1, 100, 0)]
    tables |= {"transactions": debits, "terminals": TERMINALS_IN_TWO_CITIES}
    check("fraud_exposure_by_city", tables, expected)


def test_case_file_contains_five_latest_distinct_events(check):
    debits = [debit(n, trans_id=str(n)) for n in (1, 2, 3, 4, 5, 6, 6)]
    tables = make_single_client_tables(
        accounts=[account(valid_to=day(6))], blacklist=[make_blacklist_entry()]
    )
    latest_events = tuple(
        (make_timestamp(n), str(n), 100, "2" if n == 6 else "1")
        for n in (6, 5, 4, 3, 2)
    )
    expected = [
        (
            PASSPORT_NUM,
            ("1", "2"),
            (f"{CARD_NUM} ",),
            6,
            make_timestamp(1),
            latest_events,
        )
    ]
    check("suspect_case_files", tables | {"transactions": debits}, expected)


def test_watchlist_includes_expiries_1_to_30_days_ahead(check):
    tables = {
        "clients": [client(passport_valid_to=day(2))],
        "accounts": [account(1, str(n), valid_to=day(1 + n)) for n in (0, 30, 31)],
        "cards": [card(1, str(n), account=str(n)) for n in (0, 30, 30, 31)],
    }
    expected = [
        ("1", "passport", PASSPORT_NUM, day(2), 1, 3),
        ("1", "account", "30", day(31), 30, 1),
    ]
    check("expiry_watchlist", tables, expected)


def test_shared_passport_requires_distinct_current_clients(check):
    sharing_clients = [
        client(2, "9", patronymic=None),
        client(2, "10", patronymic="", date_of_birth=None),
    ]
    other_clients = [client(1, "gone"), *[client(2, "alone", passport_num="own")] * 2]
    tables = {
        "clients": sharing_clients + other_clients,
        "blacklist": [make_blacklist_entry(1)],
    }
    check("shared_passports", tables, [(PASSPORT_NUM, ("10", "9"), 1, 1, True)])


def test_near_matches_differ_in_format_or_in_one_digit(check):
    passport_nums = [
        PASSPORT_NUM,
        "№ 0000-000001",
        "0000 900001",
        "0000 990001",
        "0000 00001",
    ]
    tables = {
        "clients": [client()],
        "blacklist": [
            make_blacklist_entry(1, passport_num) for passport_num in passport_nums
        ],
    }
    expected = [("№ 0000-000001", "format"), ("0000 900001", "one_digit")]
    check("blacklist_near_matches", tables, expected, "listed_num", "match_type")


def test_compromised_terminal_lookback_is_limited_to_48_hours(check):
    debits = [
        debit(1, "11:59:59", terminal="too early"),
        debit(1, "12:00:00", terminal="just in time"),
        debit(1, terminal="just in time", card_num="bystander"),
        debit(3, terminal="scene", trans_id="stolen"),
        debit(4, terminal="later", trans_id="again"),
    ]
    tables = {"transactions": debits, "reviews": reviews(stolen=True, again=True)}
    check("compromised_terminals", tables, [("just in time", 1, 2, 0.5)])


def test_rule_precision_and_recall_exclude_undecided_reviews(check):
    terminal_by_trans_id = {
        "first": "T1",
        "caught": "T2",
        "wronged": "T1",
        "undecided": "T2",
    }
    debits = [
        debit(n, trans_id=trans_id, terminal=terminal_by_trans_id[trans_id])
        for n, trans_id in enumerate(terminal_by_trans_id, 1)
    ]
    verdicts = reviews(first=True, caught=True, wronged=False, undecided=None)
    tables = make_single_client_tables(
        terminals=TERMINALS_IN_TWO_CITIES, transactions=debits, reviews=verdicts
    )
    check("rule_verdict_agreement", tables, [("3", 3, 2, 1, 0.5, 0.5)])


def test_rollup_depth_distinguishes_null_keys_from_subtotals(check):
    rejected_debit = debit(terminal="?", oper_type=None, oper_result="REJECT")
    late_debit = debit(1, batch_date=day(2))
    expected = [
        (3, day(1), "Азов", "PAYMENT", 1, 0, 100),
        (3, day(1), None, None, 1, 1, 0),
        (2, day(1), "Азов", None, 1, 0, 100),
        (2, day(1), None, None, 1, 1, 0),
        (1, day(1), None, None, 2, 1, 100),
        (0, None, None, None, 2, 1, 100),
    ]
    tables = {
        "terminals": TERMINALS_IN_TWO_CITIES,
        "transactions": [debit(), rejected_debit, late_debit],
    }
    check("turnover_rollup", tables, expected)


def test_profiles_break_ties_by_name_and_include_inactive_clients(check):
    debits = [
        debit(1, terminal="T2"),
        debit(2, oper_result="REJECT"),
        debit(3, oper_type="DEPOSIT"),
    ]
    tables = make_single_client_tables(
        clients=[client(), client(1, "idle")], terminals=TERMINALS_IN_TWO_CITIES
    )
    expected = [
        ("1", 1, 2, 1, 100, 2, "Азов", make_timestamp(2)),
        ("idle", 0, 0, 0, 0, 0, None, None),
    ]
    check("client_activity_profile", tables | {"transactions": debits}, expected)


def test_tied_reject_rates_rank_by_debit_count_then_terminal_id(check):
    debit_counts = {"small": 19, "large": 21} | dict.fromkeys("abcdefghij", 20)
    debits = [
        debit(terminal=terminal_id, oper_result="REJECT")
        for terminal_id in Counter(debit_counts).elements()
    ]
    expected = [
        (terminal_id, rank)
        for rank, terminal_id in enumerate(["large", *"abcdefghi"], 1)
    ]
    check(
        "terminal_reject_ranking",
        {"transactions": debits},
        expected,
        "terminal",
        "city_rank",
    )


def test_attributes_flows_to_latest_non_null_card_account(check):
    ignored_debits = [debit(2, oper_result="REJECT"), debit(2, oper_type="REFUND")]
    tables = {
        "cards": [card(1), card(2, account="A2"), card(3, account=None)],
        "transactions": [
            debit(1, amt=500, oper_type="DEPOSIT"),
            debit(1),
            *ignored_debits,
            debit(3),
        ],
    }
    expected = [("A2", day(1), 500, 100, 400), ("A2", day(3), 0, 100, 300)]
    check("account_daily_flow", tables, expected)


def test_velocity_windows_exclude_lower_bound(check):
    debits = [
        debit(1),
        debit(1, amt=None),
        debit(1, "12:59:59"),
        debit(1, "13:00:00"),
        debit(2),
    ]
    expected = [
        (CARD_NUM, make_timestamp(1), 2, 100, 2, 100),
        (CARD_NUM, make_timestamp(1, "12:59:59"), 3, 200, 3, 200),
        (CARD_NUM, make_timestamp(1, "13:00:00"), 2, 200, 4, 300),
        (CARD_NUM, make_timestamp(2), 1, 100, 3, 300),
    ]
    check("card_velocity", {"transactions": debits}, expected)


def test_city_transitions_skip_unknown_cities_and_use_lower_median(check):
    terminal_by_time = {
        "10:00:00": "T1",
        "10:30:00": "?",
        "11:00:00": "T2",
        "12:00:01": "T1",
        "15:00:00": "T2",
    }
    debits = [
        debit(1, time_of_day, terminal=terminal_id)
        for time_of_day, terminal_id in terminal_by_time.items()
    ]
    expected = [("Азов", "Бор", 2, 1, 1, 3600), ("Бор", "Азов", 1, 1, 0, 3601)]
    check(
        "city_transitions",
        {"terminals": TERMINALS_IN_TWO_CITIES, "transactions": debits},
        expected,
    )


def test_risk_propagation_runs_exactly_ten_iterations(spark, tmp_path):
    # The victim's card uses T1. A card with no confirmed fraud uses T1 and T2.
    clean_debits = [
        debit(card_num="clean", terminal=terminal_id)
        for terminal_id in ("T1", "T2", "T2")
    ]
    tables = {"transactions": [debit(trans_id="stolen"), *clean_debits]}
    victim_risk, clean_risk = 1, 0
    for _ in range(10):
        t1_risk = (victim_risk + clean_risk) / 2
        t2_risk = clean_risk
        victim_risk = 0.15 + 0.85 * t1_risk
        clean_risk = 0.85 * (t1_risk + t2_risk) / 2
    data_dir = deliver(tmp_path, reviews=reviews(stolen=True), **tables)
    actual = sorted(JOBS["terminal_risk_propagation"](spark, data_dir).collect())
    assert actual == [
        ("T1", 2, pytest.approx(t1_risk)),
        ("T2", 1, pytest.approx(t2_risk)),
    ]
