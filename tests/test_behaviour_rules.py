"""Tests for event types 3 and 4 and amount probing runs, using hand-computed expected results.

Each case uses its own card and must pass whether or not the card's history is split into chunks.
"""

from collections import Counter

import pytest

from debitwatch.operators import card_history
from debitwatch.plans import evidence
from tests.compare import collect_rows
from tests.tables import (
    make_timestamp,
    card,
    debit,
    deliver,
    make_single_client_tables,
    terminal,
)

OK, NO = "SUCCESS", "REJECT"

# Each card's debits as (minute, terminal, amount, result).
TRANSACTION_HISTORIES = {
    "moves": [(0, "A", 5, OK), (1, "A", 5, OK), (2, "B", 5, OK)],
    "unknown between": [(0, "A", 5, OK), (1, "?", 5, OK), (2, "B", 5, OK)],
    "probes": [(0, "A", 900, NO), (1, "A", 800, NO), (2, "A", 700, OK)],
    "probes elsewhere": [(0, "A", 2000, OK), (1, "B", 1500, NO)],
    "retries": [(0, "A", 2000, NO), (0, "A", 2000, OK)],
    "no amount before": [(0, "A", None, OK), (1, "A", 5, NO)],
    "slow": [(0, "A", 3000, OK), (61, "B", 3000, OK), (82, "B", 2000, NO)],
    "rises first": [
        (0, "A", 2000, NO),
        (1, "A", 5000, NO),
        (2, "A", 4000, "PIN_REJECT"),
        (90, "A", 3000, NO),
        (91, "A", 2500, OK),
    ],
}


@pytest.fixture(params=[10_000, 1], ids=["quiet", "busy"])
def data_dir(request, tmp_path, monkeypatch):
    monkeypatch.setattr(card_history, "BUSY_CARD_ROWS", request.param)
    debits = [
        debit(
            1,
            _format_time(minute),
            amt,
            card_num=name,
            terminal=terminal_id,
            oper_result=result,
        )
        for name, history in TRANSACTION_HISTORIES.items()
        for minute, terminal_id, amt, result in reversed(history)
    ]
    tables = make_single_client_tables(
        cards=[card(1, name) for name in TRANSACTION_HISTORIES], transactions=debits
    )
    terminals = [terminal(1, "A", "Азов"), terminal(1, "B", "Бор")]
    return deliver(tmp_path, terminals=terminals, **tables)


def _format_time(minute):
    return f"{minute // 60:02}:{minute % 60:02}:00"


def _count_events(*events):
    return Counter(
        (name, make_timestamp(1, _format_time(minute)), event_type)
        for name, minute, event_type in events
    )


EXPECTED_RAPID_EVENTS = _count_events(
    ("moves", 2, "3"),
    ("probes", 1, "4"),
    ("probes elsewhere", 1, "3"),
    ("rises first", 2, "4"),
)


def test_detects_events_without_time_limits(spark, data_dir):
    events_df = evidence.behaviour_events(spark, data_dir)
    assert collect_rows(
        events_df, "card_num", "trans_date", "event_type"
    ) == EXPECTED_RAPID_EVENTS + _count_events(
        ("probes", 0, "4"),
        ("slow", 61, "3"),
        ("slow", 82, "4"),
        ("rises first", 90, "4"),
    )


def test_time_limits_exclude_slow_events_and_first_attempts(spark, data_dir):
    events_df = evidence.rapid_behaviour_events(spark, data_dir)
    assert (
        collect_rows(events_df, "card_num", "trans_date", "event_type")
        == EXPECTED_RAPID_EVENTS
    )


def test_groups_same_second_retries_into_one_rejected_attempt(spark, data_dir):
    attempts_df = evidence.debit_attempts(spark, data_dir).where("card_num = 'retries'")
    assert collect_rows(attempts_df, "count_transactions", "oper_result") == Counter(
        [(2, NO)]
    )


def test_probing_run_spans_consecutive_decreasing_amounts(spark, data_dir):
    runs_df = evidence.amount_probing_runs(spark, data_dir)
    assert collect_rows(
        runs_df, "card_num", "amt", "reject_count", "first_amt"
    ) == Counter([("probes", 700, 2, 900), ("rises first", 2500, 3, 5000)])
