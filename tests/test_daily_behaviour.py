"""Tests for which steps of the all-rules report run once per backlog and which run per day."""

from collections import Counter

from debitwatch.fraud import behaviour, mart
from debitwatch.operators.card_history import with_previous
from debitwatch.schemas import TERMINALS, TRANSACTIONS
from debitwatch.storage import create_empty_df
from debitwatch.warehouse import daily_behaviour
from debitwatch.warehouse.loader import Loader
from debitwatch.warehouse.tables import DAILY_ALL_RULES_REPORT
from tests.compare import collect_rows
from tests.tables import (
    make_timestamp,
    client,
    day,
    debit,
    make_single_client_tables,
    terminal,
)


def test_backlog_builds_cardholder_links_once_per_report_table(bench, monkeypatch):
    link_calls, original_links = [], mart._links
    monkeypatch.setattr(
        mart,
        "_links",
        lambda tables: link_calls.append(tables) or original_links(tables),
    )
    debits = [debit(1, oper_result="REJECT"), debit(2)]
    deliveries = bench.deliver(
        **make_single_client_tables(transactions=debits, clients=[client(2)])
    )
    loader = Loader(bench.warehouse, all_rules=True)
    loader.load_backlog(deliveries, loader.pending(deliveries))
    report_df = bench.warehouse.read_days(DAILY_ALL_RULES_REPORT, [day(1), day(2)])
    assert collect_rows(report_df, "batch_date", "event_type", "event_dt") == Counter(
        [(day(2), "4", make_timestamp(1))]
    )
    assert len(link_calls) == 2


def test_card_state_aggregates_only_events_and_last_attempts(spark, bench, monkeypatch):
    captured_dfs = []

    def spy_with_previous(*args, **kwargs):
        captured_dfs.append(with_previous(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(behaviour, "with_previous", spy_with_previous)
    timestamped_debits = [
        debit(1, f"12:00:{second:02}", amt=second) for second in range(60)
    ]
    deliveries = bench.deliver(
        transactions=[*timestamped_debits, debit(trans_date=None)],
        terminals=[terminal()],
    )
    initial_states_df = create_empty_df(spark, behaviour.CARD_STATE_SCHEMA)
    debits_df = mart.filter_debits(deliveries[TRANSACTIONS])
    (state,) = behaviour.advance_card_states(
        initial_states_df, debits_df, deliveries[TERMINALS]
    ).collect()
    assert (state.trans_date, state.amt) == (make_timestamp(1, "12:00:59"), 59)
    assert captured_dfs[0].count() == 1


def test_late_terminal_does_not_reprocess_history_superseded_by_later_events(
    bench, monkeypatch
):
    debit_counts = []

    def spy_advance_card_states(states, debits, terminals):
        debit_counts.append(debits.count())
        return behaviour.advance_card_states(states, debits, terminals)

    monkeypatch.setattr(daily_behaviour, "advance_card_states", spy_advance_card_states)
    debits = [
        debit(1, "09:00:00", terminal="late"),
        debit(1, "10:00:00"),
        debit(1, "11:00:00", amt=50, oper_result="REJECT"),
        debit(1, terminal="T2"),
        debit(2, terminal="T2"),
    ]
    terminals = [terminal(), terminal(1, "T2", "Бор"), terminal(2, "late", "Бор")]
    deliveries = bench.deliver(
        **make_single_client_tables(transactions=debits, terminals=terminals)
    )
    loader = Loader(bench.warehouse, all_rules=True)
    loader.load_backlog(deliveries, loader.pending(deliveries))
    report_df = bench.warehouse.read(DAILY_ALL_RULES_REPORT).select(
        "event_type", "event_dt"
    )
    assert dict(report_df.collect()) == {
        "3": make_timestamp(1),
        "4": make_timestamp(1, "11:00:00"),
    }
    assert debit_counts == [4, 1]
