"""Incrementally update the all-rules report from each card's last stored debit attempt.

Each day's debits are later than all previous ones, so they only extend a card's history. Two kinds
of older debits remain unresolved and are stored separately in ``OPEN_DEBITS``. A debit with a null
timestamp always sorts after the card's latest debit. A debit at an unknown terminal gets its city
when the late-arriving terminal is loaded. Its card is then recomputed from the state before that
debit's batch date, unless later events of both types already determine the state.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.fraud.behaviour import advance_card_states, get_latest_events
from debitwatch.fraud.mart import BankTables, build_card_holders, filter_debits
from debitwatch.fraud.report import build_behaviour_report
from debitwatch.functions.times import day_literal
from debitwatch.operators.joins import (
    hint_lookup_join,
    anti_join_children,
    skew_join,
    union_all,
)
from debitwatch.operators.marks import BatchCalendar
from debitwatch.schemas import MASTER_FEEDS, TERMINALS, TRANSACTIONS
from debitwatch.session import run_concurrently
from debitwatch.storage import materialize
from debitwatch.warehouse.store import LoadTransaction
from debitwatch.warehouse.tables import (
    CARD_STATES,
    DAILY_ALL_RULES_REPORT,
    FACTS,
    INSERT_ONLY_DIMENSIONS,
    OPEN_DEBITS,
    REPORT,
)


def write_all_rules_report(load: LoadTransaction) -> None:
    """Write the all-rules report. Facts, dimensions and the status report must be written first."""
    spark = load.warehouse.spark
    _, holders = run_concurrently(
        spark, [partial(_write_states, load), partial(_get_card_holders, load)]
    )
    report_days = load.days_of(DAILY_ALL_RULES_REPORT).one_by_one()
    run_concurrently(
        spark, (partial(_write_report, load, day, holders) for day in report_days)
    )


def _write_states(load: LoadTransaction) -> None:
    days = load.days_of(OPEN_DEBITS)
    terminals = _get_known_terminals(load)
    debits = filter_debits(load.read(FACTS[TRANSACTIONS])).where(days.covers())
    enriched_debits = debits.join(hint_lookup_join(terminals), "terminal", "left")
    is_known = (F.col("known_since") <= F.col("batch_date")).eqNullSafe(True)
    is_open = F.col("trans_date").isNull() | (F.col("terminal").isNotNull() & ~is_known)
    load.write(OPEN_DEBITS, enriched_debits.where(is_open))
    timestamped = load.read(OPEN_DEBITS).where(F.col("trans_date").isNotNull())
    grouped = skew_join(timestamped, terminals, "terminal").groupBy(
        "card_key", "batch_date", "known_since"
    )
    late_matches = materialize(
        grouped.agg(F.max("trans_date").alias("until")), "located-late"
    )
    for day in load.days_of(CARD_STATES).one_by_one():
        load.write(CARD_STATES, _compute_card_states(load, day, late_matches), day)


def _get_known_terminals(load: LoadTransaction) -> DataFrame:
    terminals = load.read(INSERT_ONLY_DIMENSIONS[TERMINALS])
    grouped = terminals.groupBy(F.col("terminal_id").alias("terminal"))
    return materialize(
        grouped.agg(F.min("batch_date").alias("known_since")), "known-terminals"
    )


def _compute_card_states(
    load: LoadTransaction, day: BatchCalendar, late_matches: DataFrame
) -> DataFrame:
    (batch_date,) = day.dates
    has_timestamp = F.col("trans_date").isNotNull()
    open_debits = load.read(OPEN_DEBITS, batch_date)
    timestamped = filter_debits(load.read(FACTS[TRANSACTIONS], batch_date)).where(
        has_timestamp
    )
    states = load.read(CARD_STATES, batch_date - date.resolution)
    debit_dfs = [timestamped.where(day.covers()), open_debits.where(~has_timestamp)]

    # Past states are immutable, so recompute from a card's first debit whose terminal arrived late.
    affected_cards = (
        late_matches.where(F.col("known_since") <= day_literal(batch_date))
        .groupBy("card_key")
        .agg(
            F.min("batch_date").alias("since"),
            F.max("until").alias("until"),
            F.max("known_since").alias("known_since"),
        )
        .where(F.col("known_since") == day_literal(batch_date))
    )
    if since := affected_cards.agg(F.min("since")).first()[0]:
        past_debits = timestamped.where(
            (F.col("batch_date") >= day_literal(since)) & ~day.covers()
        )
        stale_cards, replay_debits = _find_cards_to_recompute(
            affected_cards, states, past_debits
        )
        base_states = skew_join(
            load.read(CARD_STATES, since - date.resolution),
            stale_cards,
            "card_key",
            "semi",
        )
        states = skew_join(states, stale_cards, "card_key", "anti").unionByName(
            base_states
        )
        debit_dfs.append(replay_debits)
    terminals = load.read(INSERT_ONLY_DIMENSIONS[TERMINALS], batch_date)
    return advance_card_states(states, union_all(debit_dfs), terminals)


def _find_cards_to_recompute(
    affected_cards: DataFrame, states: DataFrame, debits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the cards whose state a late-arriving terminal may change, and their debits.

    Resolving cities for debits up to ``until`` affects no attempt beyond the card's next timestamp
    after ``until``. If its latest events of both types are later than that timestamp, its state
    remains valid regardless of the length of its history.
    """
    latest_events = states.select("card_key", "moved_at", "probed_at")
    cards = materialize(
        affected_cards.join(latest_events, "card_key", "left"), "relocated-cards"
    )
    card_debits = debits.select(*OPEN_DEBITS.schema.names).join(
        hint_lookup_join(cards), "card_key"
    )
    ts = F.col("trans_date")
    confirms_state = (
        (ts > F.col("until")) & (ts < F.col("moved_at")) & (ts < F.col("probed_at"))
    )
    card_debits = materialize(
        card_debits.select(*OPEN_DEBITS.schema.names, confirms_state.alias("settles")),
        "revisited",
    )
    stale_cards = anti_join_children(
        cards.select("card_key"), card_debits.where("settles"), "card_key"
    )
    stale_cards = hint_lookup_join(materialize(stale_cards, "unsettled-cards"))
    return stale_cards, card_debits.drop("settles").join(
        stale_cards, "card_key", "semi"
    )


def _get_card_holders(load: LoadTransaction) -> DataFrame:
    """Return card holders for all days. Rows are immutable and valid from their ``batch_date``."""
    dimensions = {
        feed: load.read(INSERT_ONLY_DIMENSIONS[feed]) for feed in MASTER_FEEDS
    }
    report_columns = ("card_key", "passport_num", "fio", "phone", "batch_date")
    return materialize(
        build_card_holders(dimensions).select(*report_columns).distinct(), "holders"
    )


def _write_report(
    load: LoadTransaction, day: BatchCalendar, holders: DataFrame
) -> None:
    (batch_date,) = day.dates
    bank = BankTables(
        {}, day.mark, holders.where(F.col("batch_date") <= day_literal(batch_date))
    )
    report_df = build_behaviour_report(
        get_latest_events(load.read(CARD_STATES, batch_date)), bank
    )
    load.write(
        DAILY_ALL_RULES_REPORT,
        union_all([load.read(REPORT, batch_date), report_df]),
        day,
    )
