"""The fraud report: one row per passport and event type, with the latest event."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debitwatch.fraud.behaviour import (
    NO_TIME_LIMITS,
    BehaviourRules,
    classify_behaviour,
)
from debitwatch.fraud.mart import BankTables, filter_debits
from debitwatch.fraud.status import (
    classify_status,
    expired_account,
    expired_passport,
    find_at_risk_holders,
)
from debitwatch.functions.general import is_true
from debitwatch.functions.times import calendar_day, date_array, day_literal
from debitwatch.operators.joins import prefilter_by_keys, skew_join
from debitwatch.schemas import REPORT_SCHEMA, TEXT, TIME, TRANSACTIONS, columns
from debitwatch.session import run_concurrently
from debitwatch.storage import materialize

CARD_DAYS_SCHEMA = columns(card_key=TEXT, event_dt=TIME)
REPORT_KEY = ("passport", "event_type")
_MAX_AGG_COLUMNS = ("event_dt", "fio", "phone")


def latest_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate events or existing report rows to one row per passport and event type.

    The maximum time, name and phone are taken independently, since clients who share a passport
    are treated as one suspect.
    """
    return (
        events.groupBy(*REPORT_KEY, *extra_keys)
        .agg(*(F.max(name).alias(name) for name in _MAX_AGG_COLUMNS))
        .withColumn("report_dt", F.col("event_dt"))
        .select(*REPORT_SCHEMA.names, *extra_keys)
    )


def aggregate_card_days(debits: DataFrame) -> DataFrame:
    """Return the latest debit time per card, day and ``batch_date`` for the status report.

    Passports and accounts expire at midnight, so the rules treat all of a card's debits on a day
    the same, except those at exactly midnight. This reduces even a hot card to a few rows a day.
    """
    day = calendar_day("trans_date")
    return (
        debits.groupBy(
            "card_key", "batch_date", day, F.col("trans_date") == day.cast(TIME)
        )
        .agg(F.max("trans_date").alias("event_dt"))
        .select(*CARD_DAYS_SCHEMA.names, "batch_date")
    )


def status_report(bank: BankTables, card_days: DataFrame | None = None) -> DataFrame:
    """Build the passport and account rows of the report over all loaded history.

    Passing the stored output of ``aggregate_card_days`` avoids scanning the transactions.
    """
    suspects = _find_suspect_holders(bank)
    if card_days is None:
        debits = prefilter_by_keys(
            filter_debits(bank[TRANSACTIONS]), suspects, "card_key"
        )
        card_days = aggregate_card_days(debits)
    return latest_events(_build_status_events(card_days, suspects))


def all_rules_report(
    bank: BankTables, rules: BehaviourRules = NO_TIME_LIMITS
) -> DataFrame:
    """Build the status, different-cities and amount-probing report rows over all history."""

    def run_status_rules() -> tuple[BankTables, DataFrame]:
        bank_with_holders = bank.with_distinct_holders()
        return bank_with_holders, status_report(bank_with_holders)

    tasks = [run_status_rules, partial(classify_behaviour, bank, rules)]
    (bank_with_holders, status_df), flagged_df = run_concurrently(
        bank[TRANSACTIONS].sparkSession, tasks
    )
    card_events = flagged_df.groupBy("card_key", "event_type").agg(
        F.max("trans_date").alias("event_dt")
    )
    return status_df.unionByName(build_behaviour_report(card_events, bank_with_holders))


def build_behaviour_report(card_events: DataFrame, bank: BankTables) -> DataFrame:
    """Build report rows by joining each card's latest events with its holders."""
    holders = bank.holders.withColumnRenamed("passport_num", "passport")
    return latest_events(skew_join(card_events, holders, "card_key"))


def build_daily_status_reports(
    bank: BankTables,
    card_days: DataFrame,
    previous_report: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Build a report snapshot for each newly loaded day, tagged with its ``batch_date``.

    An insert-only warehouse never retracts an event, so each report is the previous one plus that
    day's new events. New debits are checked against all suspects; older debits are rechecked only
    for the few cards with a new holder or blacklist entry.

    Args:
        bank: the blacklist and the dimensions, including the new days.
        card_days: the output of ``aggregate_card_days`` for all history, including the new days.
        previous_report: the report preceding the first new day.
        dates: the new days, in order.
    """
    suspects = _find_suspect_holders(bank)
    first_day = day_literal(dates[0])
    is_new = F.col("batch_date") >= first_day
    new_suspects = suspects.where(is_new | (F.col("listed_on") >= first_day))
    to_recheck = prefilter_by_keys(card_days.where(~is_new), new_suspects, "card_key")
    new_events = _build_status_events(
        card_days.where(is_new).unionByName(to_recheck), suspects
    ).where(is_new)
    previous_events = previous_report.withColumn("batch_date", first_day).select(
        *new_events.columns
    )
    changes = latest_events(new_events.unionByName(previous_events), "batch_date")
    return changes if len(dates) == 1 else _accumulate_daily_changes(changes, dates)


def _find_suspect_holders(bank: BankTables) -> DataFrame:
    holders = find_at_risk_holders(bank).drop("client_id", "account_num", "card_num")
    return materialize(holders.distinct(), "suspects")


def _build_status_events(card_days: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the card days flagged by a status rule.

    ``batch_date`` is the first day each can be flagged: the day by which its debits, its holder
    and, unless the passport or account had already expired, the blacklist entry were all loaded.
    """
    event_time = F.col("event_dt")
    needs_blacklist = ~is_true(
        expired_account(event_time) | expired_passport(event_time)
    )
    detection_date = F.greatest(
        "loaded_on", "batch_date", F.when(needs_blacklist, F.col("listed_on"))
    )
    loaded_card_days = card_days.withColumnRenamed("batch_date", "loaded_on")
    events = loaded_card_days.join(suspects, "card_key").select(
        F.col("passport_num").alias("passport"),
        classify_status(event_time).alias("event_type"),
        *_MAX_AGG_COLUMNS,
        detection_date.alias("batch_date"),
    )
    return events.where(F.col("event_type").isNotNull())


def _accumulate_daily_changes(changes: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute running maxima per report key and forward-fill the days without changes."""
    running_window = Window.partitionBy(*REPORT_KEY).orderBy("batch_date")
    cumulative = changes.select(
        *REPORT_KEY,
        *(F.max(name).over(running_window).alias(name) for name in _MAX_AGG_COLUMNS),
        F.col("batch_date").alias("changed_on"),
        F.lead("batch_date").over(running_window).alias("next_change"),
    )
    effective_dates = F.filter(
        date_array(dates),
        lambda day: (day >= F.col("changed_on"))
        & ~is_true(day >= F.col("next_change")),
    )
    return cumulative.withColumn("report_dt", F.col("event_dt")).select(
        *REPORT_SCHEMA.names, F.explode(effective_dates).alias("batch_date")
    )


def with_debit_counts(report: DataFrame, suspicious_debits: DataFrame) -> DataFrame:
    """Add the number of matching suspicious debits to each row of a status report."""
    key = F.struct(*REPORT_KEY)
    event_type = classify_status(F.col("trans_date"))
    events = suspicious_debits.select(
        F.col("passport_num").alias("passport"), event_type.alias("event_type")
    )
    counts = events.groupBy(key.alias("line_key")).agg(
        F.count("*").alias("debit_count")
    )
    return report.join(counts, key == F.col("line_key"), "left").drop("line_key")


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows of ``new`` that are missing from ``old`` or differ in time, name or phone."""
    key = F.struct(*REPORT_KEY)
    values = F.struct(*_MAX_AGG_COLUMNS)
    previous = old.select(key.alias("line_key"), values.alias("before"))
    return (
        new.join(previous, key == F.col("line_key"), "left")
        .where(~values.eqNullSafe(F.col("before")))
        .select(
            *REPORT_KEY,
            F.when(F.col("before").isNull(), "new")
            .otherwise("updated")
            .alias("change_type"),
            "event_dt",
            F.col("before.event_dt").alias("previous_event_dt"),
            "fio",
            "phone",
        )
    )
