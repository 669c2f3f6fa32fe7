"""Evidence jobs that list the individual debits and attempts for each fraud report rule."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.fraud import behaviour, status
from debitwatch.fraud.behaviour import ATTEMPT_KEY, NO_TIME_LIMITS, BehaviourRules
from debitwatch.fraud.mart import build_card_holders
from debitwatch.fraud.probing import find_probing_chains
from debitwatch.functions.times import calendar_day, day_start
from debitwatch.operators.joins import skew_join
from debitwatch.operators.numbering import with_row_numbers
from debitwatch.plans.common import (
    MART_FEEDS,
    card_number,
    read_delivered_debits,
    load_bank,
)
from debitwatch.schemas import ALL_FEEDS, BLACKLIST, MASTER_FEEDS, TRANSACTIONS
from debitwatch.sources.deliveries import read_deliveries, read_feed
from debitwatch.storage import materialize

RAPID = BehaviourRules(
    cities_within=timedelta(hours=1), probing_within=timedelta(minutes=20)
)

_DEBIT_COLUMNS = (
    "trans_id",
    "trans_date",
    "card_num",
    "amt",
    "client_id",
    "passport_num",
)
_TIMELINE_ORDER = (
    "fio",
    "trans_date",
    "card_num",
    "passport_num",
    "trans_id",
    "amt",
    "terminal_city",
)


def expired_passport_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits made after the client's passport expired, with the days overdue."""
    bank = load_bank(spark, data_dir, MART_FEEDS)
    debits = status.find_suspicious_operations(bank, status.expired_passport)
    return debits.select(
        *_DEBIT_COLUMNS, "passport_valid_to", _days_overdue("passport_valid_to")
    )


def expired_account_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits made after the account's contract expired, with the days overdue."""
    bank = load_bank(spark, data_dir, MART_FEEDS)
    debits = status.find_suspicious_operations(bank, status.expired_account)
    return debits.select(*_DEBIT_COLUMNS, "acc_valid_to", _days_overdue("acc_valid_to"))


def _days_overdue(expiry_col: str) -> Column:
    return F.datediff(calendar_day("trans_date"), expiry_col).alias("days_overdue")


def blacklisted_passport_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits by clients with a blacklisted passport, including those before blacklisting."""
    bank = load_bank(spark, data_dir, ALL_FEEDS)
    before_listing = F.col("trans_date") < day_start("entry_dt")
    debits = status.find_suspicious_operations(bank, status.blacklisted_passport)
    return debits.select(
        *_DEBIT_COLUMNS, "entry_dt", before_listing.alias("before_listing")
    )


def status_events(
    spark: SparkSession, data_dir: str, distinct_holders: bool = False
) -> DataFrame:
    """Return the debits reported as event type 1 or 2, each with a single event type."""
    bank = load_bank(spark, data_dir, ALL_FEEDS)
    if distinct_holders:
        bank = bank.with_distinct_holders()
    return status.project_events(status.find_suspicious_operations(bank))


def point_in_time_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag debits by account, passport and blacklist status as of the transaction date.

    Late-arriving debits are included.
    """
    holders = build_card_holders(
        read_deliveries(spark, data_dir, MASTER_FEEDS), same_day=True
    )
    risk_start_date = F.least("acc_valid_to", "passport_valid_to", "entry_dt")
    at_risk_holders = (
        status.with_blacklist_dates(holders, read_feed(spark, data_dir, BLACKLIST))
        .where(risk_start_date <= F.col("batch_date"))
        .drop("card_num", "account_num", "fio", "phone")
        .distinct()
    )
    trans_date = F.col("trans_date")
    reason = (
        F.when(status.expired_account(trans_date), "account_expired")
        .when(status.expired_passport(trans_date), "passport_expired")
        .when(trans_date >= day_start("entry_dt"), "passport_listed")
    )
    debits = read_delivered_debits(spark, data_dir).withColumn(
        "batch_date", calendar_day("trans_date")
    )
    return (
        skew_join(
            debits, materialize(at_risk_holders, "holders"), ["card_key", "batch_date"]
        )
        .withColumnRenamed("card_key", "card_num")
        .select(*_DEBIT_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def debit_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse debits and their same-second retries into attempts, the grain of types 3 and 4."""
    bank = load_bank(spark, data_dir, MART_FEEDS)
    attempts = behaviour.collapse_attempts(behaviour.get_debit_attempts(bank))
    debit_count = (F.col("count_transactions") * F.col("holder_rows")).alias(
        "count_transactions"
    )
    return behaviour.with_owners(attempts, bank).select(
        *ATTEMPT_KEY,
        "trans_id",
        "oper_result",
        debit_count,
        "client_id",
        "fio",
        "phone",
    )


def client_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all attempts numbered by client name and time, with amount and city changes."""
    bank = load_bank(spark, data_dir, MART_FEEDS)
    attempts = behaviour.get_attempts_with_owners(bank, F.lit(True), "fio").select(
        "fio",
        *ATTEMPT_KEY,
        "trans_id",
        "oper_result",
        behaviour.amount_drop().alias("amount_drop"),
        behaviour.city_changed().alias("city_changed"),
    )
    sort_cols = [F.asc_nulls_last(name) for name in _TIMELINE_ORDER]
    return with_row_numbers(
        attempts, sort_cols, size=bank[TRANSACTIONS].count(), store_first=True
    )


def different_city_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts in a different city from the card's previous attempt, with the time gap."""
    return _load_client_attempts(
        spark, data_dir, NO_TIME_LIMITS.different_cities()
    ).select(
        *ATTEMPT_KEY,
        "trans_id",
        F.col("previous.terminal_city").alias("previous_city"),
        behaviour.gap_seconds().alias("gap_seconds"),
    )


def amount_probing_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected attempts for a lower amount than the card's previous attempt."""
    return _load_client_attempts(
        spark, data_dir, NO_TIME_LIMITS.amount_probing()
    ).select(
        *ATTEMPT_KEY,
        "trans_id",
        "oper_result",
        behaviour.previous_amount().alias("previous_amt"),
    )


def behaviour_events(
    spark: SparkSession, data_dir: str, rules: BehaviourRules = NO_TIME_LIMITS
) -> DataFrame:
    """Return the attempts reported as event type 3 or 4, each with a single event type."""
    event_type = rules.classify()
    attempts = _load_client_attempts(spark, data_dir, event_type.isNotNull())
    return attempts.select(*ATTEMPT_KEY, "trans_id", event_type.alias("event_type"))


def rapid_behaviour_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city changes within an hour (type 3) and amount probing within 20 minutes (type 4)."""
    return behaviour_events(spark, data_dir, RAPID)


def _load_client_attempts(
    spark: SparkSession, data_dir: str, keep: Column
) -> DataFrame:
    return behaviour.get_attempts_with_owners(
        load_bank(spark, data_dir, MART_FEEDS), keep
    )


def amount_probing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more rejections then a success, with strictly decreasing amounts."""
    return find_probing_chains(read_delivered_debits(spark, data_dir)).select(
        card_number(),
        "trans_date",
        "trans_id",
        "amt",
        "reject_count",
        "first_date",
        "first_amt",
    )
