"""Status rules: debits on an expired or blacklisted passport, or on an expired account.

A rule is a predicate on a card holder and a debit timestamp. Rules are monotonic in time (once
true, always true), so a holder who doesn't match at the watermark has no matching debits. Only a
small fraction of the holders therefore needs to be joined with the fact table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.fraud import codes
from debitwatch.fraud.mart import BankTables, filter_debits, join_terminals
from debitwatch.functions.times import day_start, timestamp_literal
from debitwatch.operators.joins import hint_lookup_join, prefilter_by_keys, skew_join
from debitwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS
from debitwatch.storage import materialize

Rule = Callable[[Column], Column]


def expired_passport(time: Column) -> Column:
    """The passport's last day had begun. A passport without an end date never expires."""
    return time > day_start("passport_valid_to")


def expired_account(time: Column) -> Column:
    """The contract's last day had begun. A contract without an end date never expires."""
    return time > day_start("acc_valid_to")


def blacklisted_passport(_time: Column) -> Column:
    """Check whether the passport is blacklisted. Applies retroactively to earlier debits."""
    return F.col("listed_on").isNotNull()


def any_status_rule(time: Column) -> Column:
    """Check whether any of the three status rules matches."""
    return expired_account(time) | expired_passport(time) | blacklisted_passport(time)


def classify_status(time: Column) -> Column:
    """Return the debit's event type, or null. An expired account takes precedence."""
    return F.when(expired_account(time), codes.EXPIRED_ACCOUNT).when(
        expired_passport(time) | blacklisted_passport(time), codes.INVALID_PASSPORT
    )


def with_blacklist_dates(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add the passport's earliest ``entry_dt`` and its first blacklist batch date, ``listed_on``.

    Both are null for a passport that is not blacklisted. The row count is preserved.
    """
    blacklist_dates = blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("entry_dt"), F.min("batch_date").alias("listed_on")
    )
    return skew_join(df, blacklist_dates, "passport_num", "left")


def find_at_risk_holders(bank: BankTables, rule: Rule = any_status_rule) -> DataFrame:
    """Return the holders who match the rule at the watermark and so may have matching debits."""
    holders = bank.holders
    if BLACKLIST in bank.tables:
        holders = with_blacklist_dates(holders, bank[BLACKLIST])
    return holders.where(rule(timestamp_literal(bank.mark)))


def find_suspicious_debits(bank: BankTables, rule: Rule = any_status_rule) -> DataFrame:
    """Return one row per debit and holder pair that matches the rule."""
    holders = materialize(
        find_at_risk_holders(bank, rule).drop("batch_date"), "holders"
    )
    debits = prefilter_by_keys(filter_debits(bank[TRANSACTIONS]), holders, "card_key")
    return skew_join(debits, hint_lookup_join(holders), "card_key").where(
        rule(F.col("trans_date"))
    )


def find_suspicious_operations(
    bank: BankTables, rule: Rule = any_status_rule
) -> DataFrame:
    """Return the mart's debits that match the rule, including duplicates."""
    return join_terminals(find_suspicious_debits(bank, rule), bank[TERMINALS])


def project_events(suspicious_debits: DataFrame) -> DataFrame:
    """Project suspicious debits to the report's column names and add their event type."""
    return suspicious_debits.select(
        "trans_id",
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        "card_num",
        "amt",
        "oper_result",
        "terminal_city",
        classify_status(F.col("trans_date")).alias("event_type"),
    )
