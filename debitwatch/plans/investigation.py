"""Fraud investigation jobs: exposure, case files, watchlists and leads beyond the fraud report."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debitwatch.fraud.behaviour import classify_behaviour, with_owners
from debitwatch.fraud.mart import build_card_holders
from debitwatch.fraud.status import (
    with_blacklist_dates,
    project_events,
    find_suspicious_operations,
)
from debitwatch.fraud.verdicts import filter_confirmed_frauds, get_latest_verdicts
from debitwatch.functions.general import is_true
from debitwatch.functions.operations import is_rejected, is_successful, total
from debitwatch.functions.times import calendar_day, day_literal
from debitwatch.operators.joins import skew_join, union_all
from debitwatch.operators.snapshots import collect_batch_dates, latest_batch
from debitwatch.plans.common import read_delivered_debits, load_bank
from debitwatch.plans.evidence import status_events
from debitwatch.schemas import ALL_FEEDS, BLACKLIST, CLIENTS
from debitwatch.sources.deliveries import read_current_masters, read_feed, read_reviews
from debitwatch.storage import materialize

PASSPORT_DIGITS = 10


def fraud_exposure_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the paid and blocked amounts of flagged debits by day, city and event type."""
    return (
        status_events(spark, data_dir)
        .groupBy(
            calendar_day("event_dt").alias("event_day"), "terminal_city", "event_type"
        )
        .agg(
            F.count("*").alias("debit_count"),
            F.count_distinct("passport").alias("passport_count"),
            total(where=is_successful()).alias("paid_amt"),
            total(where=is_rejected()).alias("blocked_amt"),
        )
    )


def suspect_case_files(
    spark: SparkSession, data_dir: str, latest: int = 5
) -> DataFrame:
    """Return one case file per reported passport, with its cards and latest flagged debits."""
    event_cols = ("event_dt", "trans_id", "amt", "event_type")
    flagged = status_events(spark, data_dir, distinct_holders=True)
    flagged = flagged.where(F.col("passport").isNotNull())
    flagged = materialize(
        flagged.select("passport", "card_num", *event_cols), "flagged"
    )
    events = flagged.drop("card_num").distinct()

    summary = flagged.groupBy("passport").agg(
        _sorted_set("event_type").alias("event_types"),
        _sorted_set("card_num").alias("cards"),
    )
    event_stats = events.groupBy("passport").agg(
        F.count("*").alias("event_count"), F.min("event_dt").alias("first_event_dt")
    )
    # Spark also applies the row_number limit before the shuffle, reducing skew from hot passports.
    recency_window = Window.partitionBy("passport").orderBy(*map(F.desc, event_cols))
    latest_events = (
        events.withColumn("recency", F.row_number().over(recency_window))
        .where(F.col("recency") <= latest)
        .groupBy("passport")
        .agg(
            F.sort_array(F.collect_list(F.struct(*event_cols)), asc=False).alias(
                "latest_events"
            )
        )
    )
    return summary.join(event_stats, "passport").join(latest_events, "passport")


def expiry_watchlist(
    spark: SparkSession, data_dir: str, days_ahead: int = 30
) -> DataFrame:
    """List passports and account contracts that expire soon, before their cards get flagged."""
    masters = read_current_masters(spark, data_dir)
    as_of_date = day_literal(max(collect_batch_dates(masters[CLIENTS]), default=None))

    def build_document_struct(kind: str, number_col: str, expiry_col: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(number_col).alias("document_num"),
            F.col(expiry_col).alias("ends_on"),
            F.datediff(expiry_col, as_of_date).alias("days_left"),
        )

    documents = F.array(
        build_document_struct("passport", "passport_num", "passport_valid_to"),
        build_document_struct("account", "account_num", "acc_valid_to"),
    )
    return (
        build_card_holders(masters)
        .select("client_id", "card_num", F.inline(documents))
        .where(
            F.col("card_num").isNotNull() & F.col("days_left").between(1, days_ahead)
        )
        .groupBy("client_id", "kind", "document_num", "ends_on", "days_left")
        .agg(F.count_distinct("card_num").alias("card_count"))
    )


def shared_passports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passports shared by multiple client records, which the report treats as one suspect."""
    full_name = F.array(
        *(F.coalesce(c, F.lit("")) for c in ("last_name", "first_name", "patronymic"))
    )
    clients = _current_passport_holders(spark, data_dir)
    duplicate_passports = (
        clients.groupBy("passport_num")
        .agg(F.count_distinct("client_id").alias("holders"))
        .where(F.col("holders") > 1)
    )
    passport_stats = (
        skew_join(clients, duplicate_passports, "passport_num", "left_semi")
        .groupBy("passport_num")
        .agg(
            _sorted_set("client_id").alias("client_ids"),
            F.count_distinct(full_name).alias("name_count"),
            F.count_distinct("date_of_birth").alias("birth_date_count"),
        )
    )
    return with_blacklist_dates(
        passport_stats, read_feed(spark, data_dir, BLACKLIST)
    ).select(
        *passport_stats.columns, F.col("listed_on").isNotNull().alias("ever_listed")
    )


def blacklist_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose passport differs from a blacklisted one by formatting or a single digit.

    Two numbers match if and only if their digits are equal with one position masked, so candidates
    are joined on ten masked blocking keys, each shared by at most ten numbers.
    """
    client_passports = _current_passport_holders(spark, data_dir).select(
        "client_id", "passport_num"
    )
    blacklist = read_feed(spark, data_dir, BLACKLIST).select(
        F.col("passport_num").alias("listed_num")
    )
    has_same_digits = F.col("passport_num_digits") == F.col("listed_num_digits")
    return (
        _explode_blocking_keys(client_passports.distinct(), "passport_num")
        .join(
            _explode_blocking_keys(blacklist.distinct(), "listed_num"),
            ["blank_at", "blanked"],
        )
        .where(F.col("passport_num") != F.col("listed_num"))
        .where(~has_same_digits | (F.col("blank_at") == 1))
        .select(
            "client_id",
            "passport_num",
            "listed_num",
            F.when(has_same_digits, "format")
            .otherwise("one_digit")
            .alias("match_type"),
        )
    )


def _explode_blocking_keys(rows: DataFrame, number_col: str) -> DataFrame:
    digits_col = f"{number_col}_digits"
    return (
        rows.withColumn(digits_col, F.regexp_replace(number_col, "[^0-9]", ""))
        .where(F.length(digits_col) == PASSPORT_DIGITS)
        .withColumn("blank_at", F.explode(F.sequence(F.lit(1), F.lit(PASSPORT_DIGITS))))
        .withColumn("blanked", F.overlay(digits_col, F.lit("_"), "blank_at"))
    )


def compromised_terminals(
    spark: SparkSession, data_dir: str, look_back: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Score terminals by the cards that used them shortly before their first confirmed fraud."""
    debits = read_delivered_debits(spark, data_dir).where(
        F.col("trans_date").isNotNull()
    )
    victims = (
        filter_confirmed_frauds(debits, read_reviews(spark, data_dir))
        .groupBy("card_key")
        .agg(F.min("trans_date").alias("defrauded_at"))
    )
    trans_date = F.col("trans_date")
    defrauded_at = F.col("defrauded_at")
    is_in_lookback = is_true(
        (trans_date < defrauded_at) & (trans_date >= defrauded_at - F.lit(look_back))
    )
    return (
        skew_join(debits, materialize(victims, "victims"), "card_key", "left")
        .where(F.col("terminal").isNotNull())
        .groupBy("terminal", "card_key")
        .agg(F.max(is_in_lookback).alias("points_here"))
        .groupBy("terminal")
        .agg(
            F.count_if("points_here").alias("victim_cards"),
            F.count("*").alias("all_cards"),
        )
        .where(F.col("victim_cards") > 0)
        .withColumn("victim_share", F.col("victim_cards") / F.col("all_cards"))
    )


def rule_verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each event type against analyst verdicts to show which rules are reliable.

    Counts the flagged, reviewed and confirmed fraud transaction ids per event type. ``precision``
    is the share of its reviewed ids that are fraud, and ``recall`` is the share of all confirmed
    frauds that it flags. An attempt is identified by its minimum transaction id.
    """
    bank = load_bank(spark, data_dir, ALL_FEEDS)
    verdicts = get_latest_verdicts(read_reviews(spark, data_dir))
    total_frauds = verdicts.agg(F.count_if("is_fraud")).scalar()
    status_flags = project_events(find_suspicious_operations(bank))
    behaviour_flags = with_owners(classify_behaviour(bank), bank)
    return (
        union_all(
            df.select("trans_id", "event_type")
            for df in (status_flags, behaviour_flags)
        )
        .dropna()
        .distinct()
        .join(verdicts, "trans_id", "left")
        .groupBy("event_type")
        .agg(
            F.count("*").alias("flagged_ids"),
            F.count("is_fraud").alias("judged_ids"),
            F.count_if("is_fraud").alias("fraud_ids"),
        )
        .withColumn("precision", F.try_divide("fraud_ids", "judged_ids"))
        .withColumn("recall", F.try_divide("fraud_ids", total_frauds))
    )


def _current_passport_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    clients = latest_batch(read_feed(spark, data_dir, CLIENTS))
    return clients.dropna(subset=["client_id", "passport_num"])


def _sorted_set(name: str) -> Column:
    return F.sort_array(F.collect_set(name))
