"""Streaming jobs that apply the fraud rules to incoming debits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debitwatch.fraud.behaviour import COMPARED_COLUMNS, NO_TIME_LIMITS, BehaviourRules
from debitwatch.fraud.mart import build_card_holders, filter_debits, with_current_city
from debitwatch.fraud.status import classify_status, with_blacklist_dates
from debitwatch.functions.general import is_true
from debitwatch.functions.operations import total
from debitwatch.functions.times import OPEN_END_DATE, day_literal
from debitwatch.operators.card_history import SkewedCards, with_previous
from debitwatch.operators.joins import (
    hint_lookup_join,
    prefilter_by_keys,
    skew_join,
    union_all,
)
from debitwatch.schemas import (
    BLACKLIST,
    COUNT,
    DAY,
    FLAG,
    MONEY,
    MONEY_SUM,
    TERMINALS,
    TEXT,
    TIME,
    TRANSACTIONS,
    columns,
)
from debitwatch.sources.deliveries import read_current_masters
from debitwatch.storage import materialize, read_parquet
from debitwatch.streaming.site import (
    Site,
    get_latest_versions,
    write_tables_concurrently,
)

_TIE_BREAKS = ("trans_id", "amt", "terminal_city", "oper_result")
_DEBIT = columns(trans_date=TIME, trans_id=TEXT, amt=MONEY, terminal_city=TEXT)
_LAST_DEBITS = columns(columns(card_key=TEXT), _DEBIT, oper_result=TEXT)
_BEHAVIOUR_ALERTS = columns(columns(card_num=TEXT), _DEBIT, event_type=TEXT)
_HITS = columns(
    passport_num=TEXT,
    entry_dt=DAY,
    debit_count=COUNT,
    total_amt=MONEY_SUM,
    last_debit=TIME,
)


def status_alerts(site: Site) -> DataFrame:
    """Alert on each debit with an expired account or an invalid passport, and return all alerts.

    A debit produces one alert per matching client, passport and event type. Cardholders are read
    when the job starts, and the stream itself is stateless.
    """
    event_time = F.col("trans_date")
    alerts_df = (
        filter_debits(site.arriving(TRANSACTIONS))
        .join(materialize(_get_holder_expiry_dates(site), "holders"), "card_key")
        .withColumn("by_first_account", classify_status(event_time))
        .withColumn("acc_valid_to", F.col("last_acc_valid_to"))
        .withColumn(
            "types",
            F.array_distinct(F.array("by_first_account", classify_status(event_time))),
        )
        .select(
            "trans_id",
            "trans_date",
            F.col("card_key").alias("card_num"),
            "amt",
            "client_id",
            F.col("passport_num").alias("passport"),
            F.explode("types").alias("event_type"),
        )
        .where(F.col("event_type").isNotNull())
    )
    output_dir = f"{site.store_dir}/status_alerts"
    site.drain(alerts_df.writeStream.format("parquet").option("path", output_dir))
    return read_parquet(site.spark, output_dir, alerts_df.schema)


def _get_holder_expiry_dates(site: Site) -> DataFrame:
    """Return one row per card, client and passport. If dates conflict, only min and max matter."""
    holders_df = build_card_holders(read_current_masters(site.spark, site.data_dir))
    latest_expiry = F.max_by(
        "acc_valid_to", F.coalesce("acc_valid_to", day_literal(OPEN_END_DATE.date()))
    )
    expiry_df = holders_df.groupBy("card_key", "client_id", "passport_num").agg(
        F.min("passport_valid_to").alias("passport_valid_to"),
        F.min("acc_valid_to").alias("acc_valid_to"),
        latest_expiry.alias("last_acc_valid_to"),
    )
    return with_blacklist_dates(expiry_df, site.delivered(BLACKLIST))


def behaviour_alerts(site: Site, rules: BehaviourRules = NO_TIME_LIMITS) -> DataFrame:
    """Alert on a change of city or a smaller rejected amount, and return all alerts.

    Daily batches must arrive complete and in date order. A state table holds each card's latest
    debit. A debit is dropped as late unless it is newer than all its card's debits in prior batches.
    """
    alerts_table = site.table("behaviour_alerts", _BEHAVIOUR_ALERTS)
    state_table = site.state("last_debits", _LAST_DEBITS, "card_key")

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        state_df = materialize(state_table.before(epoch, batch_df), "last-debits")
        new_df = with_current_city(
            _drop_late_debits(batch_df, state_df), site.delivered(TERMINALS)
        )
        combined_df = new_df.select(
            *state_df.columns, F.lit(True).alias("is_new")
        ).unionByName(state_df.withColumn("is_new", F.lit(False)))
        segments = SkewedCards.find(batch_df).cut(combined_df, DataFrame.distinct)
        event_type = F.when(F.col("is_new"), rules.classify())
        is_alert_or_last = event_type.isNotNull() | F.col("closes_piece")
        candidates_df = with_previous(
            segments, _TIE_BREAKS, COMPARED_COLUMNS, is_alert_or_last
        )
        candidates_df = materialize(
            candidates_df.select(*state_df.columns, event_type.alias("event_type")),
            "kept",
        )
        alerts_df = candidates_df.dropna(subset="event_type").withColumnRenamed(
            "card_key", "card_num"
        )
        write_tables_concurrently(
            epoch,
            {alerts_table: alerts_df, state_table: _get_latest_per_card(candidates_df)},
        )

    debits_df = filter_debits(site.arriving_days(TRANSACTIONS))
    site.drain_into(debits_df.where(F.col("trans_date").isNotNull()), process_batch)
    return alerts_table.read()


def _drop_late_debits(debits_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Drop debits at or before their card's high-water mark from earlier daily batches."""
    prior_days_window = (
        Window.partitionBy("card_key")
        .orderBy(F.asc_nulls_first("batch_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late_days_df = (
        debits_df.unionByName(state_df, allowMissingColumns=True)
        .groupBy("card_key", "batch_date")
        .agg(F.min("trans_date").alias("earliest"), F.max("trans_date").alias("latest"))
        .withColumn("card_mark", F.max("latest").over(prior_days_window))
        .where(F.col("earliest") <= F.col("card_mark"))
        .select("card_key", "batch_date", "card_mark")
    )
    high_water_df = hint_lookup_join(materialize(late_days_df, "card-marks"))
    joined_df = skew_join(debits_df, high_water_df, ["card_key", "batch_date"], "left")
    return joined_df.where(~is_true(F.col("trans_date") <= F.col("card_mark")))


def _get_latest_per_card(debits_df: DataFrame) -> DataFrame:
    nulls_last_keys = (
        expr for name in _TIE_BREAKS for expr in (F.isnull(name), F.col(name))
    )
    latest_df = debits_df.groupBy("card_key").agg(
        F.max(F.struct("trans_date", *nulls_last_keys)).alias("last")
    )
    return latest_df.select("card_key", "last.*")


def blacklist_hits(site: Site) -> DataFrame:
    """Match debits to blacklist entries, regardless of arrival order, and return the hits.

    An entry also flags earlier debits, so Spark keeps running totals per card and the earliest
    date per blacklisted passport, rather than the debits themselves. Each micro-batch writes its
    updated totals, and hits only for passports whose totals, blacklist entry or cards changed.
    """
    changes_table = site.table(
        "running_totals",
        columns(columns(card_key=TEXT), _HITS, is_listing=FLAG),
        "is_listing",
    )
    watchlist_table = site.table(
        "watched_cards", columns(passport_num=TEXT, entry_dt=DAY, card_key=TEXT)
    )
    hits_table = site.table("blacklist_hits", _HITS)
    holders_df = build_card_holders(read_current_masters(site.spark, site.data_dir))
    passports_df = materialize(
        holders_df.select("card_key", "passport_num").distinct(), "card-passports"
    )

    def process_batch(updates_df: DataFrame, epoch: int) -> None:
        updates_df = changes_table.write(
            epoch, updates_df.withColumn("is_listing", F.col("card_key").isNull())
        )
        history_df = changes_table.read_through(epoch)
        blacklist_df = get_latest_versions(
            history_df.where("is_listing"), "passport_num"
        ).drop("card_key")
        watchlist_df = watchlist_table.write(
            epoch, skew_join(passports_df, blacklist_df, "passport_num")
        )
        previous_watchlist_df = watchlist_table.read_epoch(epoch - 1)
        delta_dfs = [
            watchlist_df.subtract(previous_watchlist_df),
            previous_watchlist_df.subtract(watchlist_df),
            watchlist_df.join(updates_df, "card_key", "semi"),
        ]
        affected_df = union_all(delta_dfs).select("passport_num").distinct()
        affected_cards_df = materialize(
            affected_df.join(watchlist_df, "passport_num", "left"), "touched-passports"
        )
        hits_table.write(
            epoch,
            _aggregate_by_passport(
                affected_cards_df, history_df.where(~F.col("is_listing"))
            ),
        )

    running_totals_df = (
        filter_debits(site.arriving(TRANSACTIONS))
        .unionByName(site.arriving(BLACKLIST), allowMissingColumns=True)
        .groupBy("card_key", "passport_num")
        .agg(
            F.min("entry_dt").alias("entry_dt"),
            F.count("card_key").alias("debit_count"),
            F.sum("amt").alias("total_amt"),
            F.max("trans_date").alias("last_debit"),
        )
    )
    site.drain_into(running_totals_df, process_batch, mode="update")
    return hits_table.read_merged("passport_num").where(F.col("debit_count") > 0)


def _aggregate_by_passport(cards: DataFrame, card_totals_df: DataFrame) -> DataFrame:
    """Sum card totals per passport. One with no debits left gets a null count, retracting its hit."""
    latest_df = get_latest_versions(
        prefilter_by_keys(card_totals_df, cards, "card_key"), "card_key"
    )
    return (
        skew_join(cards, latest_df.drop("passport_num", "entry_dt"), "card_key", "left")
        .groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("entry_dt"),
            F.sum("debit_count").alias("debit_count"),
            total("total_amt").alias("total_amt"),
            F.max("last_debit").alias("last_debit"),
        )
    )
