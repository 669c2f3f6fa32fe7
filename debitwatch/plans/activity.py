"""Baseline card activity metrics that help analysts identify anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debitwatch.fraud.behaviour import city_changed, gap_seconds
from debitwatch.fraud.mart import (
    build_card_holders,
    filter_debits,
    join_terminals,
    with_card_key,
    with_current_city,
)
from debitwatch.functions.identity import card_prefix
from debitwatch.functions.operations import (
    DEPOSIT,
    is_debit,
    is_rejected,
    is_successful,
    total,
)
from debitwatch.functions.times import SECONDS_PER_HOUR, SECONDS_PER_DAY, calendar_day
from debitwatch.operators.card_history import SkewedCards, with_previous
from debitwatch.operators.joins import skew_join, union_all
from debitwatch.operators.medians import compute_lower_medians, with_lower_median
from debitwatch.operators.trailing import compute_rolling_totals
from debitwatch.plans.common import (
    MART_FEEDS,
    card_number,
    read_delivered_debits,
    load_bank,
)
from debitwatch.schemas import CARDS, CLIENTS, MONEY, TERMINALS, TRANSACTIONS
from debitwatch.sources.deliveries import read_feed
from debitwatch.storage import materialize


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fact table's turnover and rejections by day, city and operation type.

    ``depth`` is the number of those three columns that a row is grouped by.
    """
    transactions = load_bank(spark, data_dir, [TRANSACTIONS])[TRANSACTIONS]
    levels = ("trans_day", "terminal_city", "oper_type")
    base_totals = (
        with_current_city(transactions, read_feed(spark, data_dir, TERMINALS))
        .withColumn("trans_day", calendar_day("trans_date"))
        .groupBy(*levels)
        .agg(
            F.count("*").alias("operation_count"),
            F.count_if(is_rejected()).alias("reject_count"),
            total(where=is_successful()).alias("success_amt"),
        )
    )
    agg_exprs = (
        F.sum("operation_count").alias("operation_count"),
        F.sum("reject_count").alias("reject_count"),
        total("success_amt").alias("success_amt"),
    )
    depth = len(levels) - sum(F.grouping(level).cast("int") for level in levels)
    subtotals = base_totals.rollup(*levels).agg(depth.alias("depth"), *agg_exprs)
    # A rollup of empty input returns no rows, but the grand total must always be present.
    grand_total_row = spark.range(1).select(F.lit(0).alias("depth"))
    return (
        union_all([subtotals, grand_total_row])
        .groupBy("depth", *levels)
        .agg(*agg_exprs)
        .fillna(0)
    )


def client_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cards, debits, spending and home city per mart client, including inactive ones.

    Debits are pre-aggregated by card and city before the join to cardholders. The city, card and
    client rows are then unioned, so a single aggregation replaces two outer joins.
    """
    bank = load_bank(spark, data_dir, MART_FEEDS)
    holders = build_card_holders(bank.tables).groupBy(
        "client_id", "card_key", "card_num"
    )
    cards = materialize(holders.agg(F.count("*").alias("holder_rows")), "client-cards")
    per_card = (
        join_terminals(filter_debits(bank[TRANSACTIONS]), bank[TERMINALS])
        .groupBy("card_key", "terminal_city")
        .agg(
            F.count("*").alias("debit_count"),
            F.count_if(is_rejected()).alias("reject_count"),
            total(where=is_successful()).alias("spent_amt"),
            F.max("trans_date").alias("last_debit"),
        )
    )
    sum_cols = ("debit_count", "reject_count", "spent_amt")
    per_city = (
        per_card.join(cards, "card_key")
        .groupBy("client_id", "terminal_city")
        .agg(
            *(
                F.sum(F.col(name) * F.col("holder_rows")).alias(name)
                for name in sum_cols
            ),
            F.max("last_debit").alias("last_debit"),
        )
    )
    city = F.col("terminal_city")
    city_sort_key = F.when(city.isNotNull(), F.struct(-F.col("debit_count"), city))
    all_clients = bank[CLIENTS].select("client_id").dropna()
    return (
        union_all([per_city, cards.select("client_id", "card_num"), all_clients])
        .groupBy("client_id")
        .agg(
            F.count("card_num").alias("card_count"),
            F.sum("debit_count").alias("debit_count"),
            F.sum("reject_count").alias("reject_count"),
            total("spent_amt").alias("spent_amt"),
            F.count(city).alias("city_count"),
            F.min(city_sort_key)["terminal_city"].alias("home_city"),
            F.max("last_debit").alias("last_debit"),
        )
        .fillna(0)
    )


def terminal_reject_ranking(
    spark: SparkSession, data_dir: str, places: int = 10, min_debits: int = 20
) -> DataFrame:
    """Return the top ``places`` terminals in each city by debit rejection rate."""
    per_terminal = (
        read_feed(spark, data_dir, TRANSACTIONS)
        .where(is_debit() & F.col("terminal").isNotNull())
        .groupBy("terminal")
        .agg(
            F.count("*").alias("debit_count"),
            F.count_if(is_rejected()).alias("reject_count"),
        )
        .where(F.col("debit_count") >= min_debits)
        .withColumn("reject_rate", F.col("reject_count") / F.col("debit_count"))
    )
    rank_window = Window.partitionBy("terminal_city").orderBy(
        F.desc("reject_rate"), F.desc("debit_count"), "terminal"
    )
    return (
        with_current_city(per_terminal, read_feed(spark, data_dir, TERMINALS))
        .withColumn("city_rank", F.row_number().over(rank_window))
        .where(F.col("city_rank") <= places)
        .select(
            "terminal",
            "terminal_city",
            "city_rank",
            "debit_count",
            "reject_count",
            "reject_rate",
        )
    )


def account_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily inflow, outflow and running net flow per account.

    A card's transactions are attributed to its most recent account.
    """
    is_deposit = F.col("oper_type") == DEPOSIT
    per_card = (
        with_card_key(load_bank(spark, data_dir, [TRANSACTIONS])[TRANSACTIONS])
        .where(
            F.col("trans_date").isNotNull()
            & is_successful()
            & (is_deposit | is_debit())
        )
        .groupBy("card_key", calendar_day("trans_date").alias("trans_day"))
        .agg(
            total(where=is_deposit).alias("inflow"),
            total(where=~is_deposit).alias("outflow"),
        )
    )
    accounts = (
        read_feed(spark, data_dir, CARDS)
        .dropna(subset="account_num")
        .groupBy(card_prefix().alias("card_key"))
        .agg(
            F.max(F.struct("batch_date", "account_num"))["account_num"].alias(
                "account_num"
            )
        )
    )
    running_window = Window.partitionBy("account_num").orderBy("trans_day")
    return (
        per_card.join(accounts, "card_key")
        .groupBy("account_num", "trans_day")
        .agg(total("inflow").alias("inflow"), total("outflow").alias("outflow"))
        .withColumn(
            "running_net",
            F.sum(F.col("inflow") - F.col("outflow")).over(running_window),
        )
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-hour and 24-hour debit counts and amounts per card and debit timestamp."""
    debits = read_delivered_debits(spark, data_dir).where(
        F.col("trans_date").isNotNull()
    )
    velocity = compute_rolling_totals(
        debits,
        {"1h": SECONDS_PER_HOUR, "24h": SECONDS_PER_DAY},
        SkewedCards.find(debits),
    )
    return velocity.withColumnRenamed("card_key", "card_num")


def city_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how fast cards move between cities, to tune the type 3 time limit."""
    debits = read_delivered_debits(spark, data_dir)
    card_locations = (
        with_current_city(debits, read_feed(spark, data_dir, TERMINALS))
        .select("card_key", "trans_date", "terminal_city")
        .dropna()
    )
    segments = SkewedCards.find(debits).cut(card_locations, DataFrame.distinct)
    lag_cols = ["trans_date", "terminal_city"]
    transitions = with_previous(
        segments, ["terminal_city"], lag_cols, keep=city_changed()
    ).select(
        F.col("previous.terminal_city").alias("from_city"),
        F.col("terminal_city").alias("to_city"),
        "card_key",
        gap_seconds().alias("gap"),
    )
    transitions = materialize(transitions, "moves")
    route_cols = ["from_city", "to_city"]
    counts = transitions.groupBy(*route_cols).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("card_key").alias("card_count"),
        F.count_if(F.col("gap") <= SECONDS_PER_HOUR).alias("within_hour_count"),
    )
    medians = compute_lower_medians(
        transitions.withColumn("count", F.lit(1)),
        route_cols,
        F.col("gap"),
        "median_gap",
    )
    return counts.join(medians.drop("count"), route_cols)


def amount_outliers(
    spark: SparkSession, data_dir: str, spreads: int = 20, min_debits: int = 10
) -> DataFrame:
    """Return the debits more than ``spreads`` MADs above their card's median amount.

    The MAD (median absolute deviation) is returned as ``spread``. Non-skewed cards are sorted after
    a single shuffle; medians for skewed cards are computed from histograms.
    """
    debits = (
        read_delivered_debits(spark, data_dir)
        .where(F.col("amt") > 0)
        .select("trans_id", "trans_date", "card_key", "amt")
    )
    skewed_cards = SkewedCards.find(debits)
    key_cols = ["card_key"]
    with_stats = with_lower_median(
        skewed_cards.others(debits), key_cols, F.col("amt"), "median_amt"
    )
    with_stats = with_lower_median(
        with_stats, key_cols, _abs_deviation_from_median(), "spread"
    )
    with_stats = with_stats.withColumn(
        "count", F.count("*").over(Window.partitionBy(*key_cols))
    )
    if skewed_cards.count:
        with_stats = with_stats.unionByName(
            _with_skewed_card_stats(skewed_cards.only(debits))
        )
    threshold = F.col("median_amt") + spreads * F.col("spread")
    return with_stats.where(
        (F.col("count") >= min_debits) & (F.col("amt") > threshold)
    ).select("trans_id", "trans_date", card_number(), "amt", "median_amt", "spread")


def _with_skewed_card_stats(debits: DataFrame) -> DataFrame:
    key_cols = ["card_key"]
    histogram = materialize(debits.groupBy(*key_cols, "amt").count(), "busy-amounts")
    medians = materialize(
        compute_lower_medians(histogram, key_cols, F.col("amt"), "median_amt"),
        "medians",
    )
    with_medians = skew_join(histogram, medians.drop("count"), key_cols)
    card_stats = compute_lower_medians(
        with_medians, [*key_cols, "median_amt"], _abs_deviation_from_median(), "spread"
    )
    return skew_join(debits, materialize(card_stats, "spreads"), key_cols)


def _abs_deviation_from_median() -> Column:
    return F.abs(F.col("amt") - F.col("median_amt")).cast(MONEY)
