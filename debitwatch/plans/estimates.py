"""Approximate aggregations that use fixed-size sketches to avoid shuffling every card or amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debitwatch.fraud.mart import with_card_key, with_current_city
from debitwatch.functions.operations import is_debit
from debitwatch.functions.times import calendar_day
from debitwatch.plans.common import card_number
from debitwatch.schemas import MONEY, TERMINALS, TRANSACTIONS
from debitwatch.sources.deliveries import read_feed
from debitwatch.storage import materialize
from debitwatch.warehouse.store import Warehouse
from debitwatch.warehouse.tables import ACTIVE_CARD_SKETCHES

# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2500
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this limit keep kopeck precision when cast to double.
_EXACT_AS_DOUBLE = 10**13
_COUNTER_BITS = 13


def approx_active_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct card counts per city.

    Stores one HyperLogLog sketch per city and day. These can be merged to cover any date range.
    """
    transactions = with_card_key(read_feed(spark, data_dir, TRANSACTIONS))
    sketches = (
        with_current_city(transactions, read_feed(spark, data_dir, TERMINALS))
        .dropna(subset=["card_key", "trans_date"])
        .select("terminal_city", "trans_date", F.xxhash64("card_key").alias("card"))
        .groupBy("terminal_city", calendar_day("trans_date").alias("trans_day"))
        .agg(
            F.count("*").alias("operation_count"),
            F.hll_sketch_agg("card", _SKETCH_REGISTER_BITS).alias("cards"),
        )
    )
    stored_sketches = Warehouse(spark, warehouse_dir).replace(
        ACTIVE_CARD_SKETCHES, sketches
    )
    city_window = Window.partitionBy("terminal_city").orderBy("trans_day")
    return stored_sketches.select(
        "terminal_city",
        "trans_day",
        "operation_count",
        F.hll_sketch_estimate("cards").alias("cards_day"),
        F.hll_sketch_estimate(F.hll_union_agg("cards").over(city_window)).alias(
            "cards_to_date"
        ),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate debit amount quantiles per city and operation type, for setting alert thresholds.

    Every estimate is an amount present in the data. Quantile sketches store doubles, so the rare
    amounts that lose precision are looked up again; file statistics make that second scan cheap.
    """
    debits = read_feed(spark, data_dir, TRANSACTIONS).where(
        is_debit() & F.col("amt").isNotNull()
    )
    amounts = with_current_city(debits, read_feed(spark, data_dir, TERMINALS)).select(
        F.struct("terminal_city", "oper_type").alias("group"),
        "amt",
        F.col("amt").cast("double").alias("value"),
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = (
        amounts.groupBy("group")
        .agg(F.count("*").alias("debit_count"), quantiles.alias("values"))
        .select(
            "group", "debit_count", F.posexplode("values").alias("position", "value")
        )
    )
    large_amounts = (
        amounts.where(~F.col("amt").between(-_EXACT_AS_DOUBLE, _EXACT_AS_DOUBLE))
        .groupBy("group", "value")
        .agg(F.min("amt").alias("amt"))
    )
    amount = F.coalesce("amt", F.col("value").try_cast(MONEY))
    quantile_cols = (
        F.max(F.when(F.col("position") == position, amount)).alias(name)
        for position, name in enumerate(_QUANTILES)
    )
    return (
        estimates.join(large_amounts, ["group", "value"], "left")
        .groupBy("group", "debit_count")
        .agg(*quantile_cols)
        .select("group.*", "debit_count", *_QUANTILES)
    )


def approx_heavy_cards(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: cards that account for more than ``share`` of a daily batch.

    The first pass hashes all cards into a few thousand counters per day, as in a count-min sketch.
    At most 1/share counters can exceed the threshold, and only their cards are then counted.
    """
    transactions = (
        with_card_key(read_feed(spark, data_dir, TRANSACTIONS))
        .where(F.col("card_key").isNotNull())
        .withColumn("counter", F.shiftright(F.xxhash64("card_key"), 64 - _COUNTER_BITS))
    )
    exceeds_threshold = F.col("count") > share * F.col("batch_rows")
    heavy_counters = (
        transactions.groupBy("batch_date", "counter")
        .count()
        .withColumn("batch_rows", F.sum("count").over(Window.partitionBy("batch_date")))
        .where(exceeds_threshold)
    )
    return (
        transactions.join(
            materialize(heavy_counters, "heavy-counters"), ["batch_date", "counter"]
        )
        .groupBy("batch_date", "card_key", "batch_rows")
        .count()
        .where(exceeds_threshold)
        .select(
            "batch_date",
            card_number(),
            F.col("count").alias("approx_count"),
            "batch_rows",
        )
    )
