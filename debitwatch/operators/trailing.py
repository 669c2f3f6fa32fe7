"""Rolling counts and sums per card, computed in linear time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitwatch.functions.operations import total
from debitwatch.functions.times import epoch_seconds, time_bucket
from debitwatch.operators.card_history import SkewedCards
from debitwatch.schemas import MONEY_SUM


def compute_rolling_totals(
    debits: DataFrame, periods: Mapping[str, int], skewed_cards: SkewedCards
) -> DataFrame:
    """Return one row per card and timestamp, with ``count_<name>`` and ``amt_<name>`` per period.

    Periods are in seconds and cover ``(t - period, t]``, where ``t`` is the row's timestamp.
    Spark re-aggregates a sliding frame for every row, so totals are computed as differences of
    cumulative sums instead. Skewed cards are split into time buckets as long as the longest period,
    each replicated into the next, so no task holds more than two buckets' distinct seconds.
    """
    is_skewed = F.col("is_busy")
    base_bucket = F.when(
        is_skewed, time_bucket("trans_date", max(periods.values()))
    ).otherwise(0)
    per_timestamp = (
        skewed_cards.mark(debits)
        .groupBy("card_key", "is_busy", "trans_date")
        .agg(F.count("*").alias("count"), total().alias("amt"))
        .withColumn(
            "lent", F.explode(F.when(is_skewed, F.lit([0, 1])).otherwise(F.lit([0])))
        )
        .withColumns(
            {
                "block": base_bucket + F.col("lent"),
                "second": epoch_seconds("trans_date"),
            }
        )
    )
    window = Window.partitionBy("card_key", "block").orderBy("second")

    def rolling_sum(name: str, seconds: int) -> Column:
        sum_to_end = F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
        sum_to_start = F.sum(name).over(
            window.rangeBetween(Window.unboundedPreceding, -seconds)
        )
        return sum_to_end - F.coalesce(sum_to_start, F.lit(0))

    totals = {}
    for label, seconds in periods.items():
        totals[f"count_{label}"] = rolling_sum("count", seconds)
        totals[f"amt_{label}"] = rolling_sum("amt", seconds).cast(MONEY_SUM)
    without_replicas = per_timestamp.withColumns(totals).where(F.col("lent") == 0)
    return without_replicas.select("card_key", "trans_date", *totals)
