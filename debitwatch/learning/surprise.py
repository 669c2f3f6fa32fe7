"""Unsupervised anomaly scoring of debits against each card's history.

Amount, city and time of day are modelled separately for each card. The anomaly score is the sum of
their surprisals (negative log probabilities). Each model is smoothed towards a prior with
pseudocounts, so that a card with a short history looks neither too regular nor too anomalous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.learning import habits
from debitwatch.schemas import MONEY

_PRIOR_PSEUDOCOUNT = 2.0
_PRIOR_LOG_VARIANCE = 1.0
_PRIOR_CITY_SHARE = 0.25
_OUTPUT_DECIMALS = 3


def find_anomalous_debits(debits: DataFrame, min_score: float) -> DataFrame:
    """Return debits scoring at least ``min_score``, using all input debits as the baseline.

    Adds the anomaly score (``surprise``), its three components, the name of the largest component
    (``main_reason``), and the card's geometric mean amount (``usual_amt``).
    """
    surprisals = {
        "amount": _amount_surprisal(),
        "city": _frequency_surprisal(F.col("city_debits"), _PRIOR_CITY_SHARE),
        "time": _frequency_surprisal(
            habits.day_part_debit_count(), 1 / habits.DAY_PARTS
        ),
    }
    components = {
        f"{reason}_surprise": F.coalesce(c, F.lit(0.0))
        for reason, c in surprisals.items()
    }
    reason_structs = (
        F.struct(F.col(f"{reason}_surprise").alias("size"), F.lit(reason).alias("name"))
        for reason in surprisals
    )
    return (
        habits.with_self_profiles(
            debits, habits.card_profile(), habits.card_city_profile()
        )
        .withColumns(components)
        .withColumn("surprise", sum(map(F.col, components)))
        .where(F.col("surprise") >= min_score)
        .withColumns(
            {
                name: F.round(name, _OUTPUT_DECIMALS)
                for name in ("surprise", *components)
            }
        )
        .withColumn("main_reason", F.greatest(*reason_structs)["name"])
        .withColumn("usual_amt", F.exp("mean_log_amt").try_cast(MONEY))
    )


def _amount_surprisal() -> Column:
    """Return the amount's surprisal under a log-normal model; 0 at or below the mean log amount."""
    debit_count = F.col("card_debits")
    sum_sq = (
        debit_count * F.col("stddev_log_amt") ** 2
        + _PRIOR_PSEUDOCOUNT * _PRIOR_LOG_VARIANCE
    )
    log_excess = F.greatest(habits.log_amount() - F.col("mean_log_amt"), F.lit(0.0))
    return log_excess**2 / (2 * sum_sq / (debit_count + _PRIOR_PSEUDOCOUNT))


def _frequency_surprisal(category_count: Column, prior_share: float) -> Column:
    """Return the surprisal of a category from its smoothed leave-one-out frequency for the card."""
    smoothed_count = category_count - 1 + _PRIOR_PSEUDOCOUNT * prior_share
    return -F.log(smoothed_count / (F.col("card_debits") - 1 + _PRIOR_PSEUDOCOUNT))
