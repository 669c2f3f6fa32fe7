"""Per-card usage profiles: counts and averages that serve as baselines for individual debits.

Each profile uses partial aggregation and is joined back, avoiding a window partitioned by card.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.functions.operations import is_rejected
from debitwatch.functions.times import calendar_day
from debitwatch.operators.joins import hint_lookup_join, build_bloom_filter, skew_join
from debitwatch.session import run_concurrently
from debitwatch.storage import materialize

HOURS_PER_DAY_PART = 6
DAY_PARTS = 24 // HOURS_PER_DAY_PART

# Floating-point sums vary slightly with task order, so round to keep results deterministic.
STABLE_DIGITS = 6


@dataclass(frozen=True)
class ProfileSpec:
    """The grouping keys and aggregate expressions that define a profile.

    A ``sparse`` profile has about as many groups as debits, so its history is prefiltered to the
    keys needed by the join.
    """

    keys: Sequence[str]
    figures: Sequence[Column]
    sparse: bool = False


def log_amount() -> Column:
    """Return the natural logarithm of the amount, or null if the amount is not positive."""
    return F.when(F.col("amt") > 0, F.log("amt"))


def card_profile() -> ProfileSpec:
    """Define the per-card debit count, log-amount statistics and counts per six-hour day part."""
    day_part_counts = F.array(
        *(F.count_if(_day_part() == part) for part in range(DAY_PARTS))
    )
    agg_exprs = [
        F.count("*").alias("card_debits"),
        F.round(F.avg(log_amount()), STABLE_DIGITS).alias("mean_log_amt"),
        F.round(F.stddev_pop(log_amount()), STABLE_DIGITS).alias("stddev_log_amt"),
        day_part_counts.alias("debits_by_day_part"),
    ]
    return ProfileSpec(["card_key"], agg_exprs)


def card_city_profile() -> ProfileSpec:
    """Define the debit count per card and city."""
    return ProfileSpec(
        ["card_key", "terminal_city"], [F.count("*").alias("city_debits")]
    )


def card_terminal_day_profile() -> ProfileSpec:
    """Define the debit and rejection counts per card, terminal and day."""
    rejection_count = F.count_if(is_rejected()).alias("visit_rejections")
    agg_exprs = [F.count("*").alias("visit_debits"), rejection_count]
    return ProfileSpec(["card_key", "terminal", "trans_day"], agg_exprs, sparse=True)


def day_part_debit_count() -> Column:
    """Return the card's debit count for this debit's day part. Requires ``card_profile``."""
    return F.get("debits_by_day_part", _day_part())


def with_profiles(
    debits: DataFrame, history: DataFrame, *specs: ProfileSpec
) -> DataFrame:
    """Left-join profiles aggregated from ``history``. A null join key gives null aggregates."""
    enriched_df, history = _with_trans_day(debits), _with_trans_day(history)

    def build_profile(habit: ProfileSpec) -> DataFrame:
        if not habit.sparse:
            return hint_lookup_join(_aggregate_profile(history, habit))
        bloom_filter = build_bloom_filter(
            enriched_df, F.xxhash64(*habit.keys), debits.count()
        )
        return hint_lookup_join(_aggregate_profile(bloom_filter(history), habit))

    profile_dfs = run_concurrently(
        debits.sparkSession, (partial(build_profile, spec) for spec in specs)
    )
    for spec, profile_df in zip(specs, profile_dfs, strict=True):
        enriched_df = skew_join(enriched_df, profile_df, spec.keys, "left")
    return enriched_df


def with_self_profiles(
    debits: DataFrame, coarse: ProfileSpec, fine: ProfileSpec
) -> DataFrame:
    """Add profiles aggregated from ``debits`` itself, joining back to the debits only once.

    Like ``with_profiles`` with ``debits`` as the history. The keys of ``fine`` must include those
    of ``coarse``.
    """
    dated_df = _with_trans_day(debits)
    agg_tasks = (partial(_aggregate_profile, dated_df, spec) for spec in (coarse, fine))
    coarse_df, fine_df = run_concurrently(debits.sparkSession, agg_tasks)
    keys_not_null = ~F.array_contains(F.array(*map(F.isnull, fine.keys)), True)
    agg_cols = {
        c: F.when(keys_not_null, F.col(c))
        for c in fine_df.columns
        if c not in fine.keys
    }
    profiles_df = skew_join(
        fine_df.withColumns(agg_cols), coarse_df, coarse.keys, "left"
    )
    key_aliases = {key: f"habit_{key}" for key in fine.keys}
    profiles_df = hint_lookup_join(
        materialize(profiles_df.withColumnsRenamed(key_aliases), "habits")
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return dated_df.join(profiles_df, join_conditions, "left").drop(
        *key_aliases.values()
    )


def _aggregate_profile(history: DataFrame, habit: ProfileSpec) -> DataFrame:
    return materialize(history.groupBy(*habit.keys).agg(*habit.figures), "habit")


def _with_trans_day(debits: DataFrame) -> DataFrame:
    return debits.withColumn("trans_day", calendar_day("trans_date"))


def _day_part() -> Column:
    return (F.hour("trans_date") / HOURS_PER_DAY_PART).cast("int")
