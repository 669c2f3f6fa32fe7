"""Streaming jobs that detect bursts of terminal rejections and of card activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.fraud.mart import filter_debits
from debitwatch.functions.operations import is_debit, is_rejected, total
from debitwatch.functions.times import (
    SECONDS_PER_MINUTE,
    seconds_between,
    bucket_start,
    time_bucket,
)
from debitwatch.schemas import COUNT, MONEY_SUM, TEXT, TIME, TRANSACTIONS, columns
from debitwatch.storage import materialize
from debitwatch.streaming.site import Site

WINDOW_STEP = 30 * SECONDS_PER_MINUTE
STEPS_PER_WINDOW = 2
SESSION_GAP = 20 * SECONDS_PER_MINUTE

# A slot indexes a time bucket of one window step or session gap. A session uses its end time's slot.
_TALLIES = columns(terminal=TEXT, slot=COUNT, debit_count=COUNT, reject_count=COUNT)
_WINDOWS = columns(
    terminal=TEXT,
    window_start=TIME,
    window_end=TIME,
    debit_count=COUNT,
    reject_count=COUNT,
)
_SESSIONS = columns(
    card_num=TEXT,
    session_start=TIME,
    session_end=TIME,
    debit_count=COUNT,
    reject_count=COUNT,
    total_amt=MONEY_SUM,
    slot=COUNT,
)


def terminal_reject_windows(site: Site, min_rejections: int = 3) -> DataFrame:
    """Maintain and return the one-hour sliding windows where a terminal reaches ``min_rejections``.

    Counts are stored incrementally per terminal and 30-minute slot. Only the windows affected by
    a micro-batch are re-aggregated, which writes new versions of their alerts.
    """
    counts_table = site.table("terminal_tallies", _TALLIES)
    alerts_table = site.table("reject_windows", _WINDOWS)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        grouped = batch_df.groupBy(
            "terminal", time_bucket("trans_date", WINDOW_STEP).alias("slot")
        )
        new_df = counts_table.write(epoch, grouped.agg(*_debit_counts()))
        previous_df = counts_table.read_through(epoch - 1)
        affected_df = _filter_within_lookback(
            previous_df, new_df, "terminal", STEPS_PER_WINDOW - 1
        ).drop("epoch")
        alerts_table.write(
            epoch, _find_alert_windows(new_df.unionByName(affected_df), min_rejections)
        )

    debits_df = (
        site.arriving(TRANSACTIONS)
        .where(is_debit())
        .dropna(subset=["terminal", "trans_date"])
    )
    site.drain_into(debits_df, process_batch)
    # Take the max: no version overcounts, and the one written when a window last grew is complete.
    versions = alerts_table.read().groupBy("terminal", "window_start", "window_end")
    return versions.agg(
        *(F.max(name).alias(name) for name in ("debit_count", "reject_count"))
    )


def _find_alert_windows(counts_df: DataFrame, min_rejections: int) -> DataFrame:
    """Return the windows with at least ``min_rejections`` rejections.

    The few rows with rejections identify those windows; the rest only add to their debit counts.
    """
    slot = F.col("slot")
    overlap = STEPS_PER_WINDOW - 1

    def aggregate_alert_windows(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("slot", F.explode(F.sequence(slot - overlap, slot)))
        windows_df = exploded_df.groupBy("terminal", "slot").agg(*_summed_counts())
        return windows_df.where(F.col("reject_count") >= min_rejections)

    alerts_df = aggregate_alert_windows(counts_df.where(F.col("reject_count") > 0))
    slots_df = alerts_df.select(
        "terminal", F.explode(F.sequence(slot, slot + overlap)).alias("slot")
    )
    alert_counts_df = counts_df.join(
        materialize(slots_df, "slots"), ["terminal", "slot"], "left_semi"
    )
    return (
        aggregate_alert_windows(alert_counts_df)
        .withColumn("window_start", bucket_start(slot, WINDOW_STEP))
        .withColumn("window_end", bucket_start(slot + STEPS_PER_WINDOW, WINDOW_STEP))
    )


def card_sessions(site: Site) -> DataFrame:
    """Sessionize each card's debits with a maximum gap of 20 minutes, and return all sessions.

    Debits in the same 20-minute slot always share a session, so they are pre-aggregated into at
    most 72 partial sessions per card per day. Stored sessions that new debits may affect are
    tombstoned and merged with them, so a late-arriving debit can bridge two sessions.
    """
    sessions_table = site.table("card_sessions", _SESSIONS)
    tombstones_table = site.table(
        "retired_sessions", columns(_SESSIONS, stored_in=COUNT)
    )

    def read_current_sessions(epoch: int) -> DataFrame:
        stored_df = sessions_table.read_through(epoch).withColumnRenamed(
            "epoch", "stored_in"
        )
        join_keys = ["card_num", "session_start", "stored_in"]
        return stored_df.join(
            tombstones_table.read_through(epoch), join_keys, "left_anti"
        )

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        reopened_df = tombstones_table.write(
            epoch,
            _filter_within_lookback(
                read_current_sessions(epoch - 1), batch_df, "card_num", 1
            ),
        )
        partial_sessions_df = batch_df.groupBy("card_num", "slot").agg(
            F.min("trans_date").alias("session_start"),
            F.max("trans_date").alias("session_end"),
            *_debit_counts(),
            total().alias("total_amt"),
        )
        sessions_table.write(
            epoch,
            _merge_sessions(
                partial_sessions_df.unionByName(reopened_df.drop("stored_in"))
            ),
        )

    debits_df = (
        filter_debits(site.arriving(TRANSACTIONS))
        .where(F.col("trans_date").isNotNull())
        .withColumnRenamed("card_key", "card_num")
        .withColumn("slot", time_bucket("trans_date", SESSION_GAP))
    )
    site.drain_into(debits_df, process_batch)
    return (
        read_current_sessions(sessions_table.last_epoch())
        .select(*_SESSIONS.names)
        .drop("slot")
    )


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge each card's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    start = F.col("session_start")
    end = F.col("session_end")
    gap_duration = F.make_interval(secs=seconds_between(start, end) + SESSION_GAP)
    return partial_sessions_df.groupBy(
        "card_num", F.session_window(start, gap_duration)
    ).agg(
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        *_summed_counts(),
        total("total_amt").alias("total_amt"),
        F.max("slot").alias("slot"),
    )


def _filter_within_lookback(
    stored_df: DataFrame, new_df: DataFrame, key: str, lookback_slots: int
) -> DataFrame:
    """Return stored rows at most ``lookback_slots`` older than a new row with the same key.

    Nearly all new rows are much later than the stored ones. The few keys with late rows are
    materialized so they can be broadcast, which filters the stored rows without a shuffle.
    """
    if stored_df.isEmpty():
        return stored_df
    min_new_slot = new_df.agg(F.min("slot")).first()[0] or 0
    recent_df = stored_df.where(F.col("slot") >= min_new_slot - lookback_slots)
    max_stored_slot = recent_df.agg(F.max("slot")).first()[0]
    late_keys_df = (
        new_df.where(F.col("slot") - lookback_slots <= F.lit(max_stored_slot))
        .groupBy(F.col(key).alias("late_key"))
        .agg((F.min("slot") - lookback_slots).alias("reach"))
    )
    join_condition = (F.col(key) == F.col("late_key")) & (
        F.col("slot") >= F.col("reach")
    )
    return recent_df.join(
        materialize(late_keys_df, "late-keys"), join_condition, "left_semi"
    )


def _debit_counts() -> list[Column]:
    return [
        F.count("*").alias("debit_count"),
        F.count_if(is_rejected()).alias("reject_count"),
    ]


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("debit_count", "reject_count")]
