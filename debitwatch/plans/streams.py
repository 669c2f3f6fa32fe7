"""Streaming jobs replayed over stored deliveries, with a restart before the latest batch date.

To run a job against a live input directory, call it with your own ``Site`` or use the
``stream`` command.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from debitwatch.schemas import BLACKLIST, CARDS, TRANSACTIONS
from debitwatch.streaming import alerts, arrivals, bursts
from debitwatch.streaming.replay import ReplaySource, replay


def stream_ingest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each daily delivery exactly once on arrival and return the final report."""
    job = arrivals.ingest_arrivals
    source = ReplaySource.of_feed(TRANSACTIONS)
    return replay(
        job, spark, data_dir, source, first_run=partial(job, count_debits=False)
    )


def stream_stage_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw transaction files into staging as they land, with control totals per file."""
    return replay(
        arrivals.stage_transaction_files, spark, data_dir, ReplaySource.of_inbox_lines()
    )


def stream_deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream without dropping late-arriving records."""
    return replay(
        arrivals.deduplicate_transactions,
        spark,
        data_dir,
        ReplaySource.of_feed(TRANSACTIONS),
    )


def stream_card_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of card extracts into the card dimension."""
    return replay(arrivals.upsert_cards, spark, data_dir, ReplaySource.of_feed(CARDS))


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each incoming debit with an expired account or an invalid passport."""
    return replay(
        alerts.status_alerts, spark, data_dir, ReplaySource.of_feed(TRANSACTIONS)
    )


def stream_behaviour_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on a change of city or a rejected debit for a lower amount, even across batches."""
    return replay(
        alerts.behaviour_alerts, spark, data_dir, ReplaySource.of_feed(TRANSACTIONS)
    )


def stream_blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the debit and blacklist streams, regardless of arrival order."""
    sources = [ReplaySource.of_feed(TRANSACTIONS), ReplaySource.of_feed(BLACKLIST)]
    return replay(alerts.blacklist_hits, spark, data_dir, *sources)


def stream_terminal_reject_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect terminals with three or more rejected debits in a one-hour sliding window."""
    return replay(
        bursts.terminal_reject_windows,
        spark,
        data_dir,
        ReplaySource.of_feed(TRANSACTIONS),
    )


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming debits by card, with rejection counts and total amounts per session."""
    return replay(
        bursts.card_sessions, spark, data_dir, ReplaySource.of_feed(TRANSACTIONS)
    )
