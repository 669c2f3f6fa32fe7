"""Data quality audits for source rows that cause load failures, join fan-out or silent loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.functions.identity import card_prefix, card_trimmed
from debitwatch.operators.joins import skew_join, union_all
from debitwatch.operators.validation import (
    find_key_conflicts,
    find_orphan_keys,
    find_overlong_values,
    profile_text_columns,
    find_stale_values,
)
from debitwatch.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSION_FEEDS,
    TERMINALS,
    TRANSACTIONS,
)
from debitwatch.sources.deliveries import read_deliveries, read_feed
from debitwatch.storage import materialize


def validate_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, overlong and padded values in every text column of every batch."""
    deliveries = read_deliveries(spark, data_dir)
    return union_all(
        profile_text_columns(rows, feed) for feed, rows in deliveries.items()
    )


def overlong_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source values that exceed their column's maximum length, for fixing upstream."""
    deliveries = read_deliveries(spark, data_dir)
    return union_all(
        find_overlong_values(rows, feed) for feed, rows in deliveries.items()
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and conflicting keys in the four dimension feeds."""
    snapshots = read_deliveries(spark, data_dir, DIMENSION_FEEDS)
    return union_all(find_key_conflicts(rows, feed) for feed, rows in snapshots.items())


def stale_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension values that are stale because insert-only loads ignore updates."""
    snapshots = read_deliveries(spark, data_dir, DIMENSION_FEEDS)
    return union_all(find_stale_values(rows, feed) for feed, rows in snapshots.items())


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced cards, terminals, accounts and clients missing from that day's snapshot."""
    deliveries = read_deliveries(spark, data_dir, [TRANSACTIONS, *DIMENSION_FEEDS])
    relationships = {
        "transaction_card": (TRANSACTIONS, card_trimmed(), CARDS, card_prefix()),
        "transaction_terminal": (
            TRANSACTIONS,
            F.col("terminal"),
            TERMINALS,
            F.col("terminal_id"),
        ),
        "card_account": (CARDS, F.col("account_num"), ACCOUNTS, F.col("account_num")),
        "account_client": (ACCOUNTS, F.col("client"), CLIENTS, F.col("client_id")),
    }
    return union_all(
        find_orphan_keys(
            deliveries[child], foreign_key, deliveries[parent], parent_key
        ).select(F.lit(name).alias("link_name"), "*")
        for name, (child, foreign_key, parent, parent_key) in relationships.items()
    )


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and classify each as a copy, correction or collision.

    Only IDs are shuffled to find duplicates; full rows are compared for those few IDs.
    """
    transactions = read_feed(spark, data_dir, TRANSACTIONS).dropna(subset="trans_id")
    duplicate_ids = (
        transactions.groupBy("trans_id").count().where(F.col("count") > 1).drop("count")
    )
    natural_key = F.struct("trans_date", "card_num")
    duplicate_kind = (
        F.when(F.count("*") == 1, "copy")
        .when(F.min(natural_key) == F.max(natural_key), "correction")
        .otherwise("collision")
    )
    return (
        skew_join(
            transactions,
            materialize(duplicate_ids, "repeated-ids"),
            "trans_id",
            "left_semi",
        )
        .groupBy(*TRANSACTIONS.schema.names)
        .agg(
            F.count("*").alias("rows"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
        .groupBy("trans_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
            duplicate_kind.alias("kind"),
        )
    )
