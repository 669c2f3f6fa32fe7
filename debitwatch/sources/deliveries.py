"""Readers for the typed input tables at ``<data_dir>/<table>.parquet`` (a file or directory)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from debitwatch.operators.snapshots import latest_batch
from debitwatch.schemas import (
    ALL_FEEDS,
    ARRIVALS_SCHEMA,
    DAY,
    LINES_SCHEMA,
    MASTER_FEEDS,
    REVIEWS_SCHEMA,
    WORKBOOKS_SCHEMA,
    Feed,
    FeedRows,
    columns,
)
from debitwatch.session import run_concurrently

LINES_TABLE = "inbox_lines"
WORKBOOKS_TABLE = "inbox_workbooks"
ARRIVALS_TABLE = "inbox_arrivals"
REVIEWS_TABLE = "fraud_reviews"


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{table}.parquet"


def delivered_schema(feed: Feed) -> StructType:
    """Return the schema of a feed's input table: the source columns followed by ``batch_date``."""
    return columns(feed.source_schema, batch_date=DAY)


def bind_columns(source_df: DataFrame, feed: Feed) -> DataFrame:
    """Rename source columns by position and reorder them to match the warehouse schema."""
    names = [feed.warehouse_name(name) for name in delivered_schema(feed).names]
    return source_df.toDF(*names).select(*feed.schema.names, "batch_date")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all deliveries of one feed."""
    return bind_columns(
        read_table(spark, data_dir, feed.source, delivered_schema(feed)), feed
    )


def read_deliveries(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = ALL_FEEDS
) -> FeedRows:
    """Read all deliveries of the given feeds, returning one DataFrame per feed."""
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}


def read_current_masters(spark: SparkSession, data_dir: str) -> FeedRows:
    """Read the latest snapshots of the client, account and card master data."""
    extracts = read_deliveries(spark, data_dir, MASTER_FEEDS)
    latest_dfs = run_concurrently(
        spark, (partial(latest_batch, df) for df in extracts.values())
    )
    return dict(zip(extracts, latest_dfs, strict=True))


def read_inbox_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending text files, one row per line."""
    return read_table(spark, data_dir, LINES_TABLE, LINES_SCHEMA)


def read_inbox_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending workbooks, one row per file."""
    return read_table(spark, data_dir, WORKBOOKS_TABLE, WORKBOOKS_SCHEMA)


def read_inbox_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox upload log, one row per upload notification."""
    return read_table(spark, data_dir, ARRIVALS_TABLE, ARRIVALS_SCHEMA)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fraud labels that analysts assigned to individual debits."""
    return read_table(spark, data_dir, REVIEWS_TABLE, REVIEWS_SCHEMA)


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read an input table with an explicit schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, table))
