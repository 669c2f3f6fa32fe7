"""Replay historical data through a streaming job to see what it would have produced."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from debitwatch.functions.general import is_true
from debitwatch.functions.times import day_literal
from debitwatch.schemas import LINES_SCHEMA, TRANSACTIONS, Feed
from debitwatch.session import run_concurrently
from debitwatch.sources.deliveries import (
    LINES_TABLE,
    delivered_schema,
    read_table,
    table_path,
)
from debitwatch.sources.inbox import file_date
from debitwatch.storage import unique_dir_path, create_scratch_dir
from debitwatch.streaming.site import Site

StreamingJob = Callable[[Site], DataFrame]


@dataclass(frozen=True)
class ReplaySource:
    """An input table to replay, with an expression for each row's arrival date."""

    table: str
    schema: StructType
    arrival_day: Column

    @classmethod
    def of_feed(cls, feed: Feed) -> ReplaySource:
        """Create a replay source for a feed's deliveries."""
        return cls(feed.source, delivered_schema(feed), F.col("batch_date"))

    @classmethod
    def of_inbox_lines(cls) -> ReplaySource:
        """Create a replay source for the raw lines of the inbox text files."""
        return cls(LINES_TABLE, LINES_SCHEMA, file_date(TRANSACTIONS))


def replay(
    job: StreamingJob,
    spark: SparkSession,
    data_dir: str,
    *sources: ReplaySource,
    first_run: StreamingJob | None = None,
) -> DataFrame:
    """Backfill all days except the latest, then resume the job from its checkpoint for that day.

    This simulates the lifecycle of a nightly stream. Returns the job's final stored output.
    ``first_run`` may be a cheaper variant of the job, since its result is discarded.
    """
    site = Site(
        spark,
        create_scratch_dir(spark, "arrivals"),
        data_dir,
        unique_dir_path(spark, "stream"),
    )
    splits = run_concurrently(
        spark, (partial(_split_latest_batch, site, source) for source in sources)
    )
    for run_job, *batch_dfs in zip([first_run or job, job], *splits, strict=True):
        arrivals = zip(sources, batch_dfs, strict=True)
        run_concurrently(
            spark,
            (partial(_append_arrivals, site, source, df) for source, df in arrivals),
        )
        result_df = run_job(site)
    return result_df


def _split_latest_batch(
    site: Site, history: ReplaySource
) -> tuple[DataFrame, DataFrame]:
    df = read_table(site.spark, site.data_dir, history.table, history.schema)
    latest_date = df.agg(F.max(history.arrival_day)).first()[0]
    is_latest = is_true(history.arrival_day == day_literal(latest_date))
    return df.where(~is_latest), df.where(is_latest)


def _append_arrivals(site: Site, history: ReplaySource, rows: DataFrame) -> None:
    rows.write.mode("append").parquet(table_path(site.arrivals_dir, history.table))
