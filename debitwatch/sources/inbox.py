"""File discovery for the inbox, where each office's directory receives three dated files a day."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debitwatch.functions.general import prevent_inlining
from debitwatch.functions.times import day_start
from debitwatch.operators.joins import skew_join, union_all
from debitwatch.schemas import (
    BLACKLIST,
    DAY,
    LINES_SCHEMA,
    TERMINALS,
    TRANSACTIONS,
    Feed,
)
from debitwatch.storage import materialize

# The prefix and suffix around the DDMMYYYY date in each feed's daily file name.
FILE_NAMES = {
    TRANSACTIONS: ("transactions_", ".txt"),
    TERMINALS: ("terminals_", ".xlsx"),
    BLACKLIST: ("passport_blacklist_", ".xlsx"),
}


def file_date(feed: Feed) -> Column:
    """Parse the date in ``file_path``; null if it is invalid or the name doesn't match the feed."""
    prefix, suffix = map(re.escape, FILE_NAMES[feed])
    digits = F.regexp_extract(
        _file_name(), rf"\A{prefix}([0-9]{{8}})(?<!0000){suffix}\z", 1
    )
    return F.regexp_replace(digits, "(..)(..)(....)", "$3-$2-$1").try_cast(DAY)


def daily_files(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter to rows from a feed's daily files and add ``batch_date`` from the file name."""
    dated_df = files_df.withColumn("batch_date", prevent_inlining(file_date(feed)))
    return dated_df.where(F.col("batch_date").isNotNull())


def list_files(text_files_df: DataFrame, workbooks_df: DataFrame) -> DataFrame:
    """List the daily files in the inputs, with their ``folder``, ``batch_date`` and ``feed``."""
    workbook_paths_df = workbooks_df.select("file_path")
    feed_dfs = (
        daily_files(files_df, feed).withColumn("feed", F.lit(feed.name))
        for feed, files_df in (
            (TRANSACTIONS, text_files_df),
            (TERMINALS, workbook_paths_df),
            (BLACKLIST, workbook_paths_df),
        )
    )
    folder = F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)
    return (
        union_all(feed_dfs)
        .where(F.col("file_path").contains("/"))
        .withColumn("folder", folder)
    )


def group_files_into_batches(files_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Group listed files by folder and date, and number each folder's complete batches by date.

    ``agg_exprs`` are additional aggregations over each batch's files.
    """

    def has_feed(feed: Feed) -> Column:
        return F.max(F.col("feed") == feed.name)

    folder_window = Window.partitionBy("folder").orderBy("batch_date")
    running_complete_count = F.count_if("is_complete").over(folder_window).cast("int")
    return (
        files_df.groupBy("folder", "batch_date")
        .agg(
            *agg_exprs,
            has_feed(TERMINALS).alias("has_terminals"),
            has_feed(BLACKLIST).alias("has_blacklist"),
            (has_feed(TRANSACTIONS) & has_feed(TERMINALS) & has_feed(BLACKLIST)).alias(
                "is_complete"
            ),
        )
        .withColumn("load_order", F.when(F.col("is_complete"), running_complete_count))
    )


@dataclass(frozen=True)
class Inbox:
    """The raw files uploaded by the offices.

    Attributes:
        text_files: the ``file_path`` of each text file.
        workbooks: the ``file_path`` and ``content`` of each workbook.
        lines_where: returns the numbered lines of the text files whose path matches a predicate.
    """

    text_files: DataFrame
    workbooks: DataFrame
    lines_where: Callable[[Column], DataFrame]

    @classmethod
    def of_tables(cls, lines_df: DataFrame, workbooks_df: DataFrame) -> Inbox:
        """Create an inbox from the landing tables for text lines and workbooks."""
        return cls(
            lines_df.select("file_path").distinct(), workbooks_df, lines_df.where
        )

    @classmethod
    def of_folder(cls, spark: SparkSession, inbox_dir: str) -> Inbox:
        """Create an inbox from a directory. A file is opened only when its batch date is read."""
        files_df = spark.read.load(inbox_dir, "binaryFile", recursiveFileLookup=True)
        files_df = files_df.select(
            F.col("_metadata.file_path").alias("file_path"), "content"
        )
        return cls(
            files_df.select("file_path"),
            files_df,
            partial(_scan_lines, spark, inbox_dir),
        )

    def complete_files(self) -> DataFrame:
        """Return the path and batch date of every file whose batch has all three daily files."""
        files_df = list_files(self.text_files, self.workbooks)
        batches_df = group_files_into_batches(
            files_df, F.collect_list("file_path").alias("three_paths")
        )
        paths = F.explode("three_paths").alias("file_path")
        return batches_df.where("is_complete").select(paths, "batch_date")

    def on_time(self, arrivals_df: DataFrame, deadline: timedelta) -> Inbox:
        """Exclude files first uploaded more than ``deadline`` after the start of their batch date.

        Files with no timestamp in the upload log are treated as on time.
        """
        first_uploads_df = arrivals_df.groupBy("file_path").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        dated_df = first_uploads_df.withColumn(
            "batch_date", F.coalesce(*map(file_date, FILE_NAMES))
        )
        late_files_df = materialize(
            dated_df.where(F.col("arrived_at") > day_start("batch_date") + deadline),
            "late",
        )
        text_files_df, workbooks_df = (
            files_df.join(late_files_df, "file_path", "left_anti")
            for files_df in (
                self.text_files,
                self.workbooks,
            )
        )
        return replace(self, text_files=text_files_df, workbooks=workbooks_df)

    def lines_of(self, batch_dates: Sequence[date]) -> DataFrame:
        """Return the transaction file lines for the given batch dates."""
        return self.lines_where(_matches_file_name(TRANSACTIONS, batch_dates))

    def workbooks_of(self, feed: Feed, batch_dates: Sequence[date]) -> DataFrame:
        """Return a feed's workbooks for the given batch dates."""
        return self.workbooks.where(_matches_file_name(feed, batch_dates))


def _matches_file_name(feed: Feed, batch_dates: Sequence[date]) -> Column:
    prefix, suffix = FILE_NAMES[feed]
    return _file_name().isin(
        [f"{prefix}{day:%d%m}{day.year:04}{suffix}" for day in batch_dates]
    )


def _file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def _scan_lines(spark: SparkSession, inbox_dir: str, is_wanted: Column) -> DataFrame:
    """Read the text files matching ``is_wanted``, one row per line, numbered within each file.

    A large file is read in multiple splits. Lines are numbered within each split, then offset by
    the line counts of the preceding splits, so no task has to hold a whole file.
    """
    text_df = (
        spark.read.text(inbox_dir, lineSep="\n", recursiveFileLookup=True)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )
        .where(is_wanted)
    )
    lines_df = materialize(
        text_df.withColumn("place", F.monotonically_increasing_id()), "inbox-lines"
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy("file_path", "split_start")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .withColumn(
            "shift", F.sum("lines").over(cumulative_window) - F.col("last_place")
        )
    )
    return (
        skew_join(lines_df, offsets_df, ["file_path", "split_start"])
        .withColumn("line_no", F.col("place") + F.col("shift"))
        .select(*LINES_SCHEMA.names)
    )
