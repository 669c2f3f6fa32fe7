"""Validation of source rows against the warehouse's length and key constraints."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.functions.general import is_true
from debitwatch.schemas import Feed


def is_overlong(feed: Feed) -> Column:
    """Return whether any value in a row exceeds its column's maximum length; never null."""
    return is_true(reduce(or_, _build_length_checks(feed).values()))


def find_overlong_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that exceed a length limit, listing the columns in ``overlong_columns``."""
    names = (
        F.when(too_long, F.lit(name))
        for name, too_long in _build_length_checks(feed).items()
    )
    overlong_columns = F.array_compact(F.array(*names))
    return rows.where(is_overlong(feed)).withColumn(
        "overlong_columns", overlong_columns
    )


def _build_length_checks(feed: Feed) -> dict[str, Column]:
    return {
        name: F.length(feed.warehouse_name(name)) > limit
        for name, limit in feed.max_lengths.items()
    }


def find_overlong_values(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length, with its row's key."""
    violations = []
    for name, too_long in _build_length_checks(feed).items():
        violation = F.struct(
            F.lit(name).alias("column_name"),
            F.col(feed.warehouse_name(name)).alias("value"),
            F.lit(feed.max_lengths[name]).cast("long").alias("max_length"),
        )
        violations.append(F.when(too_long, violation))
    return rows.where(is_overlong(feed)).select(
        F.lit(feed.source).alias("table_name"),
        "batch_date",
        F.col(feed.key).alias("key_value"),
        F.inline(F.array_compact(F.array(*violations))),
    )


def profile_text_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count null, overlong and padded values per batch and text column in a single pass."""

    def profile_column(name: str, limit: int) -> Column:
        value = F.col(feed.warehouse_name(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(F.length(value) > limit).alias("too_long_count"),
            F.count_if(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.max(F.length(value)).alias("max_length"),
        )

    profiles = F.array(
        *(profile_column(name, limit) for name, limit in feed.max_lengths.items())
    )
    return (
        rows.groupBy("batch_date")
        .agg(profiles.alias("profiles"))
        .select(
            F.lit(feed.source).alias("table_name"), "batch_date", F.inline("profiles")
        )
    )


def find_key_conflicts(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys that are null, duplicated or conflicting within a snapshot."""
    key = F.col(feed.key)
    problem = (
        F.when(key.isNull(), "null_key")
        .when(F.col("version_count") > 1, "conflicting")
        .otherwise("repeated")
    )
    return (
        snapshots.groupBy(*snapshots.columns)
        .count()
        .groupBy("batch_date", key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .where(key.isNull() | (F.col("row_count") > 1))
        .select(
            F.lit(feed.source).alias("table_name"),
            "batch_date",
            key.alias("key_value"),
            problem.alias("problem"),
            "row_count",
            "version_count",
        )
    )


def find_orphan_keys(
    children: DataFrame, foreign_key: Column, parents: DataFrame, parent_key: Column
) -> DataFrame:
    """Return the ``foreign_key`` values with no parent in the same batch, with their row counts.

    Uses a union and a single aggregation. Spark would run an anti join before the aggregation,
    which would shuffle every child row.
    """
    child_keys = children.select("batch_date", foreign_key, F.lit(False))
    parent_keys = parents.where(parent_key.isNotNull()).select(
        "batch_date", parent_key, F.lit(True)
    )
    return (
        child_keys.union(parent_keys)
        .toDF("batch_date", "missing_value", "is_parent")
        .groupBy("batch_date", "missing_value")
        .agg(F.count("*").alias("row_count"), F.max("is_parent").alias("has_parent"))
        .where(~F.col("has_parent"))
        .drop("has_parent")
    )


def find_stale_values(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Return the attributes that differ between a key's first and latest snapshots, as strings."""
    epoch_day = F.unix_date("batch_date")
    first_and_latest = (
        snapshots.where(F.col(feed.key).isNotNull())
        .groupBy(F.col(feed.key).alias("key_value"))
        .agg(
            F.max(F.struct((-epoch_day).alias("rank"), *feed.attributes)).alias(
                "first"
            ),
            F.max(F.struct(epoch_day.alias("rank"), *feed.attributes)).alias("latest"),
        )
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("first")[feed.warehouse_name(name)]
            .cast("string")
            .alias("stored_value"),
            F.col("latest")[feed.warehouse_name(name)]
            .cast("string")
            .alias("source_value"),
        )
        for name in feed.source_schema.names[1:]
    )
    return first_and_latest.select(
        F.lit(feed.source).alias("table_name"),
        "key_value",
        F.inline(F.array(*comparisons)),
    ).where(~F.col("stored_value").eqNullSafe(F.col("source_value")))
