"""Exact medians of groups of any size. For an even count, the lower middle value is the median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each bucket spans about 0.4% of its values' magnitude, so all amounts fit in 10,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def compute_lower_medians(
    value_counts: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return one row per group with the median of a non-negative value and the group's ``count``.

    Each row of ``value_counts`` represents ``count`` occurrences and must have no null key or value.
    No group is sorted or collected: a histogram locates the bucket containing the median, and only
    that bucket's distinct values are sorted. The input is read twice.
    """
    bucket = F.floor(F.log1p(value) * _BUCKETS_PER_LOG_UNIT)
    bucketed = value_counts.select(
        *keys, value.alias(output_col), bucket.alias("band"), "count"
    )
    size = F.sum("count").alias("size")
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("size").over(group_window.orderBy("band")) - F.col("size")
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(size)
        .withColumn("count", F.sum("size").over(group_window))
        .withColumn("rank_in_band", _middle_rank(F.col("count")) - preceding_count)
        .where(F.col("rank_in_band").between(1, F.col("size")))
        .drop("size")
    )
    return (
        bucketed.groupBy(*keys, "band", output_col)
        .agg(size)
        .join(median_buckets, [*keys, "band"])
        .withColumn(
            "rank",
            F.sum("size").over(Window.partitionBy(*keys, "band").orderBy(output_col)),
        )
        .where((F.col("rank") - F.col("rank_in_band")).between(0, F.col("size") - 1))
        .select(*keys, output_col, "count")
    )


def with_lower_median(
    rows: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each group's median to its rows. Sorts each group, so it is unsuitable for large ones."""
    ordered_window = Window.partitionBy(*keys).orderBy(output_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_middle = F.row_number().over(ordered_window) == _middle_rank(
        F.count("*").over(full_window)
    )
    return (
        rows.withColumn(output_col, value)
        .withColumn("is_middle", is_middle)
        .withColumn(
            output_col,
            F.max(F.when(F.col("is_middle"), F.col(output_col))).over(full_window),
        )
        .drop("is_middle")
    )


def _middle_rank(count: Column) -> Column:
    return F.shiftright(count + 1, 1)
