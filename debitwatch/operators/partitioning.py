"""Repartitioning that scales with input size, so each task can sort its partition in memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK = 400_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(
    rows: DataFrame, size: int, *keys: Column | str, by_range: bool = False
) -> DataFrame:
    """Repartition about ``size`` rows by ``keys``, exceeding the default partition count if needed."""
    repartition = rows.repartitionByRange if by_range else rows.repartition
    num_partitions = ceil(size / ROWS_PER_TASK)
    if num_partitions > get_shuffle_partitions(rows.sparkSession):
        return repartition(num_partitions, *keys)
    return repartition(*keys)
