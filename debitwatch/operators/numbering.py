"""Consecutive, globally ordered row numbers without a single-partition shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.operators.partitioning import spread
from debitwatch.storage import materialize

# monotonically_increasing_id holds the position within a partition in its lower 33 bits.
_POSITION_BITS = 33


def with_row_numbers(
    rows: DataFrame,
    order: Sequence[Column],
    start: int = 1,
    size: int = 0,
    store_first: bool = False,
) -> DataFrame:
    """Prepend a ``row_no`` column that counts from ``start`` in the given order.

    Each range partition is sorted and numbered independently. The result is materialized, since
    range boundaries could change on recomputation, then offset by the row counts of the preceding
    partitions. Only those counts are collected. Pass an estimated row count as ``size`` to keep
    partitions small enough to sort in memory. Spark reads the input once or twice more to sample
    range boundaries, so set ``store_first`` if it is expensive to compute.
    """
    if store_first:
        rows = materialize(rows, "unnumbered")
    sorted_rows = spread(rows, size, *order, by_range=True).sortWithinPartitions(*order)
    indexed = materialize(
        sorted_rows.withColumn("place", F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright("place", _POSITION_BITS).cast("int")
    position = F.col("place").bitwiseAND(2**_POSITION_BITS - 1)

    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets_json = str(list(accumulate(preceding_sizes, initial=start)))
    offset = F.from_json(F.lit(offsets_json), "array<bigint>")[partition_id]
    return indexed.select((offset + position).alias("row_no"), *rows.columns)
