"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.operators.partitioning import get_shuffle_partitions

MAX_BROADCAST_KEY_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 48

MAX_BROADCAST_LOOKUP_BYTES = 64 * 2**20
MAX_TASK_LOOKUP_BYTES = 128 * 2**20

MAX_FILTER_WORDS = 2**22
_KEYS_PER_FILTER_WORD = 3


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. An aggregate on the same key before or after the join
    prevents this. Adding the key's hash as a join key ensures no other step shares the partitioning.
    Spark still broadcasts a side that it finds small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = (df.withColumn("key_hash", F.xxhash64(*keys)) for df in (left, right))
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``skew_join`` without broadcasting, for two tables that both grow with the input.

    Narrow rows that look small on disk take many times more space in the driver's hash table.
    """
    return skew_join(left.hint("merge"), right.hint("merge"), on, how)


def hint_lookup_join(lookup: DataFrame) -> DataFrame:
    """Add a join hint to the smaller side of a join to avoid sorting the larger side.

    The table is scanned to estimate its size, so it should be cheap to read. A small table is
    broadcast unless the session disables broadcasting, and a larger one uses a shuffle hash join.
    If its partitions would be too large to hash, it is left to a sort-merge join, which can spill.
    """
    string_lengths = (
        F.octet_length(name) for name, dtype in lookup.dtypes if dtype == "string"
    )
    fixed_bytes = F.lit(_BYTES_PER_HASHED_ROW + 8 * len(lookup.columns))
    row_bytes = sum(
        (F.coalesce(length, F.lit(0)) for length in string_lengths), fixed_bytes
    )
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    spark = lookup.sparkSession
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and total_bytes <= MAX_BROADCAST_LOOKUP_BYTES:
        return F.broadcast(lookup)
    if total_bytes <= MAX_TASK_LOOKUP_BYTES * get_shuffle_partitions(spark):
        return lookup.hint("shuffle_hash")
    return lookup


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Drop rows with no match in ``keys`` before a shuffle, using a broadcast semi join.

    The string keys are scanned for their size, so ``keys`` should be cheap to read. If they are
    too large to broadcast, ``rows`` is returned unchanged and the downstream join filters it.
    """
    keys = keys.select(F.col(on).alias("wanted_key"))
    row_bytes = (
        F.coalesce(F.octet_length("wanted_key"), F.lit(0)) + _BYTES_PER_HASHED_ROW
    )
    key_bytes = keys.agg(F.sum(row_bytes)).first()[0]
    if key_bytes is None:
        return rows.limit(0)
    if key_bytes > MAX_BROADCAST_KEY_BYTES:
        return rows
    return rows.join(
        F.broadcast(keys), F.col(on).eqNullSafe(F.col("wanted_key")), "left_semi"
    )


def build_bloom_filter(
    keys: DataFrame, on: Column | str, size: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter over about ``size`` keys and return a function that applies it.

    The filtered rows are never shuffled, regardless of the number of keys. Each key sets four bits
    of one 64-bit word, and at most ``MAX_FILTER_WORDS`` words are broadcast. The false positive
    rate is under 1% for up to 20 million keys and rises gradually beyond that.
    """
    key_hash = F.xxhash64(on)
    word_no = F.shiftrightunsigned(key_hash, 24) % min(
        MAX_FILTER_WORDS, 1 + size // _KEYS_PER_FILTER_WORD
    )
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    words = F.broadcast(
        keys.groupBy(word_no.alias("word_no")).agg(F.bit_or(mask).alias("word"))
    )
    might_contain = (word_no == F.col("word_no")) & (
        F.col("word").bitwiseAND(mask) == mask
    )
    return lambda rows: rows.join(words, might_contain, "left_semi")


def left_join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join ``parents`` to a large, skewed ``children`` table.

    Spark can neither broadcast the left side of a left join nor split its right side. An inner
    join allows both, so this unions an inner join with the unmatched parents.
    """
    return union_all(
        [parents.join(children, on), anti_join_children(parents, children, on)]
    )


def anti_join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Return the parents with no matching child. Only the children's distinct keys are shuffled."""
    return skew_join(parents, children.select(on).distinct(), on, "left_anti")
