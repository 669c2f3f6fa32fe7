"""Time-ordered windows over card transactions, where one card may hold a third of all rows.

A window partitioned by card would send a corporate card's entire history to one task. Instead,
skewed cards are detected first and their histories are split into chunks based on hourly row
counts; every other card is a single chunk. Chunks are scanned independently, and only their
boundary rows are combined per card in a second window. A history of n rows has at most sqrt(n)
chunks of about sqrt(n) rows, so both windows stay small. Skew handling never changes a result.

Input rows have the card's join key in ``card_key`` and the timestamp in ``trans_date``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from debitwatch.functions.times import SECONDS_PER_HOUR, epoch_seconds
from debitwatch.operators.joins import skew_join
from debitwatch.operators.partitioning import spread
from debitwatch.storage import materialize, materialize_with_count

BUSY_CARD_ROWS = 10_000
_SECOND_WITHOUT_TIME = 2**50

# Card numbers share prefixes, and Spark sorts fastest when the first bytes of a key differ.
_PLACEMENT = ("piece_hash", "card_key")
PIECE_KEY = (*_PLACEMENT, "piece")


@dataclass(frozen=True)
class SkewedCards:
    """Materialized keys of the cards whose histories are too large for one task.

    ``all_rows`` is the total row count across all cards, including non-skewed ones.
    """

    keys: DataFrame
    count: int
    all_rows: int

    @classmethod
    def find(cls, rows: DataFrame) -> SkewedCards:
        """Detect skewed cards by counting rows per card."""
        card_counts = rows.groupBy("card_key").agg(F.count("card_key").alias("rows"))
        card_counts = materialize(card_counts, "card-sizes")
        total_rows = card_counts.agg(F.sum("rows")).first()[0] or 0
        skewed_keys = card_counts.where(F.col("rows") >= BUSY_CARD_ROWS).select(
            "card_key"
        )
        return cls(*materialize_with_count(skewed_keys, "busy-cards"), total_rows)

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows of skewed cards."""
        return skew_join(rows, self.keys, "card_key", "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows of non-skewed cards."""
        return (
            skew_join(rows, self.keys, "card_key", "left_anti") if self.count else rows
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add an ``is_busy`` flag that is true for skewed cards."""
        flagged_keys = self.keys.withColumn("is_busy", F.lit(True))
        return skew_join(rows, flagged_keys, "card_key", "left").fillna(
            False, "is_busy"
        )

    def cut(
        self, rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add the chunk number ``piece`` (null for non-skewed cards) and repartition by chunk.

        ``deduplicate`` merges duplicate rows. It must group by every column it doesn't aggregate,
        and accept its own output. Skewed cards are also deduplicated before the shuffle, so even
        duplicates of a single row cannot overload a task. Non-skewed cards are shuffled once, for
        both the deduplication and the downstream windows.
        """
        chunks = self.others(rows).withColumn("piece", F.lit(None).cast("long"))
        if self.count:
            skewed_rows = materialize(deduplicate(self.only(rows)), "busy-rows")
            chunks = chunks.unionByName(_assign_chunks(skewed_rows))
        # Hashes don't compress, so recompute the hash after the shuffle instead of shuffling it.
        chunk_hash = F.xxhash64("card_key", "piece")
        partitioned = spread(chunks, self.all_rows, chunk_hash, "card_key")
        return deduplicate(partitioned.select(chunk_hash.alias("piece_hash"), "*"))


def _assign_chunks(rows: DataFrame) -> DataFrame:
    """Assign each row to a chunk by its rank within the card, interpolated from hourly counts."""
    seconds = F.coalesce(epoch_seconds("trans_date"), F.lit(_SECOND_WITHOUT_TIME))
    with_hour = rows.withColumn("hour", F.floor(seconds / SECONDS_PER_HOUR))
    card_window = Window.partitionBy("card_key")
    hourly_counts = with_hour.groupBy("card_key", "hour").agg(
        F.count("*").alias("in_hour")
    )
    hourly_stats = hourly_counts.withColumns(
        {
            "before_hour": F.sum("in_hour").over(card_window.orderBy("hour"))
            - F.col("in_hour"),
            "piece_rows": F.sqrt(F.sum("in_hour").over(card_window)),
        }
    )
    rank = (
        F.col("before_hour")
        + F.col("in_hour") * F.pmod(seconds, F.lit(SECONDS_PER_HOUR)) / SECONDS_PER_HOUR
    )
    chunk_no = F.coalesce(F.floor(rank / F.col("piece_rows")), F.lit(0)).alias("piece")
    return skew_join(with_hour, hourly_stats, ["card_key", "hour"]).select(
        *rows.columns, chunk_no
    )


def within_chunk_window(tie_breakers: Sequence[str]) -> WindowSpec:
    """Return a per-chunk window ordered by time, then by ``tie_breakers``, with nulls last."""
    order = map(F.asc_nulls_last, ["trans_date", *tie_breakers])
    return Window.partitionBy(*PIECE_KEY).orderBy(*order)


def chunk_boundary_window(is_boundary: Column) -> WindowSpec:
    """Return a per-card window over chunk boundary rows, ordered by chunk and ``position``.

    Each chunk has at most two boundary rows. Interior rows stay partitioned by their own chunk.
    """
    interior_chunk = F.when(~is_boundary, F.col("piece"))
    return Window.partitionBy("card_key", interior_chunk).orderBy("piece", "position")


def with_previous(
    chunks: DataFrame,
    tie_breakers: Sequence[str],
    lag_columns: Sequence[str],
    keep: Column,
    card_lookup: DataFrame | None = None,
) -> DataFrame:
    """Add values from the card's previous row to each row, then filter by a condition.

    Args:
        chunks: the output of ``SkewedCards.cut``.
        tie_breakers: the columns that order rows with the same timestamp.
        lag_columns: the columns to copy from the previous row into the ``previous`` struct. The
            struct is null on a card's first row.
        keep: a predicate on the row and ``previous``. It is applied as early as possible, so only
            skewed cards' matching rows and chunk boundaries are reshuffled. It may also use
            ``closes_piece``, which is true on the last row of every chunk, and so of every card.
        card_lookup: a table with few rows per card, joined to the result on ``card_key``. It is
            co-partitioned with the non-skewed rows to avoid reshuffling them.
    """
    values = F.struct(*lag_columns)
    chunk_window = within_chunk_window(tie_breakers)
    lagged = chunks.withColumns(
        {
            "previous": F.lag(values).over(chunk_window),
            "position": F.row_number().over(chunk_window),
            "closes_piece": F.lead("card_key").over(chunk_window).isNull(),
        }
    )
    is_skewed = F.col("piece").isNotNull()
    is_chunk_start = F.col("position") == 1
    is_boundary = is_chunk_start | F.col("closes_piece")
    boundary_lag = F.lag(values).over(chunk_boundary_window(is_boundary))
    non_skewed_rows = lagged.where(~is_skewed & keep)
    skewed_rows = (
        lagged.where(is_skewed & (is_boundary | keep))
        .withColumn(
            "previous",
            F.when(is_chunk_start, boundary_lag).otherwise(F.col("previous")),
        )
        .where(keep)
    )
    if card_lookup is not None:
        # A null ``piece`` doesn't affect the hash, so hashing the card key alone still matches.
        non_skewed_rows = non_skewed_rows.join(
            card_lookup.withColumn("piece_hash", F.xxhash64("card_key")), [*_PLACEMENT]
        )
        skewed_rows = skew_join(skewed_rows, card_lookup, "card_key")
    return non_skewed_rows.unionByName(skewed_rows).drop(
        "piece_hash", "piece", "position", "closes_piece"
    )
