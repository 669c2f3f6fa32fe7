"""Detect amount probing: rejected debits of decreasing amounts followed by a successful one.

A chain is a run of consecutive debits on a card with decreasing amounts, where all but the last
were rejected. Each debit starts as a chain of length one. Chains are first merged within each
chunk of the card's history, then those at chunk boundaries are merged across chunks the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from debitwatch.functions.general import is_true
from debitwatch.functions.operations import is_rejected, is_successful
from debitwatch.operators.card_history import (
    SkewedCards,
    chunk_boundary_window,
    within_chunk_window,
)

_TIE_BREAKERS = ("trans_id", "amt", "oper_result")


def find_probing_chains(debits: DataFrame, min_rejections: int = 2) -> DataFrame:
    """Return each successful debit that ends a chain with at least ``min_rejections`` rejections.

    Each row includes the chain's ``reject_count``, ``first_date`` and ``first_amt``. Duplicate
    debits are counted once.
    """
    is_probing = is_successful() & (F.col("length") > min_rejections)
    is_boundary = F.col("opens_piece") | F.col("closes_piece")
    chunk_window = within_chunk_window(_TIE_BREAKERS)
    # Most debits are not adjacent to a rejection, so they can't be part of a longer chain.
    initial_chains = _init_chains(debits).where(
        is_rejected() | F.col("follows_rejection") | is_boundary
    )
    is_adjacent = F.lag("position").over(chunk_window) == F.col("position") - 1
    candidates = _merge_chains(initial_chains, chunk_window, is_adjacent).where(
        is_probing | is_boundary
    )
    chains = _merge_chains(
        candidates, chunk_boundary_window(is_boundary), F.col("opens_piece")
    )
    return chains.where(is_probing).withColumn("reject_count", F.col("length") - 1)


def _init_chains(debits: DataFrame) -> DataFrame:
    valid_debits = debits.dropna(subset=["trans_date", "amt"])
    projected = valid_debits.select("card_key", "trans_date", *_TIE_BREAKERS)
    chunks = SkewedCards.find(debits).cut(projected, DataFrame.distinct)
    chunk_window = within_chunk_window(_TIE_BREAKERS)
    is_chunked = F.col("piece").isNotNull()
    position = F.row_number().over(chunk_window)
    return chunks.withColumns(
        {
            "position": position,
            "follows_rejection": F.lag(is_rejected()).over(chunk_window),
            "length": F.lit(1),
            "first_date": F.col("trans_date"),
            "first_amt": F.col("amt"),
            "opens_piece": is_chunked & (position == 1),
            "closes_piece": is_chunked & F.lead("piece").over(chunk_window).isNull(),
        }
    )


def _merge_chains(
    chains: DataFrame, window: WindowSpec, is_adjacent: Column
) -> DataFrame:
    """Merge each chain into the previous one if it continues it.

    A chain is represented by its last debit's row, plus its ``length`` and first-debit columns.
    ``is_adjacent`` is true when no debit lies between it and the previous chain in the window.
    """
    is_decreasing = F.col("first_amt") < F.lag("amt").over(window)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = chains.withColumns(
        {
            "continues": is_true(
                is_adjacent & F.lag(is_rejected()).over(window) & is_decreasing
            ),
            "debits_so_far": F.sum("length").over(running_window),
        }
    )
    chain_start = F.struct(
        "first_date",
        "first_amt",
        "opens_piece",
        (F.col("debits_so_far") - F.col("length")).alias("debits_before"),
    )
    new_chain_start = F.when(~F.col("continues"), chain_start)
    forward_filled = linked.withColumns(
        {
            "beginning": F.last(new_chain_start, ignorenulls=True).over(running_window),
            "is_continued": F.lead("continues", default=False).over(window),
        }
    )
    start_columns = {
        n: F.col("beginning")[n] for n in ("first_date", "first_amt", "opens_piece")
    }
    length = F.col("debits_so_far") - F.col("beginning.debits_before")
    return (
        forward_filled.where(~F.col("is_continued"))
        .withColumns({"length": length, **start_columns})
        .select(*chains.columns)
    )
