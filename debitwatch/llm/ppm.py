"""Prediction by partial matching (PPM): a text's code length under a pretrained byte-level model.

Each byte is encoded in the longest context in which it was observed. Each longer context adds an
escape cost, and the bytes observed there are excluded from shorter contexts (Cleary and Witten,
1984).

The context trie is indexed from the most recent byte backwards. Its top two levels have a fixed
size and are sent to every task; the independent subtrees below them form the model's shards.
The trie is not pruned. An n-gram is a context followed by one byte, packed as a big-endian integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from debitwatch.llm.arrays import (
    TokenizedTexts,
    eight_byte_view,
    find,
    find_run_starts,
    sum_by_key,
)
from debitwatch.llm.batches import Columns, iter_chunks, flat_map_chunks
from debitwatch.llm.blocks import BLOCK_BYTES
from debitwatch.llm.frames import whole_text
from debitwatch.llm.scoring import Lookup, ShardedModel
from debitwatch.llm.shards import KEYS_PER_SHARD, ShardedCounts

# Sentinel bytes that never occur in UTF-8: the end-of-text symbol and the initial context padding.
END, START = 0xFE, 0xFF
ALPHABET_SIZE = END + 1

_NGRAMS_PER_STEP = 2**20


@dataclass(frozen=True)
class EscapeMethod:
    """Parameters for estimating escape probabilities.

    Each distinct symbol observed in a context adds ``discount + bonus`` to the escape weight and
    has its own count reduced by ``discount``.
    """

    discount: float
    bonus: float


METHOD_C = EscapeMethod(discount=0.0, bonus=1.0)
METHOD_D = EscapeMethod(discount=0.5, bonus=0.0)


def train_ppm(
    documents: DataFrame,
    text_column: str = "text",
    order: int = 4,
    escape: EscapeMethod = METHOD_D,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> ShardedModel:
    """Train a PPM model for ``score_documents`` on all contexts of up to ``order`` bytes.

    Each text is normalised to its words with A-Z lower-cased, each followed by one space, and then
    ``END``. A null or empty text consists of ``END`` alone. Rows are not deduplicated.

    The model outputs ``ppm_score``, the text's log10 probability, and ``bits_per_byte``, its code
    length per symbol. Empty training data gives a uniform distribution over symbols.
    """
    if not 2 <= order <= 7:
        raise ValueError("the order must be from 2 to 7")

    def count_chunk_ngrams(texts: pa.Array) -> Columns:
        ngrams, counts = _count_ngrams(texts, order)
        return ngrams.view(np.int64), counts

    partial_counts = flat_map_chunks(
        documents.select(whole_text(text_column)),
        count_chunk_ngrams,
        "key long, count long",
        BLOCK_BYTES,
    )
    counts = ShardedCounts.of(
        partial_counts, shift=8, bits=16, keys_per_shard=keys_per_shard
    )
    pair_counts = _count_byte_pairs(counts)
    return ShardedModel(
        counts,
        keys=lambda texts: _count_ngrams(texts, order)[0],
        open_shard=lambda *shard_counts: ContextTrie(
            shard_counts, pair_counts, order, escape
        ).log10_probability,
        score=partial(_score, order=order),
        results="ppm_score double, bits_per_byte double",
    )


class _TrieLevel:
    """Trie nodes at a single depth. Each count array ends with a zero sentinel for unseen keys."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        parent: _TrieLevel | None,
    ) -> None:
        self.mask = 256 ** (depth + 1) - 1
        self.grams, counts = sum_by_key(ngrams & self.mask, counts.astype(np.float64))
        starts = find_run_starts(self.grams >> 8)
        self.contexts = self.grams[starts] >> 8
        self.counts = np.append(counts, 0)
        self.totals = np.append(np.add.reduceat(counts, starts), 0)
        self.symbols = np.append(np.diff(starts, append=len(counts)), 0)
        # After an escape from a node, its symbols' counts are excluded from the parent's total.
        parent_counts = parent.count(self.grams) if parent else counts
        self.excluded = np.append(np.add.reduceat(parent_counts, starts), 0)

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return self.counts[find(self.grams, ngrams & self.mask)]

    def node(self, ngrams: np.ndarray) -> np.ndarray:
        return find(self.contexts, (ngrams & self.mask) >> 8)


class ContextTrie:
    """One shard's complete subtrees, under top levels built from the global ``pair_counts``."""

    def __init__(
        self,
        shard_counts: tuple[np.ndarray, np.ndarray],
        pair_counts: tuple[np.ndarray, np.ndarray],
        order: int,
        escape: EscapeMethod,
    ) -> None:
        self._escape = escape
        self._levels = [_TrieLevel(*pair_counts, 0, None)]
        for depth in range(1, order + 1):
            self._levels.append(
                _TrieLevel(
                    *(pair_counts if depth == 1 else shard_counts),
                    depth,
                    self._levels[-1],
                )
            )

    def log10_probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last byte given its context."""
        discount = self._escape.discount
        bonus = self._escape.bonus
        result = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count = excluded_symbols = np.zeros(len(ngrams))
        for level in reversed(self._levels):
            node = level.node(ngrams[pending])
            count = level.count(ngrams[pending])
            n_symbols = level.symbols[node] - excluded_symbols
            total_weight = level.totals[node] - excluded_count + bonus * n_symbols
            weight = np.where(
                count > 0, count - discount, (discount + bonus) * n_symbols
            )
            # A context with no symbols left after exclusion escapes with probability 1.
            has_symbols = n_symbols > 0
            result[pending[has_symbols]] += np.log10(
                weight[has_symbols] / total_weight[has_symbols]
            )
            pending = pending[count == 0]
            node = node[count == 0]
            excluded_count = level.excluded[node]
            excluded_symbols = level.symbols[node]
        result[pending] -= np.log10(ALPHABET_SIZE - excluded_symbols)
        return result


def _iter_ngrams(texts: pa.Array, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each symbol of the texts, in order, in bounded-size batches."""
    prefix = bytes([START] * order)
    suffix = bytes([END])
    for chunk in iter_chunks(texts):
        padded = b"".join(
            prefix + text + suffix for text in TokenizedTexts(chunk).normalised_texts()
        )
        windows = eight_byte_view(np.frombuffer(padded, np.uint8))[:-order]
        for offset in range(0, len(windows), _NGRAMS_PER_STEP):
            ngrams = windows[offset : offset + _NGRAMS_PER_STEP] >> 8 * (7 - order)
            yield ngrams[ngrams.astype(np.uint8) != START]


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = [
        np.unique(ngrams, return_counts=True) for ngrams in _iter_ngrams(texts, order)
    ]
    return sum_by_key(*map(np.concatenate, zip(*partial_counts)))


def _count_byte_pairs(counts: ShardedCounts) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate byte bigram counts across all shards (at most 65,536 entries)."""

    def count_shard_pairs(ngrams: np.ndarray, ngram_counts: np.ndarray) -> Columns:
        return sum_by_key(ngrams & 0xFFFF, ngram_counts)

    pair_counts = (
        counts.scan(count_shard_pairs, "pair long, count long")
        .groupBy("pair")
        .sum("count")
    )
    return tuple(
        column.to_numpy().astype(np.uint64) for column in pair_counts.toArrow().columns
    )


def _score(texts: pa.Array, log10_probability: Lookup, order: int) -> Columns:
    scores = np.zeros(len(texts))
    symbol_counts = np.zeros(len(texts))
    n_completed = 0
    for ngrams in _iter_ngrams(texts, order):
        ends = np.flatnonzero(ngrams.astype(np.uint8) == END) + 1
        sizes = np.diff(ends, prepend=0, append=len(ngrams))[: len(texts) - n_completed]
        text_indices = n_completed + np.arange(len(sizes))
        # Accumulate sequentially so identical texts score the same regardless of batch boundaries.
        np.add.at(scores, np.repeat(text_indices, sizes), log10_probability(ngrams))
        symbol_counts[text_indices] += sizes
        n_completed += len(ends)
    return [scores, -scores * np.log2(10) / symbol_counts]
