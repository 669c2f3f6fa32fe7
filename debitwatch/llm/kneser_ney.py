"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998) on sharded counts.

Each n-gram is packed into one integer, 16 bits per word. N-grams are sharded by their
second-to-last word, which is the last word of the context at every order. A single join with the
count shards therefore provides every interpolation term except the unigram probability. The
unigram table is bounded by the vocabulary size and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from debitwatch.llm.arrays import (
    TokenizedTexts,
    find,
    sizes_to_parent_indices,
    find_run_starts,
)
from debitwatch.llm.batches import Columns, flat_map_chunks
from debitwatch.llm.frames import row_key, whole_text
from debitwatch.llm.shards import (
    KEYS_PER_SHARD,
    PACKED_TYPE,
    ShardedCounts,
    pack_arrays,
    unpack,
)
from debitwatch.storage import materialize_with_count

UNKNOWN, END, START, FIRST_WORD = range(4)
WORD_BITS = 16
MAX_WORD_BYTES = 64
# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Sum log probabilities as fixed-point integers so results do not depend on summation order.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class Vocabulary:
    """Encodes texts as n-grams, splitting on ASCII whitespace and lower-casing A-Z."""

    words: pa.Array
    order: int

    def __len__(self) -> int:
        return FIRST_WORD + len(self.words)

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each word or ``END`` token, and the index of its text."""
        words = TokenizedTexts(texts)
        context_size = self.order - 1
        distinct_words, indices = words.dictionary()
        vocabulary_indices = pc.index_in(
            distinct_words, self.words.cast(distinct_words.type)
        )
        word_ids = pc.add(vocabulary_indices, FIRST_WORD).fill_null(UNKNOWN).to_numpy()
        tokens = np.full(len(indices) + self.order * len(texts), START, np.uint64)
        tokens[np.arange(len(indices)) + words.owners() * self.order + context_size] = (
            word_ids[indices]
        )
        tokens[words.first[1:] + np.arange(len(texts)) * self.order + context_size] = (
            END
        )
        ngrams = tokens[context_size:].copy()
        for lag in range(1, self.order):
            ngrams |= tokens[context_size - lag : -lag] << WORD_BITS * lag
        return ngrams[tokens[context_size:] != START], sizes_to_parent_indices(
            words.counts + 1
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney language model.

    Attributes:
        counts: Highest-order n-gram counts, from which each shard derives the lower orders.
        discounts: Discounts for counts of 0, 1, 2 and 3+, for each order from 2 up.
        unigrams: Interpolated continuation probability of each token id.
        rare_words: Number of words that share the probability mass of ``UNKNOWN``.
    """

    vocabulary: Vocabulary
    counts: ShardedCounts
    discounts: np.ndarray
    unigrams: np.ndarray
    rare_words: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        order: int = 3,
        vocabulary_size: int = 32_000,
        keys_per_shard: int = KEYS_PER_SHARD,
    ) -> KneserNeyModel:
        """Train on every n-gram in the documents. Empty input gives a uniform distribution.

        The vocabulary consists of the most frequent words that occur at least twice. All other
        words map to ``UNKNOWN``, so that the model learns the out-of-vocabulary rate.
        """
        if not (
            2 <= order <= 64 // WORD_BITS
            and vocabulary_size <= 2**WORD_BITS - FIRST_WORD
        ):
            raise ValueError("an n-gram must have 2 to 4 words of 16 bits")
        texts = documents.select(whole_text(text_column))
        words, n_distinct_words = _find_frequent_words(texts, vocabulary_size)
        vocabulary = Vocabulary(words, order)

        def count_chunk_ngrams(chunk: pa.Array) -> Columns:
            return np.unique(
                vocabulary.ngrams(chunk)[0].view(np.int64), return_counts=True
            )

        partial_counts = flat_map_chunks(
            texts, count_chunk_ngrams, "key long, count long"
        )
        counts = ShardedCounts.of(partial_counts, WORD_BITS, WORD_BITS, keys_per_shard)
        continuation_counts, *counts_of_counts = _collect_count_statistics(
            counts, order, max(len(vocabulary), 5)
        )
        return cls(
            vocabulary,
            counts,
            np.array([estimate_discounts(row[1:5]) for row in counts_of_counts]),
            _estimate_unigram_probabilities(continuation_counts[: len(vocabulary)]),
            n_distinct_words - len(words) + 1,
        )

    def log10_perplexities(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the per-token ``log10_perplexity`` for each distinct ``key`` (see ``row_key``).

        ``END`` counts as a token, so null and empty texts also have a perplexity. Each chunk of
        texts gets one response from each shard it queries, and the responses are summed into one
        row per text. Texts are identified by their index in the chunk; their row keys are included
        in only one of the chunk's requests.
        """
        vocabulary = self.vocabulary
        router = self.counts.router
        discounts = self.discounts
        unigrams = self.unigrams
        rare_words = self.rare_words

        def build_requests(
            texts: pa.Array, ids: pa.Array, text_hashes: pa.Array
        ) -> Columns:
            ngrams, text_indices = vocabulary.ngrams(texts)
            keys = np.array([ids.is_null(), ids.fill_null(0), text_hashes], np.int64)
            chunk_id = xxh64_intdigest(keys.tobytes()) >> 1
            indices_by_shard = router.deal(ngrams)
            payloads = []
            for request_index, indices in enumerate(indices_by_shard.values()):
                starts = find_run_starts(text_indices[indices])
                sizes = np.diff(starts, append=len(indices))
                request_keys = (
                    keys if request_index == chunk_id % len(indices_by_shard) else ()
                )
                payloads.append(
                    pack_arrays(
                        ngrams[indices],
                        sizes,
                        text_indices[indices[starts]],
                        *request_keys,
                    )
                )
            return (
                np.full(len(indices_by_shard), chunk_id),
                list(indices_by_shard),
                payloads,
            )

        def open_shard(
            shard_ngrams: np.ndarray, counts: np.ndarray
        ) -> Callable[..., Columns]:
            tables = zip(
                _compute_adjusted_counts(shard_ngrams, counts, vocabulary.order),
                discounts,
            )
            levels = [
                _NgramLevel(*table, discount, n)
                for n, (table, discount) in enumerate(tables, 2)
            ]

            def score_request(
                chunk_id: int, ngrams: np.ndarray, *text_metadata: np.ndarray
            ) -> Columns:
                sizes = text_metadata[0].view(np.int64)
                distinct_ngrams, indices = np.unique(ngrams, return_inverse=True)
                last_words = distinct_ngrams.astype(np.uint16)
                probabilities = unigrams[last_words]
                for level in levels:
                    probabilities = level.interpolate(distinct_ngrams, probabilities)
                probabilities[last_words == UNKNOWN] /= rare_words
                costs = np.rint(-np.log10(probabilities) * _FIXED_POINT_SCALE).astype(
                    np.int64
                )
                partial_costs = np.add.reduceat(
                    costs[indices], np.cumsum(sizes) - sizes
                )
                return [chunk_id], [pack_arrays(partial_costs, *text_metadata)]

            return score_request

        keyed_df = documents.select(
            whole_text(text_column).alias("text"),
            row_key(id_column, text_column).alias("key"),
        )
        requests = flat_map_chunks(
            keyed_df.select("text", "key.*"),
            build_requests,
            f"sender long, shard long, packed {PACKED_TYPE}",
        )
        responses = self.counts.join(
            requests, open_shard, f"sender long, packed {PACKED_TYPE}"
        )
        totals = responses.groupBy("sender").applyInArrow(
            _sum_shard_responses, "id long, text_hash long, cost long, n long"
        )
        return totals.groupBy(F.struct("id", "text_hash").alias("key")).agg(
            (
                F.sum(F.col("cost").cast("double")) / F.sum("n") / _FIXED_POINT_SCALE
            ).alias("log10_perplexity")
        )


def _sum_shard_responses(answers: pa.Table) -> pa.Table:
    """Sum a chunk's shard responses into a total cost and token count for each text."""
    responses = [
        [array.view(np.int64) for array in unpack(payload)]
        for payload in answers["packed"].to_pylist()
    ]
    id_is_null, ids, text_hashes = next(keys for _, _, _, *keys in responses if keys)
    total_costs, token_counts = np.zeros((2, len(ids)), np.int64)
    for partial_costs, sizes, text_indices, *_ in responses:
        total_costs[text_indices] += partial_costs
        token_counts[text_indices] += sizes
    ids = pa.array(ids, mask=id_is_null == 1)
    return pa.table(
        {"id": ids, "text_hash": text_hashes, "cost": total_costs, "n": token_counts}
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if counts_of_counts[:3].all():
        n = counts_of_counts.astype(np.float64)
        counts = np.arange(1, 4)
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


class _NgramLevel:
    """Discounted probabilities and per-context backoff weights for one n-gram order in a shard."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray, n: int
    ) -> None:
        starts = find_run_starts(ngrams >> WORD_BITS)
        totals = np.add.reduceat(counts, starts)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        probabilities = (counts - ngram_discounts) / np.repeat(
            totals, np.diff(starts, append=len(ngrams))
        )
        self._mask = 2 ** (WORD_BITS * n) - 1
        self._ngrams = ngrams
        self._contexts = ngrams[starts] >> WORD_BITS
        self._own = np.append(probabilities, 0.0)
        self._left_over = np.append(
            np.add.reduceat(ngram_discounts, starts) / totals, 1.0
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probabilities: np.ndarray
    ) -> np.ndarray:
        ngrams = ngrams & self._mask
        backoff_weights = self._left_over[find(self._contexts, ngrams >> WORD_BITS)]
        return (
            self._own[find(self._ngrams, ngrams)]
            + backoff_weights * lower_order_probabilities
        )


def _compute_adjusted_counts(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[tuple]:
    """Return the n-grams and their counts for each order from 2 up.

    Orders below the highest use continuation counts: the number of distinct preceding words.
    """
    tables = [(ngrams, counts.astype(np.int64))]
    for n in range(order - 1, 1, -1):
        tables.insert(
            0, np.unique(tables[0][0] & 2 ** (WORD_BITS * n) - 1, return_counts=True)
        )
    return tables


def _find_frequent_words(texts: DataFrame, limit: int) -> tuple[pa.Array, int]:
    """Return the vocabulary in descending frequency order and the total distinct word count."""

    def count_chunk_words(chunk: pa.Array) -> Columns:
        distinct_words, indices = TokenizedTexts(chunk).dictionary()
        return distinct_words, np.bincount(indices)

    grouped_by_word = flat_map_chunks(
        texts, count_chunk_words, "word string, n long"
    ).groupBy("word")
    word_counts, n_distinct_words = materialize_with_count(
        grouped_by_word.agg(F.sum("n").alias("n")), "words"
    )
    eligible_words = word_counts.where(
        (F.col("n") > 1) & (F.octet_length("word") <= MAX_WORD_BYTES)
    )
    top_words = eligible_words.orderBy(F.desc("n"), "word").take(limit)
    return pa.array([row.word for row in top_words], pa.string()), n_distinct_words


def _collect_count_statistics(
    counts: ShardedCounts, order: int, width: int
) -> np.ndarray:
    """Return each token id's continuation count (row 0), then each order's counts of counts."""

    def compute_shard_statistics(
        ngrams: np.ndarray, ngram_counts: np.ndarray
    ) -> Columns:
        tables = _compute_adjusted_counts(ngrams, ngram_counts, order)
        rows = [
            tables[0][0].astype(np.uint16),
            *(adjusted[adjusted <= 4] for _, adjusted in tables),
        ]
        histograms = np.concatenate([np.bincount(row, minlength=width) for row in rows])
        return np.flatnonzero(histograms), histograms[histograms > 0]

    flat_indices, totals = (
        counts.scan(compute_shard_statistics, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
        .columns
    )
    statistics = np.zeros(order * width, np.int64)
    statistics[flat_indices.to_numpy()] = totals.to_numpy()
    return statistics.reshape(order, width)


def _estimate_unigram_probabilities(continuation_counts: np.ndarray) -> np.ndarray:
    uniform = 1 / (len(continuation_counts) - 1)
    if not continuation_counts.any():
        return np.full(len(continuation_counts), uniform)
    discounts = estimate_discounts(np.bincount(continuation_counts, minlength=5)[1:5])
    word_discounts = discounts[np.minimum(continuation_counts, 3)]
    return (
        continuation_counts - word_discounts + word_discounts.sum() * uniform
    ) / continuation_counts.sum()
