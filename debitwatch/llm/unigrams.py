"""A smoothed unigram language model, used as the baseline for evaluating context models."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from debitwatch.llm.arrays import TokenizedTexts, as_bytes, find, sum_by_key
from debitwatch.llm.batches import Columns, flat_map_chunks
from debitwatch.llm.blocks import BLOCK_BYTES
from debitwatch.llm.frames import whole_text
from debitwatch.llm.scoring import Lookup, ShardedModel
from debitwatch.llm.shards import KEYS_PER_SHARD, ShardedCounts

# Words are never empty, so this sentinel cannot collide with one.
_END_OF_TEXT = b""


def train_unigrams(
    documents: DataFrame,
    text_column: str = "text",
    smoothing: float = 0.5,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> ShardedModel:
    """Train a unigram model on the documents' token counts, for use with ``score_documents``.

    Texts are tokenized on ASCII whitespace, with A-Z lower-cased. Every text, even if null or
    empty, gets an end-of-text token. Tokens are keyed by a 64-bit hash. Rows are not deduplicated.

    The model outputs ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``, the
    log10 probability with additive ``smoothing`` and a single out-of-vocabulary class.
    With no training rows, every token is out of vocabulary and the score is 0.
    """

    def count_chunk_tokens(texts: pa.Array) -> Columns:
        keys, counts = _count_tokens(texts)
        return keys.view(np.int64), counts

    counts_df = flat_map_chunks(
        documents.select(whole_text(text_column)),
        count_chunk_tokens,
        "key long, count long",
        BLOCK_BYTES,
    )
    counts = ShardedCounts.of(
        counts_df, shift=32, bits=32, keys_per_shard=keys_per_shard
    )
    mass = counts.total + smoothing * (counts.distinct + 1)
    return ShardedModel(
        counts,
        keys=lambda texts: _count_tokens(texts)[0],
        open_shard=_build_count_lookup,
        score=partial(_score, smoothing=smoothing, mass=mass),
        results="n_tokens long, n_known long, unigram_score double",
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes, plus the vocabulary index and text index of each token."""
    words = TokenizedTexts(texts)
    distinct_words, indices = words.dictionary()
    vocab = [*as_bytes(distinct_words), _END_OF_TEXT]
    return (
        np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab)),
        np.concatenate([indices, np.full(len(texts), len(distinct_words))]),
        np.concatenate([words.owners(), np.arange(len(texts))]),
    )


def _count_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, indices, _ = _tokens(texts)
    return sum_by_key(hashes, np.bincount(indices))


def _build_count_lookup(keys: np.ndarray, counts: np.ndarray) -> Lookup:
    counts_or_zero = np.append(counts, 0)
    return lambda query_keys: counts_or_zero[find(keys, query_keys)]


def _score(texts: pa.Array, count_of: Lookup, smoothing: float, mass: float) -> Columns:
    hashes, indices, text_indices = _tokens(texts)
    counts = count_of(hashes)
    return [
        np.bincount(text_indices),
        np.bincount(text_indices[(counts > 0)[indices]], minlength=len(texts)),
        np.bincount(text_indices, np.log10((counts + smoothing) / mass)[indices]),
    ]
