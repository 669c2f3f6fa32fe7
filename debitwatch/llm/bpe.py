"""Byte pair encoding (BPE) and decoding, with merges applied in vectorised NumPy rounds.

The symbols of a batch's distinct words are stored in one flat array. Each round merges the
lowest-ranked pair in every word; ranks are looked up by binary search over the sorted pair keys.
Vocabularies are loaded from a ``tokenizer.json`` file.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.arrays import (
    CASE_PRESERVING_TABLE,
    TokenizedTexts,
    as_objects,
    find,
    sizes_to_offsets,
    sizes_to_parent_indices,
    find_run_starts,
)
from debitwatch.llm.batches import Columns, apply_chunked_udf
from debitwatch.llm.frames import whole_text, with_struct_fields
from debitwatch.llm.word_splitting import SPECIAL_TOKEN_MARKER, PreTokenizer

MAX_TOKENIZER_BYTES = 64 * 2**20
_BATCH_BYTES = 4 * 2**20
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and, if ``with_decoded`` is set, the round-tripped ``decoded`` text.

    No special tokens are inserted, and no truncation or padding is applied. Special tokens that
    appear literally in a text are mapped to their ids. Null and empty texts produce no tokens.
    The tokenizer file only needs to be readable on the driver.
    """

    def encode(codec: BytePairCodec, texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if with_decoded else [ids]

    schema = "token_ids array<int>" + ", decoded string" * with_decoded
    return _apply_codec(documents, tokenizer_file, whole_text(text_col), encode, schema)


def decode_documents(
    df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null list decodes to an empty string.
    """

    def decode(codec: BytePairCodec, id_lists: pa.Array) -> Columns:
        return [codec.decode(id_lists)]

    non_null_ids = F.array_compact(
        F.coalesce(F.col(ids_col).cast("array<long>"), F.array())
    )
    return _apply_codec(df, tokenizer_file, non_null_ids, decode, "decoded string")


def _apply_codec(
    df: DataFrame,
    tokenizer_file: str,
    input_col: Column,
    func: Callable[[BytePairCodec, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    codec = df.sparkSession.sparkContext.broadcast(
        BytePairCodec.from_file(tokenizer_file)
    )
    result_col = apply_chunked_udf(
        input_col, lambda chunk: func(codec.value, chunk), schema, _BATCH_BYTES
    )
    return with_struct_fields(df, result_col)


class MergeTable:
    """BPE merge rules in rank order, mapping each ``left``, ``right`` pair to a ``merged`` id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        pair_keys = left << 32 | right
        self._none = len(merged)
        order = np.argsort(pair_keys)
        self._keys = pair_keys[order]
        self._merged = merged
        self._ranks = np.append(order, self._none).astype(np.int32)
        first_use_rank = np.full(
            np.max([left, right, merged], initial=0) + 1, self._none
        )
        for operand_ids in (left, right):
            np.minimum.at(first_use_rank, operand_ids, np.arange(self._none))
        # These merges can create a lower-ranked pair that takes priority over their next match.
        self._one_at_a_time = first_use_rank[merged] < np.arange(self._none)

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies. ``word_ids`` holds each symbol's word index, ascending."""
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            word_starts = find_run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            is_active = min_ranks != self._none
            finished.append((symbols[~is_active], word_ids[~is_active]))
            pos = self._without_conflicts(
                np.flatnonzero((ranks == min_ranks) & is_active), ranks, word_ids
            )
            symbols[pos], ranks[pos], is_active[pos + 1] = (
                self._merged[ranks[pos]],
                -1,
                False,
            )
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            merged_pos = np.flatnonzero(ranks < 0)
            stale_pos = np.concatenate([merged_pos, merged_pos[merged_pos > 0] - 1])
            ranks[stale_pos] = self._pair_ranks(symbols, word_ids, stale_pos)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        ranks = np.full(len(pos), self._none, np.int32)
        has_next = (word_ids.take(pos + 1, mode="clip") == word_ids[pos]) & (
            pos + 1 < len(word_ids)
        )
        pos = pos[has_next]
        ranks[has_next] = self._ranks[
            find(self._keys, symbols[pos] << 32 | symbols[pos + 1])
        ]
        return ranks

    def _without_conflicts(
        self, pos: np.ndarray, ranks: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Select the positions that can be merged in the same round.

        For overlapping pairs, as in "aaaa", keep every other pair from the left. For merges that
        must be applied one at a time, keep only the first position in each word.
        """
        run_starts = find_run_starts(pos - np.arange(len(pos)))
        can_merge = (
            pos - np.repeat(pos[run_starts], np.diff(run_starts, append=len(pos)))
        ) % 2 == 0
        can_merge &= ~self._one_at_a_time[ranks[pos]]
        can_merge[find_run_starts(word_ids[pos])] = True
        return pos[can_merge]


class BytePairCodec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            for token in added_tokens
            if token[name]
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"only plain BPE is supported, not {model['type']} with {unsupported}"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._merges = MergeTable(*np.array(merges, np.int64).reshape(-1, 3).T)
        self._inner = _build_char_id_table(vocab, "")
        self._final = _build_char_id_table(vocab, suffix)
        special_vocab = {token["content"]: token["id"] for token in added_tokens}
        self._special_words = pa.array(
            [SPECIAL_TOKEN_MARKER + token for token in special_vocab], pa.string()
        )
        self._special_ids = pa.array(
            [[i] for i in special_vocab.values()], pa.list_(pa.int32())
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_vocab).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)], pa.string()
        )
        self._text_steps = config | {"model": None}

    @classmethod
    def from_file(cls, tokenizer_file: str) -> BytePairCodec:
        """Load a ``tokenizer.json`` file, raising ``ValueError`` if it is too large to broadcast."""
        path = Path(tokenizer_file)
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        return cls(json.loads(path.read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if not self._splitter.ignores_white_space:
            return self._encode_each(texts)
        tokenized = TokenizedTexts(texts, CASE_PRESERVING_TABLE)
        distinct_words, indices = tokenized.dictionary()
        return _concat_lists(
            self._encode_each(distinct_words), indices, tokenized.first
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().to_numpy()
        unk_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where(flat_ids < 0, unk_id, np.minimum(flat_ids, unk_id))
        )
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(np.array(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if (decoder := self._splitter.decoder) is not None:
            return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())
        return pc.binary_join(token_lists, " ")

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(self._text_steps)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize into special tokens and words, then encode each distinct word once."""
        pretokens = self._splitter.split(texts)
        words = pa.concat_arrays(
            [self._special_words, pretokens.flatten()]
        ).dictionary_encode()
        num_special = len(self._special_words)
        ids = pa.concat_arrays(
            [self._special_ids, self._merge(words.dictionary[num_special:])]
        )
        return _concat_lists(
            ids, words.indices[num_special:].to_numpy(), pretokens.offsets.to_numpy()
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(as_objects(words)).encode("utf-32-le"), "<u4"
        )
        last_char_pos = sizes_to_offsets(lengths)[1:][lengths > 0] - 1
        symbols = self._inner.take(code_points, mode="clip")
        symbols[last_char_pos] = self._final.take(
            code_points[last_char_pos], mode="clip"
        )
        in_vocab = symbols >= 0
        ids, word_ids = self._merges.apply(
            symbols[in_vocab],
            sizes_to_parent_indices(lengths).astype(np.int32)[in_vocab],
        )
        offsets = sizes_to_offsets(np.bincount(word_ids, minlength=len(words)))
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))


def _build_char_id_table(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup table from code point to the token id of that character plus ``suffix``.

    Missing characters map to -1. The last entry is a -1 sentinel for out-of-range code points.
    """
    char_ids = {
        ord(token[0]): i for token, i in vocab.items() if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, -1)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate each group delimited by ``bounds``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(bounds), gathered.values)
