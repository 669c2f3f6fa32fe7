"""Byte-level and word-level views of texts, with a common interface for finding repeats."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from debitwatch.llm.arrays import (
    CASE_PRESERVING_TABLE,
    TokenizedTexts,
    as_bytes,
    eight_byte_view,
    flatten_bytes,
)
from debitwatch.llm.suffix_array import find_repeated_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ByteSymbols:
    """Concatenated texts with one symbol per byte.

    Attributes:
        data: the concatenated bytes.
        bounds: the index of each text's first symbol, followed by the total symbol count.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = flatten_bytes(texts)

    def hashes(self, chunk: slice, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` symbols within a chunk."""
        data = self.data[chunk]
        window_size = min(length, 8)
        hashes = _mix_hashes(
            eight_byte_view(data)[: len(data) - window_size + 1] >> 64 - 8 * window_size
        )
        return _extend_hashes(hashes, window_size, length)

    def repeated(self, mask: np.ndarray, length: int, bucket_size: int) -> np.ndarray:
        """Flag duplicate ``length``-symbol windows among the start positions selected by ``mask``."""
        return find_repeated_starts(self.data, mask, length, bucket_size)

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert symbol ranges, each within one text, to start and end offsets in ``data``."""
        return starts, ends


class WordSymbols:
    """Like ``ByteSymbols``, with one symbol per word. Differences in ASCII whitespace are ignored."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self._text_starts = flatten_bytes(texts)
        self._words = TokenizedTexts(texts, CASE_PRESERVING_TABLE)
        self._distinct, self._numbers = self._words.dictionary()
        self.bounds = self._words.first

    def hashes(self, chunk: slice, length: int) -> np.ndarray:
        return _extend_hashes(self._word_hashes[self._numbers[chunk]], 1, length)

    def repeated(self, mask: np.ndarray, length: int, bucket_size: int) -> np.ndarray:
        # Encode each word as its fixed-width dictionary id and only search word-aligned suffixes.
        width = (len(self._distinct).bit_length() + 7) // 8
        encoded = (
            self._numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].ravel()
        )
        byte_mask = np.zeros(len(encoded), bool)
        byte_mask[::width] = mask
        return find_repeated_starts(encoded, byte_mask, length * width, bucket_size)[
            ::width
        ]

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        return tuple(
            self._words.source_range(text_indices, starts, ends - 1)
            + self._text_starts[text_indices]
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, as_bytes(self._distinct)), np.uint64)


Symbols = ByteSymbols | WordSymbols


def _extend_hashes(hashes: np.ndarray, window_size: int, length: int) -> np.ndarray:
    """Extend hashes from ``window_size`` to ``length`` symbols by repeatedly combining pairs."""
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = _mix_hashes(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        window_size += step
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values ^= values >> 29
    values *= _HASH_MULTIPLIER
    return values
