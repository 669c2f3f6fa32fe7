"""Shared vectorised helpers for texts, words and keys stored in flat arrays."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = string.whitespace.encode()
_SPACE = ord(" ")


def build_translation_table(
    separators: bytes = WHITESPACE, lower_case: bool = True
) -> bytes:
    """Build a byte translation table mapping ``separators`` to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


LOWER_CASE_TABLE = build_translation_table()
CASE_PRESERVING_TABLE = build_translation_table(lower_case=False)


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Attributes:
        data: all words, each followed by one space.
        offsets: the start offset of each word in ``data``, followed by the length of ``data``.
        first: the index of each text's first word, followed by the total word count.
        counts: the word count of each text.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = LOWER_CASE_TABLE
    ) -> None:
        buffer = b" ".join([*as_bytes(texts), b""]).translate(translation_table)
        buffer = np.frombuffer(buffer, np.uint8)
        word_mask = buffer != _SPACE
        word_bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._starts = word_bounds[0::2]
        self._ends = word_bounds[1::2]
        self._text_starts = sizes_to_offsets(byte_lengths(texts) + 1)
        word_mask[self._ends] = True
        self.data = buffer[word_mask].tobytes()
        self.offsets = sizes_to_offsets(self._ends - self._starts + 1)
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return sizes_to_parent_indices(self.counts)

    def normalised_texts(self) -> list[bytes]:
        """Return each text's slice of ``data``."""
        bounds = self.offsets[self.first].tolist()
        return [self.data[start:end] for start, end in zip(bounds, bounds[1:])]

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        padded_words = pa.Array.from_buffers(
            pa.large_string(), len(self.offsets) - 1, buffers
        )
        encoded = padded_words.dictionary_encode()
        return pc.ascii_rtrim(encoded.dictionary, " "), encoded.indices.to_numpy()

    def source_range(
        self, text_idx: int, first_word: np.ndarray, last_word: np.ndarray
    ) -> np.ndarray:
        """Return the start and end byte offsets of word spans in the original text, as two rows."""
        return (
            np.stack([self._starts[first_word], self._ends[last_word]])
            - self._text_starts[text_idx]
        )


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to Python objects, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text as UTF-8 bytes."""
    return as_objects(texts.cast(pa.large_binary()))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    return np.frombuffer(b"".join(as_bytes(texts)), np.uint8), sizes_to_offsets(
        byte_lengths(texts)
    )


def eight_byte_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return a sliding view of the big-endian uint64 at each offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all key arrays are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``counts`` for each key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return each query key's index by binary search, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, query_keys)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != query_keys] = len(sorted_keys)
    return indices


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. A larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end
