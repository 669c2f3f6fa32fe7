"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in Small Space", 2007).

Only a sample of the suffixes is fully ranked: those whose position, modulo the period, is in the
cover. For any two positions, some shift smaller than the period moves both into the sample. Two
suffixes that share a prefix of one period can therefore be ordered by one comparison of sample
ranks, however long their common prefix is, and each bucket of suffixes can be sorted independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from debitwatch.llm.arrays import iter_bounded_slices, eight_byte_view

PERIOD = 32
# Every residue modulo the period is the difference of two of these.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_IN_COVER = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IN_COVER) - 1
_COVERED_AFTER = _IN_COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_COMMON_SHIFT = (_COVERED_AFTER[:, None] & _COVERED_AFTER[None]).argmax(axis=2)


class _SuffixGroups:
    """Partially sorted suffixes: groups are ordered, but suffixes within a group are still tied."""

    def __init__(self, suffixes: np.ndarray) -> None:
        self.suffixes = suffixes
        self.tied = np.arange(len(suffixes))
        self._opens_group = self.tied == 0

    def tied_suffixes(self) -> np.ndarray:
        return self.suffixes[self.tied]

    def free_bits(self) -> int:
        """Return the number of bits left for a sort key after packing the group id."""
        return 64 - len(self.tied).bit_length()

    def middles(self) -> np.ndarray:
        """Return the pivot for each tied suffix: the middle element of its group."""
        starts = np.flatnonzero(self._opens_group)
        sizes = np.diff(starts, append=len(self.tied))
        return np.repeat(self.suffixes[self.tied[starts + sizes // 2]], sizes)

    def refine(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each group by key. Return the affected indices and a mask of group starts."""
        indices = self.tied
        group_ids = np.cumsum(self._opens_group, dtype=np.uint64)
        keys = group_ids << self.free_bits() | keys.astype(np.uint64, copy=False)
        order = np.argsort(keys)
        keys = keys[order]
        self.suffixes[indices] = self.suffixes[indices[order]]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        self.tied, self._opens_group = indices[still_tied], is_boundary[:-1][still_tied]
        return indices, is_boundary[:-1]


class SuffixSorter:
    """Sorts the suffixes of a byte string, keeping only the string and sample ranks in memory."""

    def __init__(self, data: np.ndarray) -> None:
        self._data = data
        self._eight_bytes = eight_byte_view(data, padding=PERIOD)
        self._ranks = self._rank_sample()

    def buckets(self, mask: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of the positions selected by ``mask``, one bucket at a time.

        Each bucket covers a range of two-byte prefixes and holds about ``bucket_size`` suffixes.
        """
        prefixes = self._data.astype(np.uint16) << 8
        prefixes[:-1] |= self._data[1:]
        for bucket in iter_bounded_slices(np.bincount(prefixes[mask]), bucket_size):
            in_bucket = (
                mask & (prefixes >= bucket.start) & (prefixes <= bucket.stop - 1)
            )
            groups = self._sort_one_period(np.flatnonzero(in_bucket))
            while len(groups.tied):
                groups.refine(
                    1 + self._compare(groups.tied_suffixes(), groups.middles())
                )
            yield groups.suffixes

    def _sort_one_period(self, suffixes: np.ndarray) -> _SuffixGroups:
        groups, depth = _SuffixGroups(suffixes), 0
        while depth < PERIOD and len(groups.tied):
            width = groups.free_bits() // 8
            groups.refine(
                self._eight_bytes[groups.tied_suffixes() + depth] >> 64 - 8 * width
            )
            depth += width
        return groups

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first period, returning -1, 0 or 1 for each."""
        shift = _COMMON_SHIFT[left & PERIOD - 1, right & PERIOD - 1]
        return np.sign(
            self._ranks[_to_sample_index(left + shift)]
            - self._ranks[_to_sample_index(right + shift)]
        )

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample by prefix doubling. Steps are whole periods, so they stay in the sample."""
        size = len(self._data)
        sample = np.add.outer(
            np.arange(0, size + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        # Positions past the end rank lowest, in reverse order, so shorter suffixes sort first.
        ranks = np.arange(len(sample), dtype=np.int32)[::-1].copy()
        num_padding = np.count_nonzero(sample >= size)
        groups = self._sort_one_period(sample[sample < size])
        indices = np.arange(len(sample) - num_padding)
        is_group_start = np.ones(len(sample) - num_padding, bool)
        tied, is_tied_group_start = groups.refine(np.zeros(len(groups.tied), np.uint64))
        is_group_start[tied], step = is_tied_group_start, PERIOD
        while True:
            group_starts = np.maximum.accumulate(np.where(is_group_start, indices, 0))
            ranks[_to_sample_index(groups.suffixes[indices])] = (
                num_padding + group_starts
            )
            if not len(groups.tied):
                return ranks
            indices, is_group_start = groups.refine(
                ranks[_to_sample_index(groups.tied_suffixes() + step)]
            )
            step *= 2


def _to_sample_index(positions: np.ndarray) -> np.ndarray:
    """Convert sampled positions to their indices within the sample."""
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & PERIOD - 1]
    )


def find_repeated_starts(
    data: np.ndarray, mask: np.ndarray, length: int, bucket_size: int
) -> np.ndarray:
    """Flag positions selected by ``mask`` whose ``length``-byte window equals another selected one.

    Matching suffixes are adjacent in the suffix array, and share a bucket when ``length >= 2``.
    """
    is_repeated = np.zeros(len(data), bool)
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    for suffixes in SuffixSorter(data).buckets(mask, bucket_size):
        last_bytes = data[suffixes + length - 1]
        pairs = np.flatnonzero(last_bytes[:-1] == last_bytes[1:])
        pairs = pairs[windows[suffixes[pairs]] == windows[suffixes[pairs + 1]]]
        is_repeated[suffixes[pairs]] = is_repeated[suffixes[pairs + 1]] = True
    return is_repeated
