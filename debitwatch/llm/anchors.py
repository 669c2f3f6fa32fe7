"""Minimizer-based text segmentation: identical windows always get the same segment anchor.

A window's anchor is the minimum hash among its substrings of a fixed, shorter length (a minimizer:
Schleimer et al., "Winnowing", 2003). It depends only on the window's symbols, and adjacent windows
usually share it. A segment is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_128_digest

from debitwatch.llm.arrays import find_run_starts
from debitwatch.llm.batches import Columns
from debitwatch.llm.symbols import Symbols

SEGMENT_SCHEMA = "start long, length int, anchor long, occurrences int, digest binary"

_WINDOWS_PER_STEP = 2**15
_MAX_MERGED_WINDOWS = 4096
_POSITION_MASK = np.uint64(2**32 - 1)


def split_into_segments(
    symbols: Symbols, window: int, anchor_length: int
) -> Iterator[Columns]:
    """Yield batches of segments that cover each window of each text exactly once.

    ``start`` and ``length`` give a byte range in the concatenated texts. ``occurrences`` is the
    number of anchor positions selected by the segment's windows; two identical windows always
    count as two occurrences.
    """
    data, bounds = symbols.data, symbols.bounds
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits = np.union1d(bounds, start_limits)
    for low in range(0, bounds[-1] - window + 1, _WINDOWS_PER_STEP):
        hashes = symbols.hashes(
            slice(low, low + _WINDOWS_PER_STEP + window - 1), anchor_length
        )
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, window - anchor_length + 1)
        high = low + len(minimizers)
        batch_splits = splits[slice(*np.searchsorted(splits, [low, high]))]
        starts = np.sort(
            np.concatenate([low + find_run_starts(minimizers), batch_splits])
        )
        ends = np.append(starts[1:], high)
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        is_valid = (starts < ends) & (starts < start_limits[text_idx])
        starts, ends, text_idx = starts[is_valid], ends[is_valid], text_idx[is_valid]
        anchors = hashes[minimizers[starts - low] & _POSITION_MASK]
        # Merge adjacent runs with the same anchor so that periodic text produces few segments.
        first_idx = find_run_starts(
            anchors, text_idx, (starts - bounds[text_idx]) // _MAX_MERGED_WINDOWS
        )
        occurrences = np.diff(first_idx, append=len(starts))
        ends = ends[first_idx + occurrences - 1] + window - 1
        starts, ends = symbols.byte_ranges(starts[first_idx], ends)
        digests = [
            xxh3_128_digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        yield starts, ends - starts, anchors[first_idx].view(
            np.int64
        ), occurrences, digests


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
