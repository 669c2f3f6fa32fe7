"""Exact deduplication of long substrings across a corpus, using suffix sorting.

A global suffix array would shuffle many times the corpus size. Instead, suffixes are partitioned
by the anchor of their first window, which co-locates identical windows, and each shard is sorted
blockwise with a difference cover. Three lossless optimizations keep the shards small:

- A suffix with a unique anchor cannot be a duplicate, so its bytes are never shuffled.
- Identical segments are shuffled once with a count, so a million copies cost the same as two.
  Segments duplicated within a block are resolved locally, without a shard lookup.
- Segments with a skewed anchor that would overflow a shard, e.g. at the edges of a passage shared
  by many documents, are repartitioned by progressively longer anchors, up to the full window.

The same search at word level finds repeated passages that have many words but too few bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.anchors import SEGMENT_SCHEMA, split_into_segments
from debitwatch.llm.arrays import byte_lengths, flatten_bytes, sizes_to_offsets
from debitwatch.llm.batches import Columns
from debitwatch.llm.blocks import PackedBlocks
from debitwatch.llm.symbols import ByteSymbols, Symbols, WordSymbols
from debitwatch.operators.joins import skew_join
from debitwatch.session import default_setting
from debitwatch.storage import materialize

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start long, end long>>, kept binary"
_PASSAGES_SCHEMA = "n_passage_bytes long, passages array<struct<start long, end long>>"
_FETCHED_SCHEMA = "content binary, digest binary, copies long, anchor long"
_REPEATS_SCHEMA = "digest binary, low long, high long"
_NARROWING = 20
_ANCHOR_WORDS = 10
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Finds the bytes covered by any ``window``-byte substring that occurs more than once.

    Occurrences may be in the same text and may overlap, but never span two texts. Duplicates are
    detected on the original input, and every occurrence is removed, including the first. Segments
    are compared by 128-bit digest. Only ``window`` and ``passage_words`` affect the result.

    Attributes:
        anchor_length: the initial anchor length in bytes.
        shard_bytes: the average number of text bytes that a task sorts at a time.
        bucket_suffixes: the number of suffixes sorted together within a shard.
        block_bytes: the number of text bytes stored and fetched as one block.
        passage_words: if set, also report repeated passages of at least this many words.
    """

    window: int = 400
    anchor_length: int = 80
    shard_bytes: int = 2 * 2**20
    bucket_suffixes: int = 60_000
    block_bytes: int = 4 * 2**20
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window has at least two bytes")
        if self.passage_words is not None and self.passage_words < 2:
            raise ValueError("a passage has at least two words")

    def remove(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Remove duplicate substrings, replacing the text column with the result columns.

        ``removed`` lists the merged duplicate spans as end-exclusive UTF-8 byte ranges, covering
        ``n_removed`` of ``n_bytes``. ``kept`` holds the remainder as binary, since a span may end
        mid-character. Null, empty and short texts have nothing removed, long texts are not
        truncated, and duplicate rows count as duplicate text. Result columns overwrite existing
        columns of the same name.

        If ``passage_words`` is set, ``passages`` lists the spans covered by repeated word n-grams
        of that length in the same format, whether or not they were removed, and
        ``n_passage_bytes`` is their total size. Words must match exactly, but the whitespace
        between them may differ.
        """
        result_schema = (
            f"{_RESULT_SCHEMA}, {_PASSAGES_SCHEMA}"
            if self.passage_words
            else _RESULT_SCHEMA
        )
        blocks = PackedBlocks.of_documents(
            documents, text, result_schema, self.block_bytes
        )
        if not self.passage_words:
            return blocks.finish(
                self._repeated_strings(blocks), _remove_spans, result_schema
            )
        # Materialize one search before starting the next so their shuffle files never coexist.
        with default_setting(documents.sparkSession, _RELEASE_SHUFFLES, "true"):
            passages_df = materialize(self._repeated_passages(blocks), "passages")
            substrings_df = self._repeated_strings(blocks)
        spans_df = substrings_df.withColumn("passage", F.lit(False)).unionByName(
            passages_df.withColumn("passage", F.lit(True))
        )
        return blocks.finish(spans_df, _remove_spans_and_report, result_schema)

    def _repeated_strings(self, blocks: PackedBlocks) -> DataFrame:
        return self._repeated_ranges(
            blocks, ByteSymbols, self.window, self.anchor_length
        )

    def _repeated_passages(self, blocks: PackedBlocks) -> DataFrame:
        return self._repeated_ranges(
            blocks, WordSymbols, self.passage_words, _ANCHOR_WORDS
        )

    def _repeated_ranges(
        self, blocks: PackedBlocks, read: type[Symbols], window: int, anchor_length: int
    ) -> DataFrame:
        """Return repeated byte ranges as ``block``, ``low`` and ``high``.

        Ranges may overlap, but each lies within a single text.
        """
        anchor_length = min(anchor_length, window)
        segment_fn = partial(
            _deduplicate_segments, read=read, window=window, anchor_length=anchor_length
        )
        scanned_df = materialize(
            blocks.scan(segment_fn, f"{SEGMENT_SCHEMA}, copies long"), "segments"
        )
        local_spans_df = scanned_df.where(F.col("digest").isNull()).select(
            "block",
            F.col("start").alias("low"),
            (F.col("start") + F.col("length")).alias("high"),
        )
        segments_df = self._segments_of_shared_anchors(
            scanned_df.where(F.col("digest").isNotNull())
        )
        distinct_df = self._distinct_segments(
            segments_df, may_be_crowded=anchor_length < window
        )
        bytes_by_skew = dict(distinct_df.groupBy("crowded").sum("length").collect())
        shard_id = F.pmod(
            F.xxhash64("anchor"),
            F.lit(ceil(bytes_by_skew.get(False, 1) / self.shard_bytes)),
        )
        repeats_df = (
            blocks.visit(
                distinct_df.where(~F.col("crowded")), _fetch_segments, _FETCHED_SCHEMA
            )
            .withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(
                lambda rows: self._sort_shard(rows, read, window), _REPEATS_SCHEMA
            )
        )
        if True in bytes_by_skew:
            skewed_df = blocks.visit(
                distinct_df.where("crowded"), _fetch_segments, _FETCHED_SCHEMA
            )
            skewed_blocks = PackedBlocks.store(skewed_df, self.block_bytes)
            next_anchor_length = window - (window - anchor_length) // _NARROWING
            spans_df = self._repeated_ranges(
                skewed_blocks, read, window, next_anchor_length
            )
            repeats_df = repeats_df.unionByName(
                skewed_blocks.visit(spans_df, _map_repeats_to_segments, _REPEATS_SCHEMA)
            )
        matched_spans_df = skew_join(
            segments_df.where(F.col("copies") == 1), repeats_df, "digest"
        ).select(
            "block",
            *(
                (F.col("start") + F.col(bound)).alias(bound)
                for bound in ("low", "high")
            ),
        )
        return matched_spans_df.unionByName(local_spans_df)

    def _segments_of_shared_anchors(self, segments_df: DataFrame) -> DataFrame:
        anchors_df = segments_df.groupBy("anchor").agg(
            F.sum("occurrences").alias("occurrences")
        )
        shared_df = skew_join(
            segments_df,
            anchors_df.where(F.col("occurrences") > 1),
            "anchor",
            "left_semi",
        )
        return materialize(shared_df, "shared-segments")

    def _distinct_segments(
        self, segments_df: DataFrame, may_be_crowded: bool
    ) -> DataFrame:
        copies = F.sum("copies").alias("copies")
        distinct_df = (
            segments_df.groupBy("anchor", "digest", "length")
            .agg(F.min(F.struct("block", "start")).alias("first"), copies)
            .select("anchor", "digest", "length", "copies", "first.*")
        )
        distinct_df = materialize(distinct_df, "distinct-segments")
        is_skewed = (F.sum("length") > self.shard_bytes) & F.lit(may_be_crowded)
        skewed_anchors_df = (
            distinct_df.groupBy("anchor")
            .agg(is_skewed.alias("crowded"))
            .where("crowded")
        )
        flagged_df = skew_join(
            distinct_df,
            materialize(skewed_anchors_df, "crowded-anchors"),
            "anchor",
            "left",
        )
        return flagged_df.fillna({"crowded": False})

    def _sort_shard(
        self, segments: pa.Table, read: type[Symbols], window: int
    ) -> pa.Table:
        contents = segments["content"].combine_chunks()
        symbols = read(contents)
        offsets = symbols.bounds
        starts = offsets[:-1]
        ends = offsets[1:] - window + 1
        is_repeated = symbols.repeated(
            _mask(offsets[-1], starts, ends), window, self.bucket_suffixes
        )
        is_duplicate = segments["copies"].to_numpy() > 1
        is_repeated |= _mask(offsets[-1], starts[is_duplicate], ends[is_duplicate])
        low, high = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        segment_idx = np.searchsorted(offsets, low, "right") - 1
        low, high = symbols.byte_ranges(low, high + window - 1)
        byte_starts = sizes_to_offsets(byte_lengths(contents))[segment_idx]
        return pa.table(
            {
                "digest": segments["digest"].take(segment_idx),
                "low": low - byte_starts,
                "high": high - byte_starts,
            }
        )


def _deduplicate_segments(
    texts: pa.Array, read: type[Symbols], window: int, anchor_length: int
) -> Iterator[Columns]:
    """Yield a block's distinct segments with counts, then its duplicate spans with null digests."""
    batches = [
        (*columns, np.frombuffer(b"".join(digests), "V16"))
        for *columns, digests in split_into_segments(read(texts), window, anchor_length)
        if digests
    ]
    if not batches:
        return
    starts, lengths, anchors, occurrences, digests = map(np.concatenate, zip(*batches))
    _, first_idx, inverse_idx = np.unique(
        digests, return_index=True, return_inverse=True
    )
    first_idx, copies = np.sort(first_idx), np.bincount(inverse_idx)[inverse_idx]
    columns = (
        column[first_idx] for column in (starts, lengths, anchors, occurrences * copies)
    )
    yield *columns, digests[first_idx].tolist(), copies[first_idx]
    if (is_duplicate := copies > 1).any():
        _, offsets = flatten_bytes(texts)
        _, low, high = _merge_spans(
            offsets, starts[is_duplicate], (starts + lengths)[is_duplicate]
        )
        yield low, high - low, *[[None] * len(low)] * 4


def _fetch_segments(block: pa.RecordBatch, wanted: pa.Table) -> Columns:
    data, _ = flatten_bytes(block.column(0))
    spans = zip(
        wanted["start"].to_numpy().tolist(), wanted["length"].to_numpy().tolist()
    )
    contents = [data[start : start + length].tobytes() for start, length in spans]
    return contents, *(
        wanted[name].combine_chunks() for name in ("digest", "copies", "anchor")
    )


def _map_repeats_to_segments(block: pa.RecordBatch, found: pa.Table) -> Columns:
    """Return a block's repeated spans by segment digest. Duplicate segments are covered in full."""
    contents, digests, copies, _ = block.columns
    _, offsets = flatten_bytes(contents)
    is_duplicate = copies.to_numpy() > 1
    segment_idx, low, high = _merge_spans(
        offsets,
        np.concatenate([found["low"].to_numpy(), offsets[:-1][is_duplicate]]),
        np.concatenate([found["high"].to_numpy(), offsets[1:][is_duplicate]]),
    )
    return (
        digests.take(segment_idx),
        low - offsets[segment_idx],
        high - offsets[segment_idx],
    )


def _remove_spans(texts: pa.Array, found: pa.Table) -> Columns:
    data, offsets = flatten_bytes(texts)
    text_idx, low, high = _merge_spans(
        offsets, found["low"].to_numpy(), found["high"].to_numpy()
    )
    n_removed, removed_spans = _group_spans_by_text(offsets, text_idx, low, high)
    output_buffers = [
        None,
        pa.py_buffer(offsets - sizes_to_offsets(n_removed)),
        pa.py_buffer(data[~_mask(len(data), low, high)]),
    ]
    return (
        np.diff(offsets),
        n_removed,
        removed_spans,
        pa.Array.from_buffers(pa.large_binary(), len(texts), output_buffers),
    )


def _remove_spans_and_report(texts: pa.Array, found: pa.Table) -> Columns:
    offsets = sizes_to_offsets(byte_lengths(texts))
    is_passage = found["passage"].to_numpy()
    passage_spans = _merge_spans(
        offsets, *(found[bound].to_numpy()[is_passage] for bound in ("low", "high"))
    )
    return *_remove_spans(texts, found.filter(~is_passage)), *_group_spans_by_text(
        offsets, *passage_spans
    )


def _group_spans_by_text(
    offsets: np.ndarray, text_idx: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's total span length in bytes and its spans relative to the text start."""
    list_offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(offsets) - 1))
    spans = pa.StructArray.from_arrays(
        [low - offsets[text_idx], high - offsets[text_idx]], ["start", "end"]
    )
    return np.diff(
        sizes_to_offsets(high - low)[list_offsets]
    ), pa.ListArray.from_arrays(list_offsets, spans)


def _merge_spans(
    offsets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per text. Return their text indices, starts and ends."""
    order = np.argsort(low)
    low = low[order]
    max_high = np.maximum.accumulate(high[order])
    text_idx = np.searchsorted(offsets, low, "right") - 1
    is_boundary = np.ones(len(low) + 1, bool)
    is_boundary[1:-1] = (low[1:] > max_high[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_boundary[:-1]], low[is_boundary[:-1]], max_high[is_boundary[1:]]


def _mask(size: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the given ranges, which must be sorted and non-overlapping."""
    lengths = np.diff(np.column_stack([low, high]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
